"""Daily totals per customer and their changes across versions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallylake.functions.money import amount_cents, from_cents, cents_to_float32
from tallylake.functions.times import transaction_date
from tallylake.operators.cleaning import (
    TOTALS_PAYLOAD_COLUMNS,
    clean,
    keep_valid_amounts,
)
from tallylake.operators.skew import HotKeys
from tallylake.schemas import TOTAL_KEY


def compute_daily_cents(df: DataFrame) -> DataFrame:
    """Clean raw rows and sum them into ``total_cents`` per customer and date, including null keys."""
    return (
        clean(df, merchant=False)
        .groupBy(*TOTAL_KEY)
        .agg(F.sum("cents").alias("total_cents"))
    )


def compute_daily_totals(df: DataFrame) -> DataFrame:
    """Clean raw rows and sum them into a ``daily_total`` per customer and date, including null keys."""
    return to_currency_units(compute_daily_cents(df))


def to_currency_units(totals_df: DataFrame) -> DataFrame:
    """Replace the exact ``total_cents`` with ``daily_total`` in currency units."""
    return totals_df.withColumn("daily_total", from_cents("total_cents")).drop(
        "total_cents"
    )


def has_non_null_key() -> Column:
    """Return a predicate for a non-null customer and date, which the served table requires."""
    return F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()


def compute_keyed_daily_cents(df: DataFrame) -> DataFrame:
    """Run ``compute_daily_cents`` and drop totals with a null customer or date."""
    return compute_daily_cents(df).filter(has_non_null_key())


def to_served_schema(totals_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert exact totals to the served table's schema, keeping any ``extra_columns``."""
    return totals_df.select(
        *TOTAL_KEY, cents_to_float32("total_cents").alias("daily_total"), *extra_columns
    )


def compare_totals(df: DataFrame, in_old: Column, in_new: Column) -> DataFrame:
    """Compute ``old_cents`` and ``new_cents`` per key for two overlapping subsets of ``df``.

    Both subsets are deduplicated in one aggregation, so rows they share are shuffled only once.
    """
    payload = F.struct(*TOTALS_PAYLOAD_COLUMNS)
    deduped_df = (
        df.groupBy("transaction_id")
        .agg(
            F.array(
                F.min(F.when(in_old, payload)), F.min(F.when(in_new, payload))
            ).alias("copies")
        )
        .select(F.posexplode("copies").alias("side", "copy"))
        .select("side", "copy.*")
    )
    old_cents, new_cents = (
        F.sum(F.when(F.col("side") == side, amount_cents())) for side in (0, 1)
    )
    grouped = keep_valid_amounts(deduped_df).groupBy("customer_id", transaction_date())
    return grouped.agg(
        old_cents.alias("old_cents"), new_cents.alias("new_cents")
    ).filter(has_non_null_key())


def compute_total_changes(df: DataFrame, hot_ids: HotKeys) -> DataFrame:
    """Compute the ``change_cents`` delta per non-null key and version, in one pass over all versions.

    Besides the transaction fields, ``df`` must have ``batch_version`` (the version that wrote the row)
    and ``replaced_at`` (the version that overwrote it, or null). The record kept for an id is added at the
    version that wrote it, and retracted when a duplicate that sorts lower arrives or its rows are overwritten.
    """
    dedup_keys = ["transaction_id", "replaced_at"]
    candidates_df = df.select(
        *dedup_keys, "batch_version", F.struct(*TOTALS_PAYLOAD_COLUMNS).alias("copy")
    )
    if hot_ids:
        # Only a version's minimum payload can be kept, so pre-aggregate hot ids to one row per version.
        normal_df, hot_df = hot_ids.split(candidates_df)
        candidates_df = normal_df.union(
            hot_df.groupBy(*dedup_keys, "batch_version").agg(F.min("copy"))
        )
    window = Window.partitionBy(*dedup_keys).orderBy("batch_version", "copy")
    valid_until = F.coalesce(F.lead("batch_version").over(window), "replaced_at")
    deduped_df = (
        candidates_df.withColumn(
            "held",
            F.min("copy").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .filter(F.col("held").isNull() | (F.col("copy") < F.col("held")))
        .select("copy.*", "batch_version", valid_until.alias("until"))
    )
    deltas_df = keep_valid_amounts(deduped_df).select(
        "customer_id",
        transaction_date(),
        F.stack(
            F.lit(2), "batch_version", amount_cents(), "until", -amount_cents()
        ).alias("batch_version", "cents"),
    )
    return (
        deltas_df.filter(has_non_null_key() & F.col("batch_version").isNotNull())
        .groupBy(*TOTAL_KEY, "batch_version")
        .agg(F.sum("cents").alias("change_cents"))
        .filter(F.col("change_cents") != 0)
    )


def build_total_history(changes_df: DataFrame) -> DataFrame:
    """Accumulate ``compute_total_changes`` deltas into totals valid from ``from_version`` until ``to_version``."""
    window = Window.partitionBy(*TOTAL_KEY).orderBy("batch_version")
    history_df = changes_df.select(
        *TOTAL_KEY,
        F.col("batch_version").alias("from_version"),
        F.lead("batch_version").over(window).alias("to_version"),
        F.sum("change_cents").over(window).alias("total_cents"),
    )
    # Only positive amounts are summed, so a total of zero means that the key has no transactions.
    return history_df.filter(F.col("total_cents") > 0)
