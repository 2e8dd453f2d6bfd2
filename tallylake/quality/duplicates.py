"""Duplicate detection: conflicting records, resent batches, double charges and linked customers."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.money import is_valid_amount
from tallylake.operators.cleaning import clean, distinct_ids, match_ids
from tallylake.operators.components import connected_components
from tallylake.operators.ordered import with_previous
from tallylake.operators.skew import find_hot_keys, with_group_aggregates
from tallylake.schemas import FIELDS
from tallylake.sources.lake import Lake, open_lake
from tallylake.workspace import collect_metadata, materialize

DOUBLE_CHARGE_GAP = timedelta(minutes=2)


def find_conflicting_ids(rows: DataFrame) -> DataFrame:
    """Find ids with conflicting duplicates and flag the fields that differ."""

    def filter_and_compare(df: DataFrame) -> DataFrame:
        # Most ids are unique and are filtered out here. The rest are compared without another shuffle.
        id_count = F.count("*").over(Window.partitionBy("transaction_id"))
        return _compare_duplicates(
            df.withColumn("copies", id_count).filter(F.col("copies") > 1)
        )

    rows_with_id = rows.filter(F.col("transaction_id").isNotNull())
    return find_hot_keys(rows_with_id, ["transaction_id"]).route(
        rows_with_id, filter_and_compare, _compare_duplicates
    )


def _compare_duplicates(rows: DataFrame) -> DataFrame:
    def has_conflict(field: str) -> Column:
        is_partially_null = F.count(field).between(1, F.count("*") - 1)
        return is_partially_null | ~F.min(field).eqNullSafe(F.max(field))

    variants = rows.groupBy(*FIELDS).agg(
        F.count("*").alias("copies"),
        F.min("batch_version").alias("first"),
        F.max("batch_version").alias("last"),
    )
    return (
        variants.groupBy("transaction_id")
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("variants"),
            F.min("first").alias("first_version"),
            F.max("last").alias("last_version"),
            has_conflict("customer_id").alias("customer_differs"),
            has_conflict("amount").alias("amount_differs"),
            has_conflict("txn_ts").alias("time_differs"),
            has_conflict("merchant").alias("merchant_differs"),
            F.count_if(is_valid_amount())
            .between(1, F.count("*") - 1)
            .alias("validity_differs"),
        )
        .filter(F.col("variants") > 1)
    )


def find_id_spelling_variants(rows: DataFrame) -> DataFrame:
    """Find normalized (lowercased and trimmed) ids that have multiple raw spellings.

    At least one of any two spellings differs from the normalized id, so only ids with such a spelling are compared.
    """
    spellings = rows.select(F.lower(F.trim("transaction_id")), "transaction_id").toDF(
        "transaction_id", "spelling"
    )
    return (
        match_ids(
            spellings,
            distinct_ids(
                spellings.filter(F.col("spelling") != F.col("transaction_id"))
            ),
        )
        .groupBy("transaction_id")
        .agg(
            F.count_distinct("spelling").alias("spellings"),
            F.count("*").alias("copies"),
        )
        .filter(F.col("spellings") > 1)
    )


def find_resent_batches(lake: Lake) -> DataFrame:
    """Find commit pairs where at least half of the later commit's ids also appear in the earlier one."""
    rows_with_id = lake.rows_written().filter(F.col("transaction_id").isNotNull())
    id_overlaps = materialize(
        _find_overlapping_versions(rows_with_id, ["transaction_id"])
    )

    # Only batches with the same set of ids can be identical, so only those are compared row by row.
    pair_key = ["earlier_version", "later_version"]
    candidate_versions = (
        id_overlaps.filter("same_items")
        .select(F.explode(F.array(*pair_key)))
        .distinct()
    )
    rows = lake.rows_written(
        lake.commits_of(
            row[0] for row in collect_metadata(candidate_versions, "commits")
        )
    )
    row_overlaps = _find_overlapping_versions(
        rows.groupBy(*FIELDS, "batch_version").count(), [*FIELDS, "count"]
    )

    return id_overlaps.join(
        row_overlaps.select(*pair_key, F.col("same_items").alias("identical")),
        pair_key,
        "left",
    ).select(
        *pair_key,
        F.col("shared_items").alias("shared_ids"),
        F.col("later_items").alias("later_ids"),
        F.coalesce("identical", F.lit(False)).alias("identical"),
    )


def _find_overlapping_versions(
    rows: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Find version pairs where the earlier version contains at least half of the later one's distinct keys.

    Keys are first aggregated by the set of versions they appear in. Pairs are generated only for versions
    where at least half of the keys appeared earlier, so a key present in every batch does not cause a pair explosion.
    """
    version_sets = rows.groupBy(*key_columns).agg(
        F.sort_array(F.collect_set("batch_version")).alias("versions")
    )
    occurrences = materialize(
        version_sets.groupBy("versions").agg(F.count("*").alias("items"))
    ).select("*", F.posexplode("versions").alias("earlier_count", "later_version"))
    key_counts = occurrences.groupBy("later_version").agg(
        F.sum("items").alias("later_items"),
        F.sum(F.when(F.col("earlier_count") > 0, F.col("items"))).alias("old_items"),
    )
    earlier_key_counts = key_counts.select("later_version", "later_items").toDF(
        "earlier_version", "earlier_items"
    )
    shared_count = F.col("shared_items")
    return (
        occurrences.join(
            key_counts.filter(2 * F.col("old_items") >= F.col("later_items")),
            "later_version",
        )
        .withColumn(
            "earlier_version", F.explode(F.slice("versions", 1, F.col("earlier_count")))
        )
        .groupBy("earlier_version", "later_version", "later_items")
        .agg(F.sum("items").alias("shared_items"))
        .filter(2 * shared_count >= F.col("later_items"))
        .join(earlier_key_counts, "earlier_version")
        .withColumn(
            "same_items",
            (shared_count == F.col("later_items"))
            & (shared_count == F.col("earlier_items")),
        )
    )


def find_double_charges(
    rows: DataFrame, max_gap: timedelta = DOUBLE_CHARGE_GAP
) -> DataFrame:
    """Find clean transactions that follow another with the same customer, merchant and amount within ``max_gap``."""
    purchase_key = ["customer_id", "merchant", "amount"]
    hot_keys = find_hot_keys(rows, purchase_key)
    transactions = hot_keys.ready(clean(rows).select(*FIELDS).dropna())
    sort_columns = ["txn_ts", "transaction_id"]
    gap = F.col("txn_ts") - F.col("previous.txn_ts")
    return (
        with_previous(
            transactions, purchase_key, sort_columns, carried=sort_columns, hot=hot_keys
        )
        .filter(gap <= max_gap)
        .select(
            *FIELDS,
            F.col("previous.transaction_id").alias("previous_id"),
            gap.cast("long").alias("gap_seconds"),
        )
    )


def group_linked_customers(rows: DataFrame) -> DataFrame:
    """Group customers linked by shared transaction ids, directly or transitively."""
    rows_with_customer = rows.filter(F.col("customer_id").isNotNull())
    txn_customers = rows.select(
        "transaction_id", F.col("customer_id").alias("node")
    ).dropna()
    # Link each customer to the transaction's minimum customer id to connect them without generating every pair.
    edges = with_group_aggregates(
        txn_customers,
        find_hot_keys(txn_customers, ["transaction_id"]),
        neighbour=F.min("node"),
    )
    components = materialize(connected_components(edges.select("node", "neighbour")))
    groups = with_group_aggregates(
        components,
        find_hot_keys(components, ["component"]),
        group_id=F.min("node"),
        group_size=F.count("*"),
    )
    return (
        rows_with_customer.select("customer_id")
        .distinct()
        .join(groups, F.col("customer_id") == F.col("node"), "left")
        .select(
            "customer_id",
            F.coalesce("group_id", "customer_id").alias("group_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids with conflicting duplicates, where the totals can depend on which record deduplication keeps."""
    return find_conflicting_ids(open_lake(spark, data_dir).rows())


def id_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids that deduplication misses because they differ in case or padding."""
    return find_id_spelling_variants(open_lake(spark, data_dir).rows())


def repeated_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that are fully or mostly re-uploads of an earlier batch."""
    return find_resent_batches(open_lake(spark, data_dir))


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchases recorded again under a new id within two minutes."""
    return find_double_charges(open_lake(spark, data_dir).rows())


def linked_customer_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids that are linked by appearing on duplicates of the same transaction."""
    return group_linked_customers(open_lake(spark, data_dir).rows())
