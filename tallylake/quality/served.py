"""Served table audits: reconciliation against the lake or a text listing, and float32 precision checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.money import from_cents, cents_to_float32
from tallylake.operators.skew import find_hot_keys, lookup_join
from tallylake.operators.totals import compute_keyed_daily_cents
from tallylake.schemas import TOTAL_KEY
from tallylake.sources.lake import open_lake
from tallylake.sources.listing import open_listing, parse_listing
from tallylake.sources.served import read_served

LISTING_TOLERANCE = 0.005


def _add_presence_flag(served_rows: DataFrame) -> DataFrame:
    """Add an ``is_served`` flag to distinguish a null total from a missing row after an outer join."""
    return served_rows.select(
        *TOTAL_KEY,
        F.col("daily_total").alias("served_total"),
        F.lit(True).alias("is_served"),
    )


def reconcile(totals: DataFrame, served_rows: DataFrame) -> DataFrame:
    """Classify each key as missing (lake only), stale (served table only), equal or different."""
    status = (
        F.when(F.col("is_served").isNull(), "missing")
        .when(F.col("total_cents").isNull(), "stale")
        .when(F.col("served_total") == cents_to_float32("total_cents"), "equal")
        .otherwise("different")
    )
    return totals.join(_add_presence_flag(served_rows), list(TOTAL_KEY), "full").select(
        *TOTAL_KEY,
        from_cents("total_cents").alias("lake_total"),
        "served_total",
        status.alias("status"),
    )


def find_narrowing_errors(totals: DataFrame) -> DataFrame:
    """Find totals that round to a different cent value after narrowing to float32."""
    served_total = cents_to_float32("total_cents")
    # A float has 24 significant bits, so multiplying it by 100 is exact in double precision.
    error_cents = F.floor(served_total.cast("double") * 100 + 0.5) - F.col(
        "total_cents"
    )
    return totals.filter(error_cents != 0).select(
        *TOTAL_KEY,
        from_cents("total_cents").alias("exact_total"),
        served_total.alias("served_total"),
        error_cents.alias("error_cents"),
    )


def reconcile_listing(lines: DataFrame, served_rows: DataFrame) -> DataFrame:
    """Classify each data line of a listing as malformed, absent from the served table, equal or different."""
    expected = F.col("listed_total")
    actual = F.col("served_total")
    status = (
        F.when(F.col("customer_id").isNull(), "malformed")
        .when(F.col("is_served").isNull(), "absent")
        .when(
            (expected.isNull() & actual.isNull())
            | (F.abs(expected - actual) < LISTING_TOLERANCE),
            "equal",
        )
        .otherwise("different")
    )
    hot_keys = find_hot_keys(lines, TOTAL_KEY, derive=parse_listing)
    return lookup_join(
        parse_listing(lines), _add_presence_flag(served_rows), hot_keys, "left"
    ).select("line_id", *TOTAL_KEY, expected, actual, status.alias("status"))


def served_reconciliation(
    spark: SparkSession, data_dir: str, served_dir: str | None = None
) -> DataFrame:
    """Reconcile the served table against the lake to find missing, stale and mismatched totals."""
    return reconcile(
        compute_keyed_daily_cents(open_lake(spark, data_dir).rows()),
        read_served(spark, served_dir or data_dir),
    )


def float_narrowing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily totals that lose or gain cents in the served table's float32 column."""
    return find_narrowing_errors(
        compute_keyed_daily_cents(open_lake(spark, data_dir).rows())
    )


def served_dump_check(
    spark: SparkSession, data_dir: str, served_dir: str | None = None
) -> DataFrame:
    """Check each line of a space-padded text listing of expected totals against the served table."""
    return reconcile_listing(
        open_listing(spark, data_dir), read_served(spark, served_dir or data_dir)
    )
