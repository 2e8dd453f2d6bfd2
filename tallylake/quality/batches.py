"""Statistics and checks for every committed batch, including overwritten batches."""

from datetime import timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.functions.times import transaction_date
from tallylake.schemas import FIELDS
from tallylake.sources.lake import Lake, open_lake

TEXT_FIELDS = ("transaction_id", "customer_id", "merchant")

# String bounds are truncated to this length; a truncated upper bound gets the Unicode replacement character appended.
MAX_BOUND_LENGTH = 32
TRUNCATION_MARKER = "�"

# Field formats and ranges from the source system's data contract.
ID_PATTERN = r"\A[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"
CUSTOMER_PATTERN = r"\AC[0-9]{5,}\z"
MERCHANT_PATTERN = r"\ASTORE_[0-9]+\z"
AMOUNT_RANGE = (-50, 500)
SOURCE_WINDOW = timedelta(days=5)

# Drift histogram bins: null or NaN, non-positive, ten bins of width 50, and overflow.
BIN_WIDTH = 50
REGULAR_BINS = 10
BINS = range(-1, REGULAR_BINS + 2)


def profile_batches(lake: Lake) -> DataFrame:
    """Compute each batch's record count and per-field min, max and null count.

    NaN is excluded from the min and max and is not counted as null.
    """
    aggregates = [F.count("*").alias("num_records")]
    for name in FIELDS:
        value = F.when(~F.isnan(name), F.col(name)) if name == "amount" else F.col(name)
        null_count = F.count_if(F.col(name).isNull())
        aggregates += [
            F.min(value).alias(f"{name}_min"),
            F.max(value).alias(f"{name}_max"),
            null_count.alias(f"{name}_nulls"),
        ]
    per_batch = lake.rows_written().groupBy("batch_version").agg(*aggregates)
    return lake.per_commit(per_batch).fillna(
        0, ["num_records", *(f"{name}_nulls" for name in FIELDS)]
    )


def truncate_string_bounds(profiles: DataFrame) -> DataFrame:
    """Unpivot the string bounds from ``profile_batches`` and truncate them to ``MAX_BOUND_LENGTH``."""
    stack_args = (
        arg
        for name in TEXT_FIELDS
        for arg in (F.lit(name), f"{name}_min", f"{name}_max")
    )
    bounds = F.stack(F.lit(len(TEXT_FIELDS)), *stack_args).alias(
        "column_name", "low", "high"
    )
    is_truncated = F.coalesce(F.length("high") > MAX_BOUND_LENGTH, F.lit(False))
    return profiles.select("batch_version", bounds).select(
        "batch_version",
        "column_name",
        F.substring("low", 1, MAX_BOUND_LENGTH).alias("lower_bound"),
        F.concat(
            F.substring("high", 1, MAX_BOUND_LENGTH),
            F.when(is_truncated, TRUNCATION_MARKER).otherwise(""),
        ).alias("upper_bound"),
        is_truncated.alias("upper_cut"),
    )


def build_format_rules() -> dict[str, Column]:
    """Return a predicate per field that checks the source's data contract. A null field evaluates to null."""
    committed_at = F.col("committed_at")
    return {
        "transaction_id": F.col("transaction_id").rlike(ID_PATTERN),
        "customer_id": F.col("customer_id").rlike(CUSTOMER_PATTERN),
        "amount": F.col("amount").between(*AMOUNT_RANGE),
        "txn_ts": F.col("txn_ts").between(committed_at - SOURCE_WINDOW, committed_at),
        "merchant": F.col("merchant").rlike(MERCHANT_PATTERN),
    }


def count_format_violations(lake: Lake) -> DataFrame:
    """Count checked rows, nulls and violations per batch and rule in a single scan."""
    rules = build_format_rules()
    per_batch = (
        lake.with_commit(lake.rows_written(), "committed_at")
        .groupBy("batch_version")
        .agg(
            F.count("*").alias("rows_checked"),
            *(
                F.count_if(F.col(name).isNull()).alias(f"{name}_nulls")
                for name in rules
            ),
            *(
                F.count_if(~rule).alias(f"{name}_violations")
                for name, rule in rules.items()
            ),
        )
    )
    stack_args = (
        arg
        for name in rules
        for arg in (F.lit(name), f"{name}_nulls", f"{name}_violations")
    )
    per_rule = F.stack(F.lit(len(rules)), *stack_args).alias(
        "rule_name", "null_rows", "violations"
    )
    return (
        lake.per_commit(per_batch)
        .fillna(0)
        .select("batch_version", "rows_checked", per_rule)
        .select("batch_version", "rule_name", "rows_checked", "null_rows", "violations")
    )


def compute_arrival_lags(lake: Lake) -> DataFrame:
    """Count ids by transaction date and days until first commit, with the cumulative share arrived."""
    first_arrivals = (
        lake.rows_written()
        .filter(F.col("transaction_id").isNotNull() & F.col("txn_ts").isNotNull())
        .groupBy("transaction_id")
        .agg(F.min(F.struct("batch_version", transaction_date())).alias("first"))
        .select("first.*")
    )
    lag_days = F.datediff(F.col("committed_at").cast("date"), "transaction_date").alias(
        "lag_days"
    )
    counts = (
        lake.with_commit(first_arrivals, "committed_at")
        .groupBy("transaction_date", lag_days)
        .agg(F.count("*").alias("txn_count"))
    )
    date_window = Window.partitionBy("transaction_date")
    cumulative_count = F.sum("txn_count").over(date_window.orderBy("lag_days"))
    return counts.withColumn(
        "share_arrived", cumulative_count / F.sum("txn_count").over(date_window)
    )


def compute_amount_drift(lake: Lake) -> DataFrame:
    """Compute the population stability index (PSI) of each batch's amounts against all earlier batches."""
    amount = F.col("amount")
    amount_bin = (
        F.when(amount.isNull() | F.isnan(amount), BINS[0])
        .when(amount <= 0, 0)
        .when(amount > BIN_WIDTH * REGULAR_BINS, BINS[-1])
        .otherwise(F.ceil(amount / BIN_WIDTH))
    )
    bin_columns = [f"bin_{index}" for index in range(len(BINS))]
    bin_counts = (
        F.count_if(F.col("bin") == bin_id).alias(name)
        for bin_id, name in zip(BINS, bin_columns)
    )
    histograms = (
        lake.rows_written()
        .select("batch_version", amount_bin.alias("bin"))
        .groupBy("batch_version")
        .agg(F.count("*").alias("row_count"), *bin_counts)
    )
    # An unpartitioned window is safe here because there is only one row per commit.
    baseline_window = Window.orderBy("batch_version").rowsBetween(
        Window.unboundedPreceding, -1
    )
    baselines = {
        f"baseline_{name}": F.sum(name).over(baseline_window) for name in bin_columns
    }
    comparison_df = lake.per_commit(histograms).withColumns(
        {"baseline_rows": F.sum("row_count").over(baseline_window), **baselines}
    )

    def compute_psi_term(bin_col: str) -> Column:
        share = (F.col(bin_col) + 1) / (F.col("row_count") + len(BINS))
        baseline_share = (F.col(f"baseline_{bin_col}") + 1) / (
            F.col("baseline_rows") + len(BINS)
        )
        return (share - baseline_share) * F.log(share / baseline_share)

    psi = F.when(
        (F.col("row_count") > 0) & (F.col("baseline_rows") > 0),
        reduce(add, map(compute_psi_term, bin_columns)),
    )
    return comparison_df.fillna(0).select(
        "batch_version", "row_count", "baseline_rows", psi.alias("drift_index")
    )


def batch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each committed batch's record count and per-column min, max and null count."""
    return profile_batches(open_lake(spark, data_dir))


def batch_string_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report truncated lower and upper bounds for each batch's string columns."""
    return truncate_string_bounds(profile_batches(open_lake(spark, data_dir)))


def field_format_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that violate the source's formats and ranges, per batch and field."""
    return count_format_violations(open_lake(spark, data_dir))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag per transaction date, to show when its totals can be considered complete."""
    return compute_arrival_lags(open_lake(spark, data_dir))


def batch_amount_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each batch's amount drift against all earlier batches to detect faulty exports."""
    return compute_amount_drift(open_lake(spark, data_dir))
