"""Approximate reports that use bounded-size sketches where an exact result would shuffle the whole lake."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import transaction_date
from tallylake.operators.bloom import with_bloom_membership, write_bloom_filter
from tallylake.operators.cleaning import clean, keep_valid_amounts
from tallylake.operators.totals import has_non_null_key
from tallylake.sources.deliveries import open_deliveries
from tallylake.sources.lake import open_lake
from tallylake.workspace import new_folder_path, store

# 2**15 HyperLogLog registers: at most 32 KB per day, with a standard error of 0.6%.
SKETCH_LOG_REGISTERS = 15

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# With this many counters, a frequent-items sketch has an error below 0.1% of the total row count.
MAX_TRACKED_VALUES = 3000
KEY_COLUMNS = ("transaction_id", "customer_id", "merchant")

TASKS_PER_MERGE = 1024


def _sketch_merge_group() -> Column:
    """Group input partitions so that their sketches are merged in two stages instead of by a single task."""
    return F.floor(F.spark_partition_id() / TASKS_PER_MERGE)


def build_daily_customer_sketches(rows: DataFrame) -> DataFrame:
    """Return the valid row count and a mergeable HyperLogLog ``sketch`` of customers for each date."""
    # Hash the customer ID first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), SKETCH_LOG_REGISTERS)
    valid_df = (
        keep_valid_amounts(rows)
        .select("customer_id", transaction_date())
        .filter(has_non_null_key())
    )
    return (
        valid_df.withColumn("merge_group", _sketch_merge_group())
        .groupBy("transaction_date", "merge_group")
        .agg(F.count("*").alias("row_count"), sketch.alias("sketch"))
        .groupBy("transaction_date")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_union_agg("sketch").alias("sketch"),
        )
    )


def estimate_customers_between(
    sketches_df: DataFrame, first_date: date, last_date: date
) -> int:
    """Estimate the distinct customer count for an inclusive date range from its daily sketches."""
    in_range_df = sketches_df.filter(
        F.col("transaction_date").between(first_date, last_date)
    )
    return in_range_df.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch"))).first()[0]


def estimate_trailing_customers(sketches_df: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct customers for each date and for the trailing window of ``days`` ending on that date."""
    date_col = F.col("transaction_date")
    trailing_df = (
        sketches_df.select(
            F.explode(F.sequence(date_col, F.date_add(date_col, days - 1))).alias(
                "transaction_date"
            ),
            "sketch",
        )
        .groupBy("transaction_date")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias(f"customers_{days}d")
        )
    )
    daily_df = sketches_df.select(
        date_col, "row_count", F.hll_sketch_estimate("sketch").alias("customers_1d")
    )
    return daily_df.join(trailing_df, "transaction_date")


def estimate_amount_quantiles(transactions_df: DataFrame) -> DataFrame:
    """Estimate each merchant's median and upper percentiles. Results are observed amounts, never interpolated."""
    estimates = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return transactions_df.groupBy("merchant").agg(
        F.count("*").alias("txn_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def find_heavy_hitters(
    rows: DataFrame, columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Find values, including null, that occur in roughly 1% or more of the rows, using a single scan.

    The threshold is 0.75%, so a value with a frequency of 1% is always reported and one below 0.5% never is.
    """
    threshold = 0.0075
    max_tracked = F.lit(MAX_TRACKED_VALUES)
    sketches = (
        F.call_function("approx_top_k_accumulate", F.col(name), max_tracked).alias(name)
        for name in columns
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_tracked
    )
    most_frequent = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(int(2 / threshold))
    )
    return (
        rows.withColumn("merge_group", _sketch_merge_group())
        .groupBy("merge_group")
        .agg(F.count("*").alias("rows"), *sketches)
        .unpivot("rows", list(columns), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("rows").alias("total_rows"), most_frequent.alias("values"))
        .select(
            "column_name",
            F.inline("values").alias("key_value", "estimated_rows"),
            "total_rows",
        )
        .filter(F.col("estimated_rows") >= threshold * F.col("total_rows"))
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying customers per day and per trailing week from stored HyperLogLog sketches."""
    sketches_df = build_daily_customer_sketches(open_lake(spark, data_dir).rows())
    return estimate_trailing_customers(
        store(sketches_df, new_folder_path(spark, "customer-sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the upper percentiles of purchase amounts for each merchant."""
    return estimate_amount_quantiles(clean(open_lake(spark, data_dir).rows()))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters among customers, merchants and transaction IDs, such as shared accounts."""
    return find_heavy_hitters(open_lake(spark, data_dir).rows())


def approx_seen_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check delivered transaction IDs against a stored Bloom filter of the lake's IDs."""
    bloom_path = new_folder_path(spark, "seen-ids")
    write_bloom_filter(open_lake(spark, data_dir).rows(), "transaction_id", bloom_path)
    delivered_ids_df = (
        open_deliveries(spark, data_dir)
        .good_rows()
        .filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(F.count("*").alias("line_count"))
    )
    return with_bloom_membership(
        delivered_ids_df, "transaction_id", bloom_path, "maybe_seen"
    )
