"""Amount checks: stratified audit sampling and per-merchant outlier thresholds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallylake.operators.cleaning import clean
from tallylake.operators.joins import broadcast_if_small, join_null_safe
from tallylake.operators.skew import find_hot_keys, join_hot_keys
from tallylake.schemas import FIELDS
from tallylake.sources.lake import open_lake
from tallylake.workspace import materialize, new_folder_path, store

# Length of the hash prefix used as the bucket key. Four hex digits give 65,536 uniform buckets per merchant.
BUCKET_DIGITS = 4

MAX_STDDEVS = 3
TRIM_TOLERANCE = 0.000001
MAX_TRIM_ITERATIONS = 10


def sample_per_merchant(
    rows: DataFrame, one_in: int = 100, salt: str = "audit:"
) -> DataFrame:
    """Sample ``1 / one_in`` of each merchant's clean transactions (rounded up), taking the lowest id hashes.

    To avoid a full sort of a hot merchant, its rows are first counted per hash-prefix bucket.
    Only the buckets that contribute to the sample are then ranked.
    """
    digest = F.md5(F.concat(F.lit(salt), "transaction_id"))
    merchant_window = Window.partitionBy("merchant")
    sample_size = F.ceil(F.col("size") / one_in)

    def rank_with_window(df: DataFrame) -> DataFrame:
        rank = F.row_number().over(merchant_window.orderBy(digest, "transaction_id"))
        return df.select(
            *FIELDS,
            rank.alias("place"),
            F.count("*").over(merchant_window).alias("size")
        )

    def rank_with_buckets(df: DataFrame) -> DataFrame:
        bucketed_df = df.withColumn("bucket", digest.substr(1, BUCKET_DIGITS))
        sample_buckets = materialize(
            bucketed_df.groupBy("merchant", "bucket")
            .count()
            .withColumn("size", F.sum("count").over(merchant_window))
            .withColumn(
                "rows_before",
                F.sum("count").over(merchant_window.orderBy("bucket")) - F.col("count"),
            )
            .filter(F.col("rows_before") < sample_size)
        )
        rank = F.row_number().over(
            Window.partitionBy("merchant", "bucket").orderBy(digest, "transaction_id")
        )
        candidates = join_null_safe(
            bucketed_df, broadcast_if_small(sample_buckets), ["merchant", "bucket"]
        )
        return candidates.select(
            *FIELDS, (F.col("rows_before") + rank).alias("place"), "size"
        )

    hot_keys = find_hot_keys(rows, ["merchant"])
    transactions = hot_keys.ready(
        clean(rows).filter(F.col("transaction_id").isNotNull()).select(*FIELDS)
    )
    sample = hot_keys.route(transactions, rank_with_window, rank_with_buckets).filter(
        F.col("place") <= sample_size
    )
    return sample.select(*FIELDS, (F.col("size") / sample_size).alias("sample_weight"))


def compute_amount_limits(rows: DataFrame) -> DataFrame:
    """Compute each merchant's mean clean amount plus three standard deviations, after iterative outlier trimming."""
    hot_keys = find_hot_keys(rows, ["merchant"])
    amounts = (
        clean(rows).filter(F.col("merchant").isNotNull()).select("merchant", "amount")
    )
    if hot_keys:
        amounts = store(amounts, new_folder_path(rows.sparkSession, "amounts"))
    upper_limit = F.col("mean_amount") + MAX_STDDEVS * F.col("deviation")
    return hot_keys.route(
        amounts, _trim_outliers_with_windows, _trim_outliers_with_scans
    ).select(
        "merchant",
        "txn_count",
        "remaining_count",
        "mean_amount",
        upper_limit.alias("upper_limit"),
    )


def _is_inlier(amount_col: str) -> Column:
    return (
        F.abs(F.col(amount_col) - F.col("mean_amount"))
        <= MAX_STDDEVS * F.col("deviation") + TRIM_TOLERANCE
    )


def _compute_merchant_stats(amounts: DataFrame) -> DataFrame:
    """Aggregate amount statistics per merchant. Trimmed outliers appear in the input as null amounts."""
    return amounts.groupBy("merchant").agg(
        F.count("*").alias("txn_count"),
        F.count("amount").alias("remaining_count"),
        F.avg("amount").alias("mean_amount"),
        F.stddev_pop("amount").alias("deviation"),
        F.min("amount").alias("least"),
        F.max("amount").alias("greatest"),
    )


def _trim_outliers_with_windows(amounts: DataFrame) -> DataFrame:
    """Trim outliers with window functions in a single shuffle. Iterations after convergence change nothing."""
    merchant_window = Window.partitionBy("merchant")
    stats = {
        "mean_amount": F.avg("amount").over(merchant_window),
        "deviation": F.stddev_pop("amount").over(merchant_window),
    }
    inlier_amount = F.when(_is_inlier("amount"), F.col("amount")).alias("amount")
    for _ in range(MAX_TRIM_ITERATIONS):
        amounts = amounts.withColumns(stats).select("merchant", inlier_amount)
    return _compute_merchant_stats(amounts)


def _trim_outliers_with_scans(amounts: DataFrame) -> DataFrame:
    """Trim outliers with one scan per iteration, without shuffling the amounts.

    A merchant's remaining amounts always form a contiguous range, so one row of statistics per hot merchant
    is the only state needed between iterations.
    """
    amount = F.col("amount")
    inlier_amount = F.when(
        amount.between(F.col("least"), F.col("greatest")) & _is_inlier("amount"), amount
    ).alias("amount")
    merchant_stats = materialize(_compute_merchant_stats(amounts))
    for _ in range(MAX_TRIM_ITERATIONS):
        if merchant_stats.filter(
            ~_is_inlier("least") | ~_is_inlier("greatest")
        ).isEmpty():
            break
        trimmed_df = join_hot_keys(amounts, merchant_stats, ["merchant"]).select(
            "merchant", inlier_amount
        )
        merchant_stats = materialize(_compute_merchant_stats(trimmed_df))
    return merchant_stats


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic 1% sample of each merchant's clean transactions, with sample weights."""
    return sample_per_merchant(open_lake(spark, data_dir).rows())


def merchant_amount_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an upper amount limit for each merchant, for use in validation."""
    return compute_amount_limits(open_lake(spark, data_dir).rows())
