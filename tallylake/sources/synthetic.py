"""Synthetic transactions for load tests, including the negative amounts and duplicates found in a real feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import time_literal

# Value ranges of the source feed.
CUSTOMER_NUMBERS = range(10_000, 100_000)
AMOUNT_CENTS = range(-5_000, 50_001)
AGE_SECONDS = range(5 * 24 * 3600)
STORE_NUMBERS = range(1, 51)

# Daily batch size: the number of distinct transactions, and how many of them are duplicated.
DEFAULT_ROWS = 1200
DEFAULT_DUPLICATES = 20
DEFAULT_SEED = 42

UUID_GROUPS = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
ROWS_PER_TASK = 2_000_000


def generate_transactions(
    spark: SparkSession,
    end_time: datetime,
    rows: int = DEFAULT_ROWS,
    seed: int = DEFAULT_SEED,
    num_duplicates: int = DEFAULT_DUPLICATES,
) -> DataFrame:
    """Generate ``rows`` transactions in the five days up to ``end_time``, emitting the first ``num_duplicates`` twice.

    Every field is derived from a hash of the seed and row number, so the output is deterministic
    across task retries and cluster sizes.
    """
    if rows < 0 or num_duplicates < 0:
        raise ValueError("the numbers of rows and of duplicates must not be negative")
    num_partitions = max(
        min(spark.sparkContext.defaultParallelism, rows // 10_000),
        rows // ROWS_PER_TASK + 1,
    )
    repeated_ids = F.array_repeat(
        "id", F.when(F.col("id") < num_duplicates, 2).otherwise(1)
    )
    ids_df = spark.range(rows, numPartitions=num_partitions).select(
        F.explode(repeated_ids).alias("number")
    )
    hashed_df = ids_df.select(
        F.md5(F.concat(F.lit(f"{seed}:"), "number")).alias("digest")
    )
    digest = F.col("digest")
    customer_number, cents, age_seconds, store_number = (
        F.conv(digest.substr(8 * index + 1, 8), 16, 10).cast("long") % len(value_range)
        + value_range.start
        for index, value_range in enumerate(
            (CUSTOMER_NUMBERS, AMOUNT_CENTS, AGE_SECONDS, STORE_NUMBERS)
        )
    )
    return hashed_df.select(
        F.concat_ws("-", *(digest.substr(*group) for group in UUID_GROUPS)).alias(
            "transaction_id"
        ),
        F.concat(F.lit("C"), customer_number).alias("customer_id"),
        (cents / 100.0).alias("amount"),
        (time_literal(end_time) - age_seconds * F.expr("INTERVAL 1 SECOND")).alias(
            "txn_ts"
        ),
        F.concat(F.lit("STORE_"), store_number).alias("merchant"),
    )
