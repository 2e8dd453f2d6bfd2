"""Jobs that build the cleaned transaction table and audit the rows dropped by cleaning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.money import (
    amount_cents,
    from_cents,
    is_finite,
    is_valid_amount,
)
from tallylake.functions.times import transaction_date
from tallylake.operators.cleaning import (
    PAYLOAD_COLUMNS,
    clean,
    drop_duplicate_ids,
    keep_valid_amounts,
)
from tallylake.operators.joins import join_null_safe
from tallylake.operators.skew import find_hot_keys, with_group_aggregates
from tallylake.operators.totals import has_non_null_key
from tallylake.schemas import FIELDS
from tallylake.sources.lake import open_lake
from tallylake.workspace import new_folder_path, store


def build_cleaned_table(df: DataFrame) -> DataFrame:
    """Return the cleaned transactions with each id's row count (``copies``) and earliest version."""
    cleaned_df = clean(
        df, F.count("*").alias("copies"), F.min("batch_version").alias("first_version")
    )
    return cleaned_df.select(*FIELDS, "transaction_date", "copies", "first_version")


def get_dropped_rows(df: DataFrame) -> DataFrame:
    """Return every row dropped by cleaning, once per occurrence, with its ``reason``."""
    # The serial is only a tiebreaker between identical rows, so it does not matter which gets the lowest.
    numbered_df = df.withColumn("serial", F.monotonically_increasing_id())
    sort_key = F.struct(
        F.struct(*PAYLOAD_COLUMNS).alias("payload"), "batch_version", "serial"
    )
    hot_ids = find_hot_keys(df, ["transaction_id"])
    with_survivor_df = with_group_aggregates(
        numbered_df, hot_ids, store_hot=True, survivor=F.min(sort_key)
    )
    amount = F.col("amount")
    reason = (
        F.when(
            F.struct(*PAYLOAD_COLUMNS) != F.col("survivor.payload"),
            "conflicting_duplicate",
        )
        .when(F.col("serial") != F.col("survivor.serial"), "exact_duplicate")
        .when(amount.isNull(), "null_amount")
        .when(~is_finite(), "non_finite_amount")
        .when(amount == 0, "zero_amount")
        .when(amount < 0, "negative_amount")
    )
    return with_survivor_df.select(
        *FIELDS, "batch_version", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Compute input, duplicate, invalid and clean row counts per date, with clean and unservable amounts."""
    input_counts_df = df.groupBy(transaction_date()).agg(F.count("*").alias("rows_in"))
    deduped_totals_df = (
        drop_duplicate_ids(df, merchant=False)
        .select(
            "customer_id",
            transaction_date(),
            F.when(is_valid_amount(), amount_cents()).alias("cents"),
        )
        .groupBy("transaction_date")
        .agg(
            F.count("*").alias("survivors"),
            F.count("cents").alias("clean_rows"),
            F.sum("cents").alias("clean_cents"),
            F.sum(F.when(~has_non_null_key(), F.col("cents"))).alias(
                "unservable_cents"
            ),
        )
    )
    return (
        join_null_safe(input_counts_df, deduped_totals_df, ["transaction_date"], "left")
        .fillna(0)
        .select(
            "transaction_date",
            "rows_in",
            (F.col("rows_in") - F.col("survivors")).alias("duplicate_rows"),
            (F.col("survivors") - F.col("clean_rows")).alias("invalid_rows"),
            "clean_rows",
            from_cents("clean_cents").alias("clean_amount"),
            from_cents("unservable_cents").alias("unservable_amount"),
        )
    )


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest committed record for each id, with the number of duplicates it ``superseded``."""
    sort_key = F.struct(
        (-F.col("batch_version")).alias("age"), *PAYLOAD_COLUMNS, "batch_version"
    )
    return (
        df.groupBy("transaction_id")
        .agg(F.min(sort_key).alias("latest"), (F.count("*") - 1).alias("superseded"))
        .select("transaction_id", "latest.*", "superseded")
        .drop("age")
    )


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned transaction table: one row per id, valid amounts only, with the transaction date."""
    return store(
        build_cleaned_table(open_lake(spark, data_dir).rows()),
        new_folder_path(spark, "clean"),
    )


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine every current row dropped by cleaning, with the rejection reason."""
    return store(
        get_dropped_rows(open_lake(spark, data_dir).rows()),
        new_folder_path(spark, "rejected"),
    )


def cleaning_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily control totals for reconciling rows and amounts between the lake and the served table."""
    return compute_control_totals(open_lake(spark, data_dir).rows())


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the current rows by id without validating amounts."""
    return drop_duplicate_ids(open_lake(spark, data_dir).rows())


def dedup_latest_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by keeping the latest committed record, treating re-sent rows as corrections."""
    return get_latest_records(open_lake(spark, data_dir).rows())


def positive_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current rows that have a valid amount, with the transaction date and without deduplication."""
    return keep_valid_amounts(open_lake(spark, data_dir).rows()).select(
        *FIELDS, transaction_date()
    )
