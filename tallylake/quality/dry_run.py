"""Dry runs that show how pending deliveries would affect the lake, without writing to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.cleaning import (
    PAYLOAD_COLUMNS,
    TOTALS_PAYLOAD_COLUMNS,
    distinct_ids,
    drop_duplicate_ids,
    match_ids,
)
from tallylake.operators.totals import compare_totals
from tallylake.quality.deliveries import ACCEPTED, validate_files
from tallylake.schemas import TOTAL_KEY
from tallylake.sources.deliveries import Deliveries, open_deliveries
from tallylake.sources.lake import open_lake
from tallylake.workspace import collect_metadata, materialize


def estimate_total_changes(deliveries: Deliveries, lake_rows: DataFrame) -> DataFrame:
    """Compute how much a strict ingest of the deliveries would change each daily total, as ``change_cents``.

    A change can be negative when an incoming row sorts before an existing row with the same id
    and replaces it during deduplication.
    """
    accepted_files = collect_metadata(
        validate_files(deliveries)
        .filter(F.col("verdict") == ACCEPTED)
        .select("file_id"),
        "files",
    )
    columns = ["transaction_id", *TOTALS_PAYLOAD_COLUMNS]
    incoming_df = materialize(
        deliveries.good_rows([file.file_id for file in accepted_files]).select(*columns)
    )
    matched_df = match_ids(lake_rows.select(*columns), distinct_ids(incoming_df))
    combined_df = matched_df.withColumn("is_stored", F.lit(True)).unionByName(
        incoming_df, allowMissingColumns=True
    )
    change_cents = F.zeroifnull("new_cents") - F.zeroifnull("old_cents")
    comparison_df = compare_totals(
        combined_df, in_old=F.col("is_stored"), in_new=F.lit(True)
    )
    return comparison_df.filter(change_cents != 0).select(
        *TOTAL_KEY, change_cents.alias("change_cents")
    )


def count_id_overlaps(deliveries: Deliveries, lake_rows: DataFrame) -> DataFrame:
    """Count each file's ids that are new, resent unchanged, or changed relative to the deduplicated lake."""
    payload = F.struct(*PAYLOAD_COLUMNS)
    incoming_df = (
        deliveries.good_rows()
        .filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id", "file_id")
        .agg(F.min(payload).alias("least"), F.max(payload).alias("greatest"))
    )
    existing_df = drop_duplicate_ids(lake_rows).select(
        "transaction_id", payload.alias("stored")
    )
    is_unchanged = (F.col("least") == F.col("stored")) & (
        F.col("greatest") == F.col("stored")
    )
    return (
        incoming_df.join(existing_df, "transaction_id", "left")
        .groupBy("file_id")
        .agg(
            F.count_if(F.col("stored").isNull()).alias("new_ids"),
            F.count_if(is_unchanged).alias("resent_ids"),
            F.count_if(~is_unchanged).alias("changed_ids"),
        )
    )


def delivery_impact(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Report which daily totals the pending deliveries would change, and by how much, without ingesting them."""
    return estimate_total_changes(
        open_deliveries(spark, data_dir), open_lake(spark, lake_dir or data_dir).rows()
    )


def delivery_id_overlap(
    spark: SparkSession, data_dir: str, lake_dir: str | None = None
) -> DataFrame:
    """Count new, resent and corrected transactions in each delivered file, to help choose an ingest strategy."""
    return count_id_overlaps(
        open_deliveries(spark, data_dir), open_lake(spark, lake_dir or data_dir).rows()
    )
