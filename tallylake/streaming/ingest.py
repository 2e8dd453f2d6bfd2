"""Append-only streaming jobs: CSV line ingestion and exactly-once deduplication by transaction ID."""

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans.ingest import (
    LINE_POSITION_COLUMNS,
    bad_lines,
    good_lines,
    open_quarantine,
)
from tallylake.schemas import FIELDS
from tallylake.sources.deliveries import Deliveries, stream_deliveries
from tallylake.sources.lake_stream import stream_current_rows
from tallylake.sources.lake_writer import LakeWriter
from tallylake.streaming.runner import (
    append_once,
    deduplicate_stream,
    run_available_batches,
)
from tallylake.workspace import new_folder_path


def ingest_line_stream(
    deliveries: Deliveries, lake: LakeWriter, quarantine: LakeWriter
) -> None:
    """Append valid lines from a delivery stream to the lake, and invalid lines to the quarantine table."""

    def process_batch(parsed_df: DataFrame, batch_id: int) -> None:
        append_once(quarantine, bad_lines(parsed_df), batch_id)
        append_once(lake, good_lines(parsed_df), batch_id)

    run_available_batches(deliveries.parsed, lake.root, process_batch)


def append_new_ids(rows: DataFrame, lake: LakeWriter) -> None:
    """Append one row per transaction ID when it first appears, dropping duplicates however late they arrive."""
    deduplicated_df = deduplicate_stream(rows.select(*FIELDS), ["transaction_id"])
    run_available_batches(
        deduplicated_df,
        lake.root,
        lambda batch_df, batch_id: append_once(lake, batch_df, batch_id),
    )


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines exactly once as they arrive, quarantining invalid lines."""
    deliveries = stream_deliveries(spark, data_dir)
    lake = LakeWriter(spark, new_folder_path(spark, "lake"))
    ingest_line_stream(
        deliveries, lake, open_quarantine(spark, new_folder_path(spark, "quarantine"))
    )
    return lake.rows(LINE_POSITION_COLUMNS).select(*LINE_POSITION_COLUMNS, *FIELDS)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lake's rows and deduplicate them by transaction ID."""
    sink = LakeWriter(spark, new_folder_path(spark, "unique"))
    append_new_ids(stream_current_rows(spark, data_dir, sink.root), sink)
    return sink.rows().select(*FIELDS)
