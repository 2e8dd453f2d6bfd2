"""Jobs that export lake data and load-test batches in the delivery format, and ingest exports into a lake."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tallylake.plans.ingest import IngestReport
from tallylake.sources.csv_export import read_export, write_export
from tallylake.sources.csv_files import list_file_ids
from tallylake.sources.deliveries import parse_file_ids, to_file_sources
from tallylake.sources.lake import open_lake
from tallylake.sources.lake_writer import LakeWriter
from tallylake.sources.synthetic import generate_transactions
from tallylake.sources.tables import read_table
from tallylake.workspace import new_folder_path

log = logging.getLogger(__name__)


def ingest_export(location: str, lake: LakeWriter) -> IngestReport:
    """Append the current export at ``location`` as one version, unless it has already been ingested.

    Unlike a delivery, an export may contain multiline fields and non-finite amounts. Raises
    ``FileNotFoundError`` if the location has no CSV files.
    """
    file_ids = list_file_ids(lake.spark, location)
    if not file_ids:
        raise FileNotFoundError(f"no CSV file at {location}")
    ingested_ids = file_ids & parse_file_ids(lake.sources)
    if ingested_ids == file_ids:
        return IngestReport([], 0, {})
    if ingested_ids:
        raise ValueError(
            f"{len(ingested_ids)} of the {len(file_ids)} files at {location} were ingested on their own already"
        )
    commit = lake.append(
        read_export(lake.spark, location), sources=to_file_sources(file_ids)
    )
    log.info("appended %d rows from %d files", commit.num_output_rows, len(file_ids))
    return IngestReport([commit], commit.num_output_rows, {})


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lake's current rows to CSV and read them back."""
    location = new_folder_path(spark, "export")
    write_export(open_lake(spark, data_dir).rows(), location)
    return read_export(spark, location)


def load_test_batch(
    spark: SparkSession, data_dir: str, end_time: datetime = datetime(2025, 4, 29)
) -> DataFrame:
    """Write a deterministic synthetic CSV batch with as many rows as the lake and read it back."""
    location = new_folder_path(spark, "load-test")
    row_count = read_table(spark, data_dir, "lake_txns").count()
    write_export(generate_transactions(spark, end_time, row_count), location)
    return read_export(spark, location)
