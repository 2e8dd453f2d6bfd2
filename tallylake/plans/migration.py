"""Migrate a Parquet table backed by a JSON commit log to a lake, preserving its history."""

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tallylake.functions.times import instant_to_utc
from tallylake.operators.skew import broadcast_or_lookup_join
from tallylake.reports.commit_logs import (
    COMMIT_KEY,
    build_commit_history,
    compute_version_sizes,
)
from tallylake.sources.commit_log import get_added_files, open_commit_logs
from tallylake.sources.files import escape_glob
from tallylake.sources.lake import APPEND, OVERWRITE
from tallylake.sources.lake_writer import LakeWriter
from tallylake.sources.text_lines import decode_path
from tallylake.workspace import collect_metadata, materialize


def import_logged_table(spark: SparkSession, log_folder: str, root: str) -> LakeWriter:
    """Copy every version of the table whose log is in ``log_folder`` into a new lake at ``root``.

    Data files are expected in the log folder's parent directory, with the delivery schema. A table that
    a lake cannot represent exactly is rejected: its log must be complete and contain only appends and
    full overwrites, and each version's row count must match the count in the log.
    """
    log_folder = escape_glob(str(log_folder).rstrip("/"))
    lines = open_commit_logs(spark, log_folder)
    commits = (
        build_commit_history(lines)
        .join(compute_version_sizes(lines), list(COMMIT_KEY))
        .orderBy("log_version")
    )
    history = [
        _convert_commit_details(commit, version)
        for version, commit in enumerate(collect_metadata(commits, "commits"))
    ]

    file_name = decode_path(F.substring_index("file_path", "/", -1)).alias("file_name")
    file_versions = materialize(
        get_added_files(lines).select(
            file_name, F.col("log_version").alias("batch_version")
        )
    )
    rows = _read_data_files(spark, log_folder.rpartition("/")[0] or ".")
    lake = LakeWriter(spark, root)
    lake.fill(
        broadcast_or_lookup_join(rows, file_versions, ["file_name"]).drop("file_name"),
        history,
    )
    return lake


def _convert_commit_details(commit: Row, version: int) -> dict:
    """Convert a source commit to lake commit fields, raising ``ValueError`` if it has no equivalent."""
    if commit.log_version != version:
        raise ValueError(f"the log lacks version {version}")
    if (
        commit.bad_lines
        or commit.committed_at is None
        or commit.num_output_rows is None
    ):
        raise ValueError(f"the log of version {version} is incomplete")
    if commit.operation_name != "WRITE" or (
        commit.files_removed and commit.live_files != commit.files_added
    ):
        raise ValueError(
            f"version {version} is neither an append nor a whole overwrite"
        )
    return {
        "write_mode": OVERWRITE if commit.files_removed else APPEND,
        "committed_at": commit.committed_at,
        "num_output_rows": commit.num_output_rows,
    }


def _read_data_files(spark: SparkSession, table_folder: str) -> DataFrame:
    """Read all data files and tag each row with its source ``file_name``."""
    rows = spark.read.option("mergeSchema", True).parquet(table_folder)
    rows = rows.withColumn("file_name", decode_path(F.col("_metadata.file_name")))
    if dict(rows.dtypes).get("timestamp") == "timestamp":
        rows = rows.withColumn("timestamp", instant_to_utc("timestamp"))
    return rows.withColumnRenamed("timestamp", "txn_ts")
