"""Load landing CSV files into a file metadata table and a table of numbered lines.

The lines are materialized once, so validation and ingestion see the same content even if the sender
replaces a file between the two steps.
"""

import hashlib
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.operators.skew import broadcast_or_lookup_join
from tallylake.sources.csv_export import get_current_export, has_exports
from tallylake.sources.files import Entry, Folder, escape_glob
from tallylake.sources.tables import TABLE_SCHEMAS
from tallylake.sources.text_lines import read_numbered_lines
from tallylake.workspace import materialize, create_metadata_df

CSV_FILE_PATTERN = "[^._]*.csv"


def land_csv_files(
    spark: SparkSession, location: str, skip_ids: Collection[int] = ()
) -> tuple[DataFrame, DataFrame]:
    """Read a CSV file, or a folder's ``*.csv`` files, into ``landing_files`` and ``landing_lines`` DataFrames.

    An export location resolves to its current export. A file's modification time is used as its arrival time.
    Files whose IDs are in ``skip_ids`` are not read.
    """
    file_schema, line_schema = (
        StructType.fromDDL(TABLE_SCHEMAS[name])
        for name in ("landing_files", "landing_lines")
    )
    folder_path, entries = _list_files(spark, location)
    entries = [entry for entry in entries if _compute_file_id(entry) not in skip_ids]
    if not entries:
        return create_metadata_df(spark, [], file_schema), create_metadata_df(
            spark, [], line_schema
        )

    records = [
        {
            "file_id": _compute_file_id(e),
            "file_name": e.name,
            "arrived_at": e.modified_at,
        }
        for e in entries
    ]
    files_df = create_metadata_df(spark, records, file_schema).drop("header_line")
    lines_df = read_numbered_lines(
        spark, [escape_glob(f"{folder_path}/{entry.name}") for entry in entries]
    ).select(
        F.substring_index("path", "/", -1).alias("file_name"), "line_id", "raw_line"
    )
    headers_df = lines_df.filter(F.col("line_id") == 0).select(
        "file_name", F.col("raw_line").alias("header_line")
    )
    files_df = materialize(files_df.join(headers_df, "file_name", "left"))
    return (
        files_df.select(*file_schema.names),
        broadcast_or_lookup_join(
            lines_df.filter(F.col("line_id") > 0), files_df, ["file_name"]
        ).select(*line_schema.names),
    )


def list_file_ids(spark: SparkSession, location: str) -> set[int]:
    """Return the IDs of the files that ``land_csv_files`` would read."""
    return set(map(_compute_file_id, _list_files(spark, location)[1]))


def _list_files(spark: SparkSession, location: str) -> tuple[str, Sequence[Entry]]:
    source = Folder(spark, location)
    if not source.exists():
        raise FileNotFoundError(f"no deliveries at {location}")
    if source.is_file():
        parent, _, name = source.location.rpartition("/")
        return parent or ".", Folder(spark, parent or ".").entries(escape_glob(name))
    if has_exports(spark, location):
        if source.names(CSV_FILE_PATTERN):
            raise ValueError(f"{location} holds both exports and other CSV files")
        source = Folder(spark, get_current_export(spark, location))
    return source.location, source.entries(CSV_FILE_PATTERN)


def _compute_file_id(entry: Entry) -> int:
    """Hash the file's name, size and modification time, since a sender may reuse the same name every day."""
    identity = f"{entry.name}/{entry.size}/{entry.modified_at.isoformat()}"
    return (
        int.from_bytes(
            hashlib.blake2b(identity.encode(), digest_size=8).digest(), "big"
        )
        >> 1
    )
