"""Ingestion of deliveries into the lake: strict, with quarantine, with schema evolution, or as a full reload."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallylake.functions.money import from_cents, sum_valid_cents
from tallylake.functions.times import transaction_date
from tallylake.plans.working_copies import create_working_lake
from tallylake.quality.deliveries import ACCEPTED, validate_files
from tallylake.schemas import FIELDS
from tallylake.sources.deliveries import (
    STORED,
    Deliveries,
    parse_file_ids,
    to_file_sources,
    in_files,
    names_are_distinct,
    open_deliveries,
    unknown_names,
)
from tallylake.sources.lake import APPEND, Commit, widening
from tallylake.sources.lake_writer import RESERVED_NAMES, LakeWriter, StagedWrite
from tallylake.workspace import (
    collect_metadata,
    create_metadata_df,
    new_folder_path,
    write_temp_table,
)

log = logging.getLogger(__name__)

LINE_POSITION_COLUMNS = ("line_id", "file_id")
QUARANTINE_SCHEMA = (
    StructType().add("status", StringType()).add("raw_line", StringType())
)
FILE_VERSION_SCHEMA = (
    StructType().add("file_id", LongType()).add("batch_version", LongType())
)

# A delivered column with one of these names is stored with a prefix.
RESERVED_COLUMN_NAMES = RESERVED_NAMES | {"", "txn_ts", "transaction_date", "_metadata"}
NAME_COLLISION_PREFIX = "delivered_"


@dataclass(frozen=True)
class IngestReport:
    """Result of a file-level ingest: the commits made, the number of lines read and each rejected file's reason."""

    commits: list[Commit]
    lines_read: int
    refused: dict[int, str]


def ingest_files(deliveries: Deliveries, lake: LakeWriter) -> IngestReport:
    """Append each valid file as one version, in arrival order, and reject invalid files entirely.

    Files already recorded in the lake's history are skipped, so the job is safe to rerun after an interruption.
    Each line is parsed once into a temporary table that is used for both validation and the append.
    """
    pending = deliveries.without(parse_file_ids(lake.sources))
    parsed_df = write_temp_table(
        pending.parsed.select(*LINE_POSITION_COLUMNS, "status", *FIELDS), "parsed"
    )
    files = collect_in_arrival_order(validate_files(pending, parsed_df))
    accepted_files = {file.file_id: () for file in files if file.verdict == ACCEPTED}
    commits = append_by_file(parsed_df.select("file_id", *FIELDS), accepted_files, lake)
    return build_ingest_report(
        commits,
        files,
        {file.file_id: file.verdict for file in files if file.verdict != ACCEPTED},
    )


def collect_in_arrival_order(files_df: DataFrame) -> list[Row]:
    return sorted(
        collect_metadata(files_df, "files"),
        key=lambda file: (file.arrived_at, file.file_id),
    )


def append_by_file(
    df: DataFrame, new_fields: Mapping[int, Sequence[StructField]], lake: LakeWriter
) -> list[Commit]:
    """Stage the rows of the given files in one pass, then commit each file as its own version.

    ``new_fields`` maps the id of every file to append to the fields, if any, that it adds to the schema.
    """
    if not new_fields:
        return []
    versions = [
        {"file_id": file_id, "batch_version": n}
        for n, file_id in enumerate(new_fields, lake.next_version)
    ]
    versions_df = F.broadcast(
        create_metadata_df(lake.spark, versions, FILE_VERSION_SCHEMA)
    )
    staged = lake.stage_versions(
        df.join(versions_df, "file_id"),
        [field for fields in new_fields.values() for field in fields],
    )
    return [
        lake.commit(
            staged.get(lake.next_version, StagedWrite()),
            APPEND,
            sources=to_file_sources([file_id]),
            **widening(fields),
        )
        for file_id, fields in new_fields.items()
    ]


def build_ingest_report(
    commits: list[Commit], files: Sequence[Row], rejections: dict[int, str]
) -> IngestReport:
    for file in files:
        if file.file_id in rejections:
            log.warning("refused %s: %s", file.file_name, rejections[file.file_id])
    lines_read = sum(file.data_lines for file in files)
    log.info(
        "read %d lines, appended %d files, refused %d",
        lines_read,
        len(commits),
        len(rejections),
    )
    return IngestReport(commits, lines_read, rejections)


def open_quarantine(spark: SparkSession, root: str) -> LakeWriter:
    """Open the versioned table that stores each invalid line with its file, position and rejection reason."""
    return LakeWriter(spark, root, QUARANTINE_SCHEMA)


def good_lines(parsed: DataFrame) -> DataFrame:
    """Select the valid lines of ``Deliveries.parsed`` for the lake."""
    return parsed.filter(F.col("status") == STORED).select(
        *LINE_POSITION_COLUMNS, *FIELDS
    )


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Select the invalid lines of ``Deliveries.parsed`` for the quarantine table."""
    return parsed.filter(F.col("status") != STORED).select(
        *LINE_POSITION_COLUMNS, *QUARANTINE_SCHEMA.names
    )


def ingest_lines(
    deliveries: Deliveries, lake: LakeWriter, quarantine: LakeWriter
) -> None:
    """Append valid lines to the lake and invalid lines to the quarantine table.

    Each table tracks the files it has ingested, so a rerun catches up whichever table is behind.
    """
    delivered_ids = {
        row.file_id
        for row in collect_metadata(deliveries.files.select("file_id"), "files")
    }
    for table, select_lines in ((quarantine, bad_lines), (lake, good_lines)):
        if pending_ids := sorted(delivered_ids - parse_file_ids(table.sources)):
            lines_df = select_lines(deliveries.parsed.filter(in_files(pending_ids)))
            commit = table.append(lines_df, sources=to_file_sources(pending_ids))
            log.info("appended %d lines to %s", commit.num_output_rows, table.root)


def ingest_with_new_columns(deliveries: Deliveries, lake: LakeWriter) -> Commit | None:
    """Append the valid lines of files with a ``transaction_id`` column, adding unknown columns as strings.

    Existing data is not rewritten and reads the new columns as null. Previously ingested files are skipped.
    """
    has_valid_header = names_are_distinct() & F.array_contains(
        "column_names", "transaction_id"
    )
    headers_df = (
        deliveries.without(parse_file_ids(lake.sources))
        .headers()
        .filter(has_valid_header)
    )
    files = collect_metadata(
        headers_df.select("file_id", unknown_names().alias("unknown")), "files"
    )
    if not files:
        return None
    extra_names = sorted({name for file in files for name in file.unknown})
    columns = resolve_column_names(extra_names)
    valid_df = (
        deliveries.only([file.file_id for file in files])
        .parse(has_valid_header, extra_names)
        .filter(F.col("status") == STORED)
        .select(
            *FIELDS,
            *(
                F.col("further_cells")[index].alias(column)
                for index, column in enumerate(columns)
            ),
        )
    )
    new_columns = [column for column in columns if column not in lake.schema().names]
    log.info("widening the lake by %s", new_columns)
    new_fields = [StructField(column, StringType()) for column in new_columns]
    return lake.append(
        valid_df, new_fields, sources=to_file_sources(file.file_id for file in files)
    )


def resolve_column_names(header_names: Sequence[str]) -> list[str]:
    """Map unknown header names to lake column names, prefixing reserved names until they no longer collide."""
    columns = []
    for name in header_names:
        column = name
        while column in RESERVED_COLUMN_NAMES or (
            column != name and column in header_names
        ):
            column = NAME_COLLISION_PREFIX + column
        columns.append(column)
    return columns


def reload_lake(
    deliveries: Deliveries, lake: LakeWriter, allow_no_files: bool = False
) -> Commit:
    """Overwrite the lake with the valid delivered lines in a single commit.

    Unless ``allow_no_files`` is set, finding no usable file raises ``FileNotFoundError``, since a wrong
    location is more likely than an intentional truncation.
    """
    file_ids = deliveries.fitting_files()
    if not file_ids and not allow_no_files:
        raise FileNotFoundError(
            f"no delivered file has a fitting header, so {lake.root} is not reloaded"
        )
    return lake.overwrite(
        deliveries.good_rows().select("file_id", *FIELDS),
        sources=to_file_sources(file_ids),
    )


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each valid delivered file to the lake as its own version and return the appended rows."""
    lake = create_working_lake(spark, data_dir)
    report = ingest_files(open_deliveries(spark, data_dir), lake)
    return lake.rows_written(report.commits, lineage=["file_id"]).select(
        "file_id", "batch_version", *FIELDS
    )


def csv_ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid delivered lines, quarantine invalid ones with a reason, and return the union of both tables."""
    lake = LakeWriter(spark, new_folder_path(spark, "lake"))
    quarantine = open_quarantine(spark, new_folder_path(spark, "quarantine"))
    ingest_lines(open_deliveries(spark, data_dir), lake, quarantine)
    return (
        lake.rows(LINE_POSITION_COLUMNS)
        .withColumn("status", F.lit(STORED))
        .unionByName(quarantine.rows(LINE_POSITION_COLUMNS), allowMissingColumns=True)
        .select(*LINE_POSITION_COLUMNS, "status", *FIELDS, "raw_line")
    )


def schema_evolution_append(
    spark: SparkSession,
    data_dir: str,
    new_columns: Sequence[str] = ("terminal_no", "channel"),
) -> DataFrame:
    """Append deliveries with schema evolution and return the lake's rows, including ``new_columns``."""
    lake = create_working_lake(spark, data_dir)
    ingest_with_new_columns(open_deliveries(spark, data_dir), lake)
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in new_columns
        if name not in lake.schema().names
    }
    return lake.rows().withColumns(missing_columns).select(*FIELDS, *new_columns)


def versioned_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the lake from the deliveries and compare the new and previous snapshots by date."""
    lake = create_working_lake(spark, data_dir)
    previous_commits = lake.visible_commits()
    reload_lake(open_deliveries(spark, data_dir), lake, allow_no_files=True)
    previous_df = lake.rows_written(previous_commits).withColumn(
        "snapshot_name", F.lit("previous")
    )
    return (
        previous_df.unionByName(lake.rows().withColumn("snapshot_name", F.lit("new")))
        .groupBy("snapshot_name", transaction_date())
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("transaction_id").alias("id_count"),
            from_cents(sum_valid_cents()).alias("positive_amount"),
        )
    )
