"""Lake maintenance: copy, restore, compaction and version expiry."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tallylake.functions.money import from_cents, sum_valid_cents
from tallylake.functions.times import transaction_date
from tallylake.operators.joins import join_null_safe
from tallylake.plans.working_copies import create_working_lake
from tallylake.reports.history import (
    FILE_METRICS,
    report_history,
    compute_version_sizes,
)
from tallylake.schemas import FIELDS, extend_schema
from tallylake.session import SMALL_PARTITION_SETTINGS, step_defaults
from tallylake.sources.deliveries import parse_file_ids, to_file_sources
from tallylake.sources.lake import (
    COMPACT,
    Commit,
    Lake,
    open_lake,
    read_stored_rows,
    widening,
    commit_version_filter,
)
from tallylake.sources.lake_writer import LakeWriter, StagedWrite
from tallylake.workspace import create_metadata_df, new_folder_path

DEFAULT_RETENTION = timedelta(days=7)
RETAINED = "retained"
NEEDED = "needed"
EXPIRED = "expired"
UNCOMMITTED = "uncommitted"
COPY_SOURCE_PREFIX = "version:"

VERSION_MAPPING_SCHEMA = extend_schema(
    StructType(), source_version=LongType(), batch_version=LongType()
)
EXPIRY_SCHEMA = extend_schema(
    StructType(), batch_version=LongType(), status=StringType(), rows_before=LongType()
)


def copy_lake(source: Lake, root: str) -> LakeWriter:
    """Copy every committed version, renumbered from 0, into a new lake, in one pass over the data.

    Ingested file ids are preserved, so ingesting into the copy does not load those files again.
    """
    version_mapping = [
        {"source_version": old, "batch_version": new}
        for new, old in enumerate(source.versions)
    ]
    renumbered = (
        source.rows_written()
        .withColumnRenamed("batch_version", "source_version")
        .join(
            F.broadcast(
                create_metadata_df(
                    source.spark, version_mapping, VERSION_MAPPING_SCHEMA
                )
            ),
            "source_version",
        )
        .drop("source_version")
    )
    history = [
        {
            "write_mode": commit.write_mode,
            "committed_at": commit.committed_at,
            "num_output_rows": source.recorded_row_count([commit]),
            "sources": [
                f"{COPY_SOURCE_PREFIX}{commit.batch_version}",
                *to_file_sources(parse_file_ids(commit.sources)),
            ],
            **widening(commit.added_fields),
        }
        for commit in source.commits
    ]
    target = LakeWriter(source.spark, root, source.base_schema)
    target.fill(renumbered, history)
    return target


def compact(lake: LakeWriter) -> Commit:
    """Compact the current snapshot into a new version with few files, each containing a single date."""
    # Rebalancing coalesces small date partitions into one task and splits any that is too large for one file.
    rebalanced = (
        lake.rows()
        .select("*", transaction_date())
        .hint("rebalance", "transaction_date")
    )
    rows = rebalanced.drop("batch_version", "transaction_date")
    with step_defaults(lake.spark, SMALL_PARTITION_SETTINGS):
        return lake.overwrite(
            rows, {"transaction_date": transaction_date()}, operation_name=COMPACT
        )


def get_retention_statuses(
    lake: Lake, retention: timedelta = DEFAULT_RETENTION
) -> dict[int, str]:
    """Classify each version as retained, needed (its rows are visible in a retained version) or expired.

    The latest version is retained, as is every version within ``retention`` of the latest commit time.
    """
    latest_commit_time = max(
        filter(None, (commit.committed_at for commit in lake.commits)), default=None
    )
    statuses = {}
    referenced_versions = set()
    is_visible = False
    for commit in reversed(lake.commits):
        version = commit.batch_version
        is_recent = (
            commit.committed_at is not None
            and latest_commit_time - commit.committed_at <= retention
        )
        is_retained = version == lake.latest_version or is_recent
        is_visible = is_visible or is_retained
        statuses[version] = (
            RETAINED
            if is_retained
            else NEEDED if is_visible or version in referenced_versions else EXPIRED
        )
        if is_visible:
            referenced_versions.update(commit.kept_versions)
        is_visible = is_visible and not commit.overwrites
    return statuses


def find_removable_folders(
    lake: LakeWriter, retention: timedelta = DEFAULT_RETENTION
) -> list[str]:
    """The data folders, below the lake's root, of expired versions and of unfinished writes."""
    statuses = get_retention_statuses(lake, retention)
    active_folders = {
        commit.data_folder
        for commit in lake.commits
        if statuses[commit.batch_version] != EXPIRED
    }
    return [folder for folder in lake.stored_folders() if folder not in active_folders]


def versioned_write_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the lake with its full history and return the copy's row, file and byte counts per commit."""
    lake_copy = copy_lake(open_lake(spark, data_dir), new_folder_path(spark, "lake"))
    source_version = F.replace(F.col("sources")[0], F.lit(COPY_SOURCE_PREFIX)).cast(
        "long"
    )
    return (
        open_lake(spark, lake_copy.root)
        .history()
        .select(
            F.col("batch_version").alias("new_version"),
            source_version.alias("batch_version"),
            "write_mode",
            "read_version",
            "is_blind_append",
            "num_output_rows",
            "num_removed_rows",
            "num_files",
            "num_output_bytes",
        )
    )


def restore_version(
    spark: SparkSession, data_dir: str, before: datetime = datetime(2025, 3, 23)
) -> DataFrame:
    """Restore the lake to its state prior to the ``before`` timestamp, as a new commit, and return its rows."""
    lake = create_working_lake(spark, data_dir)
    commit = lake.restore(lake.before_time(before).latest_version)
    return lake.rows().select(
        F.col("batch_version").alias("new_version"),
        F.lit(commit.restored_version).cast("long").alias("restored_version"),
        *FIELDS,
    )


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake by transaction date and return row statistics and file counts per date."""
    lake = create_working_lake(spark, data_dir)
    compact(lake)
    rows = lake.rows()
    daily_stats = rows.groupBy(transaction_date()).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("transaction_id").alias("id_count"),
        from_cents(sum_valid_cents()).alias("positive_amount"),
        F.min("txn_ts").alias("first_ts"),
        F.max("txn_ts").alias("last_ts"),
    )
    file_counts = (
        rows.select(transaction_date(), F.input_file_name().alias("file"))
        .groupBy("transaction_date")
        .agg(F.count_distinct("file").alias("num_files"))
    )
    return join_null_safe(daily_stats, file_counts, ["transaction_date"])


def _copy_and_apply_retention(
    spark: SparkSession, data_dir: str, retention: timedelta
) -> tuple[LakeWriter, dict[int, StagedWrite]]:
    """Copy the full lake, delete the copy's expired data and return it with its pre-deletion staged writes."""
    source = open_lake(spark, data_dir)
    lake = LakeWriter(spark, new_folder_path(spark, "lake"))
    staged = lake.stage_versions(read_stored_rows(source), source.added_fields())
    lake.mirror(source, staged)
    for folder in find_removable_folders(lake, retention):
        lake.discard(folder)
    return lake, staged


def expire_old_versions(
    spark: SparkSession, data_dir: str, retention: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """Apply retention to a full copy of the lake and count each version's rows before and after."""
    lake, staged = _copy_and_apply_retention(spark, data_dir, retention)
    statuses = {
        **dict.fromkeys(staged, UNCOMMITTED),
        **get_retention_statuses(lake, retention),
    }
    counts_before = [
        {
            "batch_version": version,
            "status": status,
            "rows_before": staged.get(version, StagedWrite()).num_output_rows,
        }
        for version, status in statuses.items()
    ]
    counts_after = lake.stored_metrics().select(
        "batch_version", F.col("num_output_rows").alias("rows_after")
    )
    return (
        create_metadata_df(spark, counts_before, EXPIRY_SCHEMA)
        .join(counts_after, "batch_version", "left")
        .fillna(0, ["rows_after"])
    )


def history_after_retention(
    spark: SparkSession, data_dir: str, retention: timedelta = DEFAULT_RETENTION
) -> DataFrame:
    """Apply retention to a full copy of the lake and report every commit, expired or not, from its metadata.

    The report reads no data files. ``is_readable`` is true if the commit's rows are visible in a retained version.
    """
    lake = open_lake(
        spark, _copy_and_apply_retention(spark, data_dir, retention)[0].root
    )
    report_history(lake)
    readable_versions = (
        version
        for version, status in get_retention_statuses(lake, retention).items()
        if status != EXPIRED
    )
    return compute_version_sizes(lake).select(
        "batch_version",
        "committed_at",
        "operation_name",
        "write_mode",
        F.col("rows_written").alias("num_output_rows"),
        "rows_visible",
        *FILE_METRICS,
        commit_version_filter(lake.commits_of(readable_versions)).alias("is_readable"),
    )
