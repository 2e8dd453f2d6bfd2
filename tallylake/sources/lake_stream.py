"""A Structured Streaming source for the lake, supporting both layouts.

A file stream reads each file once, but data files appear before their commit, which may never
happen. Versions found to be uncommitted are therefore deferred: the stream permanently skips their
files and reads their rows from a copy made once the version is committed.
"""

from collections.abc import Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallylake.schemas import FIELDS, TRANSACTION_SCHEMA, extend_schema
from tallylake.sources.files import Folder, StateLog
from tallylake.sources.lake import (
    Commit,
    Lake,
    has_own_history,
    open_lake,
    commit_version_filter,
)
from tallylake.sources.lake_writer import DATA_FOLDER, VERSION_PARTITION, LakeWriter
from tallylake.sources.tables import (
    TABLE_SCHEMAS,
    read_table,
    stream_parquet,
    stream_table,
)
from tallylake.workspace import collect_metadata

DATA_FOLDER_PATTERN = rf".*/({DATA_FOLDER}/[^/]+/{VERSION_PARTITION}=[^/]+)/"
FOLLOWER_STATE_FOLDER = "_following"
DEFERRED_ROWS_SCHEMA = extend_schema(TRANSACTION_SCHEMA, source_version=LongType())


class LakeOverwrittenError(RuntimeError):
    """The lake was overwritten, so a stream that consumed its earlier data must restart from scratch."""


def stream_current_rows(
    spark: SparkSession, location: str, state_root: str
) -> DataFrame:
    """Stream the lake's current snapshot. On resume, emit the rows committed since the last run.

    State is persisted between runs under ``state_root``, alongside the stream's checkpoint.
    A stream cannot retract rows, so resuming after an overwrite raises ``LakeOverwrittenError``. Compactions
    do not change any rows and are skipped.
    """
    lake, state_log = open_lake(spark, location), StateLog(
        spark, f"{state_root}/{FOLLOWER_STATE_FOLDER}"
    )
    if state_log.state:
        lake = lake.ignoring_compactions(after=state_log.state["last_overwrite"])
    last_overwrite = max(
        (commit.batch_version for commit in lake.commits if commit.overwrites),
        default=None,
    )
    if state_log.state and state_log.state["last_overwrite"] != last_overwrite:
        raise LakeOverwrittenError(
            f"version {last_overwrite} replaced the content of {lake.root}"
        )
    deferred_versions = _record_deferred_versions(
        lake, state_log, last_overwrite=last_overwrite
    )
    return _stream(
        lake, lake.holders(lake.visible_commits()), deferred_versions, state_root
    ).select(*FIELDS)


def stream_written_rows(lake: Lake, state_root: str) -> DataFrame:
    """Like ``stream_current_rows``, but emit every committed row with its version, including overwritten rows."""
    lake = lake.ignoring_compactions(after=None)
    deferred_versions = _record_deferred_versions(
        lake, StateLog(lake.spark, f"{state_root}/{FOLLOWER_STATE_FOLDER}")
    )
    return _stream(lake, lake.commits, deferred_versions, state_root)


def _stream(
    lake: Lake,
    data_commits: Sequence[Commit],
    deferred_versions: set[int],
    state_root: str,
) -> DataFrame:
    """Stream the rows in these commits' own data files, reading deferred versions from their copies."""
    spark = lake.spark
    schema_ddl = TABLE_SCHEMAS["lake_txns"]
    deferred_lake = _copy_committed(
        lake,
        deferred_versions,
        LakeWriter(spark, f"{state_root}/held_back", DEFERRED_ROWS_SCHEMA),
    )
    commits = [
        commit
        for commit in data_commits
        if commit.batch_version not in deferred_versions
    ]
    is_untracked = (F.col("batch_version") >= lake.next_version) & ~F.col(
        "batch_version"
    ).isin(list(deferred_versions))

    streams = [
        _stream_data_files(deferred_lake, DEFERRED_ROWS_SCHEMA.toDDL()).filter(
            _in_commit_folders(deferred_lake.commits)
        )
    ]
    if has_own_history(spark, lake.root):
        streams.append(
            _filter_visible_or_fail(
                _stream_data_files(lake, schema_ddl),
                _in_commit_folders(commits),
                is_untracked,
            )
        )
        for path in dict.fromkeys(
            commit.external_path for commit in lake.commits if commit.external_path
        ):
            version_filter = commit_version_filter(
                [commit for commit in commits if commit.external_path == path]
            )
            streams.append(
                stream_parquet(spark, path, schema_ddl).filter(version_filter)
            )
    else:
        streams.append(
            _filter_visible_or_fail(
                stream_table(spark, lake.root, "lake_txns"),
                commit_version_filter(commits),
                is_untracked,
            )
        )
    return reduce(DataFrame.union, streams).toDF(*FIELDS, "batch_version")


def _record_deferred_versions(
    lake: Lake, state_log: StateLog, **extra_state
) -> set[int]:
    """Persist and return the versions found uncommitted in this or any earlier run."""
    deferred_versions = _find_uncommitted_versions(lake).union(
        state_log.state["held_back"] if state_log.state else ()
    )
    if (
        state := {"held_back": sorted(deferred_versions), **extra_state}
    ) != state_log.state:
        state_log.publish(state)
    return deferred_versions


def _find_uncommitted_versions(lake: Lake) -> set[int]:
    if has_own_history(lake.spark, lake.root):
        folders = Folder(lake.spark, f"{lake.root}/{DATA_FOLDER}").names(
            f"*/{VERSION_PARTITION}=*"
        )
        return {
            version
            for name in folders
            if (version := int(name.split("=")[1])) >= lake.next_version
        }
    uncommitted_df = read_table(lake.spark, lake.root, "lake_txns").filter(
        F.col("batch_version") >= lake.next_version
    )
    return {
        row[0]
        for row in collect_metadata(
            uncommitted_df.select("batch_version").distinct(), "unfinished writes"
        )
    }


def _copy_committed(
    lake: Lake, deferred_versions: Collection[int], deferred_lake: LakeWriter
) -> LakeWriter:
    for commit in lake.commits_of(deferred_versions):
        if (source := f"version:{commit.batch_version}") not in deferred_lake.sources:
            commit_df = lake.rows_held([commit]).select(
                *FIELDS, F.col("batch_version").alias("source_version")
            )
            deferred_lake.append(commit_df, sources=[source])
    return deferred_lake


def _stream_data_files(lake: Lake, schema_ddl: str) -> DataFrame:
    return stream_parquet(
        lake.spark, f"{lake.root}/{DATA_FOLDER}", schema_ddl, recursiveFileLookup=True
    )


def _in_commit_folders(commits: Sequence[Commit]) -> Column:
    """Match rows by commit folder, excluding orphaned files from interrupted writes of the same version."""
    folder = F.regexp_extract("_metadata.file_path", DATA_FOLDER_PATTERN, 1)
    return folder.isin([commit.data_folder for commit in commits if commit.data_folder])


def _filter_visible_or_fail(
    df: DataFrame, is_visible: Column, is_untracked: Column
) -> DataFrame:
    """Keep visible rows. Untracked files that land as a run starts fail the micro-batch, which the next run retries."""
    tracked_version_check = F.when(
        is_untracked,
        F.raise_error("an unfinished write appeared as the stream started"),
    ).otherwise(True)
    return df.filter(is_visible | is_untracked).filter(tracked_version_check)
