"""Read the lake, a versioned table of transactions.

A lake consists of Parquet data and a commit history. The snapshot at a version contains the rows of all
commits up to that version, starting from the last Overwrite. Uncommitted rows are never visible.

Two layouts are supported: the flat ``lake_txns`` and ``lake_commits`` tables of a data folder, and
a folder managed by ``LakeWriter``, with its history under ``commits``.
"""

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tallylake.schemas import TRANSACTION_SCHEMA, extend_schema
from tallylake.sources.files import Folder
from tallylake.sources.tables import read_table, table_path
from tallylake.workspace import collect_metadata, create_metadata_df

APPEND = "Append"
OVERWRITE = "Overwrite"
COMPACT = "COMPACT"
HISTORY_FOLDER = "commits"

# Up to this many history files, reading them sequentially on the driver is faster than starting a Spark job.
FEW_HISTORY_FILES = 32

# Row-level lineage columns that writers may store alongside the table's columns.
LINEAGE_TYPES = {"file_id": LongType(), "line_id": LongType(), "origin": StringType()}

# The origin of a row that an Overwrite retained unchanged.
KEPT = "kept"

COMMIT_SCHEMA = extend_schema(
    StructType(),
    batch_version=LongType(),
    committed_at=TimestampNTZType(),
    operation_name=StringType(),
    write_mode=StringType(),
    partition_by=ArrayType(StringType()),
    read_version=LongType(),
    is_blind_append=BooleanType(),
    num_files=LongType(),
    num_output_rows=LongType(),
    num_output_bytes=LongType(),
    num_removed_rows=LongType(),
    sources=ArrayType(StringType()),
    added_columns=ArrayType(StringType()),
    added_types=ArrayType(StringType()),
    data_folder=StringType(),
    external_path=StringType(),
    kept_versions=ArrayType(LongType()),
    restored_version=LongType(),
)


class UnknownVersionError(LookupError):
    """The requested version was never committed."""


class ExpiredVersionError(LookupError):
    """The requested version was committed, but its data files no longer exist."""


@dataclass(frozen=True)
class Commit:
    """An entry in the commit history.

    ``sources`` identifies the inputs that the commit ingested, so that a rerun can skip them.
    ``added_columns`` lists the columns it added to the schema, which are strings unless ``added_types``
    says otherwise. Its data files, if any, are in ``data_folder`` under the lake root or at
    ``external_path`` outside it. An Overwrite may also reuse the files of the earlier
    ``kept_versions`` instead of rewriting their rows. Metrics cover only the commit's own files.
    They are ``None`` when unknown, as the timestamp of an imported commit may be.
    """

    batch_version: int
    committed_at: datetime | None
    operation_name: str
    write_mode: str
    partition_by: Sequence[str]
    read_version: int | None
    is_blind_append: bool
    num_files: int | None = None
    num_output_rows: int | None = None
    num_output_bytes: int | None = None
    num_removed_rows: int | None = None
    sources: Sequence[str] = ()
    added_columns: Sequence[str] = ()
    added_types: Sequence[str] | None = None
    data_folder: str | None = None
    external_path: str | None = None
    kept_versions: Sequence[int] = ()
    restored_version: int | None = None

    @property
    def overwrites(self) -> bool:
        return self.write_mode == OVERWRITE

    @property
    def added_fields(self) -> list[StructField]:
        ddl_types = self.added_types or ["string"] * len(self.added_columns)
        return [
            StructField(name, DataType.fromDDL(ddl))
            for name, ddl in zip(self.added_columns, ddl_types)
        ]


def widening(fields: Sequence[StructField]) -> dict[str, list[str]]:
    """Return the ``Commit`` fields that record columns added by schema evolution."""
    return {
        "added_columns": [field.name for field in fields],
        "added_types": [field.dataType.simpleString() for field in fields],
    }


def commit_version_filter(commits: Sequence[Commit]) -> Column:
    """Build a ``batch_version`` filter for these commits, using a range to allow predicate pushdown."""
    versions = [commit.batch_version for commit in commits]
    if not versions:
        return F.lit(False)
    in_range = F.col("batch_version").between(min(versions), max(versions))
    has_gaps = len(versions) <= max(versions) - min(versions)
    return in_range & F.col("batch_version").isin(versions) if has_gaps else in_range


def read_history(spark: SparkSession, root: str) -> list[Commit]:
    """Read the commit history under a lake root; empty if nothing has been committed yet."""
    history_folder = Folder(spark, f"{root}/{HISTORY_FOLDER}")
    file_names = history_folder.names("*.json")
    if len(file_names) <= FEW_HISTORY_FILES:
        return [
            _parse_commit(line)
            for name in file_names
            for line in history_folder.read_text(name).splitlines()
        ]
    commits_df = (
        spark.read.schema(COMMIT_SCHEMA)
        .option("mode", "FAILFAST")
        .json(history_folder.location)
    )
    return [Commit(**row.asDict()) for row in collect_metadata(commits_df, "commits")]


def _parse_commit(line: str) -> Commit:
    commit = Commit(**json.loads(line))
    return replace(
        commit,
        committed_at=commit.committed_at
        and datetime.fromisoformat(commit.committed_at),
    )


class Lake:
    """A snapshot of the lake at the time it was opened. ``commits`` is its history, oldest first."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        commits: Iterable[Commit],
        base_schema: StructType = TRANSACTION_SCHEMA,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.commits = sorted(commits, key=lambda commit: commit.batch_version)
        self.base_schema = base_schema

    @property
    def versions(self) -> list[int]:
        return [commit.batch_version for commit in self.commits]

    @property
    def latest_version(self) -> int | None:
        return self.commits[-1].batch_version if self.commits else None

    @property
    def next_version(self) -> int:
        return 0 if self.latest_version is None else self.latest_version + 1

    def as_of(self, version: int) -> "Lake":
        """Return the snapshot at a committed version."""
        if version not in self.versions:
            raise UnknownVersionError(
                f"version {version} was never committed to {self.root}"
            )
        return self._up_to(version)

    def at_time(self, timestamp: datetime) -> "Lake":
        """Return the snapshot at the highest version committed at or before a UTC timestamp; empty if none."""
        versions = (
            c.batch_version
            for c in self.commits
            if c.committed_at and c.committed_at <= timestamp
        )
        return self._up_to(max(versions, default=None))

    def before_time(self, timestamp: datetime) -> "Lake":
        """Return the snapshot at the highest version committed strictly before a UTC timestamp."""
        return self.at_time(timestamp - datetime.resolution)

    def _up_to(self, version: int | None) -> "Lake":
        commits = (
            []
            if version is None
            else [c for c in self.commits if c.batch_version <= version]
        )
        return Lake(self.spark, self.root, commits, self.base_schema)

    def ignoring_compactions(self, after: int | None) -> "Lake":
        """Return an equivalent lake in which compactions above version ``after`` (all if ``None``) are no-ops."""
        commits = (
            (
                replace(commit, write_mode=APPEND, data_folder=None, external_path=None)
                if commit.operation_name == COMPACT
                and (after is None or commit.batch_version > after)
                else commit
            )
            for commit in self.commits
        )
        return Lake(self.spark, self.root, commits, self.base_schema)

    def visible_commits(self) -> list[Commit]:
        """Return the commits whose rows are visible in the latest version."""
        start = max(
            (index for index, commit in enumerate(self.commits) if commit.overwrites),
            default=0,
        )
        return self.commits[start:]

    def holders(self, commits: Sequence[Commit]) -> list[Commit]:
        """Return ``commits`` together with the earlier commits whose data files they reuse."""
        versions = {
            version
            for commit in commits
            for version in (commit.batch_version, *commit.kept_versions)
        }
        return self.commits_of(versions)

    def commits_of(self, versions: Iterable[int]) -> list[Commit]:
        requested_versions = set(versions)
        return [
            commit
            for commit in self.commits
            if commit.batch_version in requested_versions
        ]

    def recorded_row_count(self, commits: Sequence[Commit]) -> int | None:
        """Return the total row count of these commits from their metrics, or ``None`` if any count is missing."""
        counts = [commit.num_output_rows for commit in self.holders(commits)]
        return None if None in counts else sum(counts)

    def with_row_counts(self, commits: Sequence[Commit] | None = None) -> "Lake":
        """Return the lake with ``recorded_row_count`` backfilled for these commits (default: all).

        Only commits from a data folder lack a count. They are counted in one scan; no other files are read.
        """
        uncounted = [
            c
            for c in self.holders(self.commits if commits is None else commits)
            if c.num_output_rows is None
        ]
        if not uncounted:
            return self
        counts = {commit.batch_version: 0 for commit in uncounted}
        counts.update(
            collect_metadata(
                self.rows_held(uncounted).groupBy("batch_version").count(), "commits"
            )
        )
        updated_commits = (
            replace(c, num_output_rows=counts.get(c.batch_version, c.num_output_rows))
            for c in self.commits
        )
        return Lake(self.spark, self.root, updated_commits, self.base_schema)

    def row_count(self) -> int:
        """Return the row count of the latest version, even if its data has since expired."""
        visible_commits = self.visible_commits()
        return self.with_row_counts(visible_commits).recorded_row_count(visible_commits)

    def fingerprint(self) -> str:
        """Hash the commits and data paths of the latest version without reading any rows.

        Managed folders are immutable. External paths have another owner and may change, so their size is included.
        """
        data_commits = self.holders(self.visible_commits())
        commit_metadata = [
            (c.batch_version, c.committed_at, c.data_folder, c.external_path)
            for c in data_commits
        ]
        external_paths = sorted(
            {commit.external_path for commit in data_commits if commit.external_path}
        )
        sizes = [Folder(self.spark, path).usage() for path in external_paths]
        return hashlib.sha256(
            json.dumps([commit_metadata, sizes], default=datetime.isoformat).encode()
        ).hexdigest()

    def unexpired_commits(self) -> list[Commit]:
        """Return the commits whose own data files, if any, still exist."""
        paths = [
            c.external_path or (c.data_folder and f"{self.root}/{c.data_folder}")
            for c in self.commits
        ]
        missing_paths = {
            path
            for path in set(paths)
            if path and not Folder(self.spark, path).exists()
        }
        return [
            commit
            for commit, path in zip(self.commits, paths)
            if path not in missing_paths
        ]

    def added_fields(self) -> list[StructField]:
        return [field for commit in self.commits for field in commit.added_fields]

    def schema(self) -> StructType:
        """Return the table schema at the latest version."""
        return StructType([*self.base_schema, *self.added_fields()])

    def rows(self, lineage: Sequence[str] = ()) -> DataFrame:
        """Read the rows of the latest version, each with the ``batch_version`` that wrote it."""
        return self.rows_written(self.visible_commits(), lineage)

    def rows_written(
        self, commits: Sequence[Commit] | None = None, lineage: Sequence[str] = ()
    ) -> DataFrame:
        """Read the rows written by these commits (default: all), including rows that were later overwritten."""
        commits = self.commits if commits is None else commits
        schema = extend_schema(
            self.schema(),
            **{name: LINEAGE_TYPES[name] for name in lineage},
            batch_version=LongType(),
        )
        scans = self._scans(commits, schema)
        for commit in commits:
            if commit.kept_versions:
                column_overrides = {
                    "batch_version": F.lit(commit.batch_version).cast("long"),
                    "origin": F.lit(KEPT),
                }
                retained_scans = self._scans(
                    self.commits_of(commit.kept_versions), schema
                )
                scans += [
                    scan.withColumns(column_overrides).to(schema)
                    for scan in retained_scans
                ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_metadata_df(self.spark, [], schema)
        )

    def rows_held(
        self, commits: Sequence[Commit], lineage: Sequence[str] = ()
    ) -> DataFrame:
        """Read these commits' own data files, excluding rows retained from earlier commits."""
        return self.rows_written(
            [replace(commit, kept_versions=()) for commit in commits], lineage
        )

    def _scans(self, commits: Sequence[Commit], schema: StructType) -> list[DataFrame]:
        """Read the commits' own data files, with one scan per external path and one for all managed folders."""
        commits_by_path = defaultdict(list)
        for commit in commits:
            if commit.external_path:
                commits_by_path[commit.external_path].append(commit)
        scans = [
            self._scan([path], schema).filter(commit_version_filter(group))
            for path, group in commits_by_path.items()
        ]

        if folders := [
            f"{self.root}/{commit.data_folder}"
            for commit in commits
            if commit.data_folder
        ]:
            scans.append(self._scan(folders, schema, recursiveFileLookup=True))
        return scans

    def _scan(self, paths: Sequence[str], schema: StructType, **options) -> DataFrame:
        try:
            return (
                self.spark.read.schema(schema)
                .options(**options)
                .parquet(*paths)
                .to(schema)
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            raise ExpiredVersionError(
                f"data of version {self.latest_version} of {self.root} is gone"
            ) from error

    def history(self) -> DataFrame:
        """Return the commit history as a DataFrame with one row per commit.

        ``previous_version`` is the preceding committed version. ``visible_from`` is the first commit
        whose rows are visible in this version, and ``replaced_at`` is the Overwrite that supersedes them.
        """
        records = []
        visible_from = None
        previous_version = None
        for commit in self.commits:
            if visible_from is None or commit.overwrites:
                visible_from = commit.batch_version
            records.append(
                {
                    **vars(commit),
                    "previous_version": previous_version,
                    "visible_from": visible_from,
                }
            )
            previous_version = commit.batch_version
        start_versions = sorted({record["visible_from"] for record in records})
        next_start = dict(zip(start_versions, start_versions[1:]))
        for record in records:
            record["replaced_at"] = next_start.get(record["visible_from"])
        version_fields = dict.fromkeys(
            ("previous_version", "visible_from", "replaced_at"), LongType()
        )
        return create_metadata_df(
            self.spark, records, extend_schema(COMMIT_SCHEMA, **version_fields)
        )

    def with_commit(
        self, df: DataFrame, *columns: str, how: str = "inner"
    ) -> DataFrame:
        """Join columns from ``history()`` to ``df`` on ``batch_version``."""
        # The history is safe to broadcast: its size was checked when it was read.
        history_df = F.broadcast(self.history().select("batch_version", *columns))
        return df.drop(*columns).join(history_df, "batch_version", how)

    def per_commit(self, metrics_df: DataFrame, *columns: str) -> DataFrame:
        """Left join the history to metrics on ``batch_version``, so that empty commits are included."""
        return (
            self.history()
            .select("batch_version", *columns)
            .join(metrics_df, "batch_version", "left")
        )


def has_own_history(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a lake managed by ``LakeWriter`` rather than a data folder."""
    return Folder(spark, location).exists(HISTORY_FOLDER)


def open_lake(spark: SparkSession, location: str) -> Lake:
    """Open the lake at ``location``, in either layout."""
    if has_own_history(spark, location):
        return Lake(spark, location, read_history(spark, location))
    history = collect_metadata(read_table(spark, location, "lake_commits"), "commits")
    data_path = table_path(Folder(spark, location).absolute(), "lake_txns")
    return Lake(
        spark,
        location,
        (Commit(**row.asDict(), external_path=data_path) for row in history),
    )


def read_stored_rows(lake: Lake) -> DataFrame:
    """Read each stored row once, with the version that wrote it. For a data folder, include uncommitted rows."""
    if has_own_history(lake.spark, lake.root):
        return lake.rows_held(lake.unexpired_commits(), lineage=list(LINEAGE_TYPES))
    return read_table(lake.spark, lake.root, "lake_txns")
