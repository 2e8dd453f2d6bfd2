"""Write path for the lake.

Spark first stages the rows in a new folder; the commit record that references the folder is
published last. A job that fails in between leaves orphan files that no version includes. Data files
are immutable, so earlier versions stay readable. Concurrent writers are not supported.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallylake.functions.times import utc_now
from tallylake.schemas import TRANSACTION_SCHEMA, conform_to_schema, extend_schema
from tallylake.session import SMALL_PARTITION_SETTINGS, step_defaults
from tallylake.sources.files import Folder, NewFolder
from tallylake.sources.lake import (
    APPEND,
    HISTORY_FOLDER,
    LINEAGE_TYPES,
    OVERWRITE,
    Commit,
    Lake,
    read_history,
    widening,
)
from tallylake.sources.tables import has_table
from tallylake.workspace import collect_metadata, create_metadata_df

DATA_FOLDER = "data"
VERSION_PARTITION = "stored_version"

# Internal column names in the lake's data files, which table schemas must not use.
RESERVED_NAMES = frozenset({"batch_version", VERSION_PARTITION, *LINEAGE_TYPES})

METRICS_SCHEMA = extend_schema(
    StructType(),
    batch_version=LongType(),
    num_files=LongType(),
    num_output_rows=LongType(),
    num_output_bytes=LongType(),
)

# Only the DataSource V2 Parquet reader can compute counts from file footers.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class StagedWrite:
    """Location and metrics of an uncommitted write. The defaults represent an empty write."""

    data_folder: str | None = None
    num_files: int = 0
    num_output_rows: int = 0
    num_output_bytes: int = 0


def build_next_commit(
    lake: Lake, staged: StagedWrite, write_mode: str, **commit_fields
) -> Commit:
    """Build the commit record for the next version of ``lake``."""
    commit = Commit(
        batch_version=lake.next_version,
        committed_at=utc_now(),
        operation_name="WRITE",
        write_mode=write_mode,
        partition_by=[],
        read_version=lake.latest_version,
        is_blind_append=write_mode != OVERWRITE,
        num_removed_rows=(
            lake.recorded_row_count(lake.visible_commits())
            if write_mode == OVERWRITE
            else 0
        ),
        **vars(staged),
    )
    return replace(commit, **commit_fields)


class LakeWriter(Lake):
    """A writable lake, created at ``root`` if it does not exist."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_schema: StructType = TRANSACTION_SCHEMA,
    ):
        if has_table(spark, root, "lake_commits"):
            raise ValueError(
                f"{root} is a data folder, which is read-only; continue it in another location"
            )
        super().__init__(spark, root, read_history(spark, root), base_schema)
        self._history = Folder(spark, f"{self.root}/{HISTORY_FOLDER}")
        self._history.create()
        self._staged_here: dict[str, tuple[NewFolder, int]] = {}

    @classmethod
    def continuing(cls, source: Lake, root: str) -> "LakeWriter":
        """Open the lake at ``root``, initializing it as a shallow clone of ``source`` if it is empty.

        Only the commit history is copied. The source's data files are referenced in place and never modified.
        """
        lake = cls(source.spark, root, source.base_schema)
        if source.commits and not lake.commits:
            source_root = Folder(source.spark, source.root).absolute()
            lake.record(
                (
                    replace(
                        commit,
                        data_folder=None,
                        external_path=f"{source_root}/{commit.data_folder}",
                    )
                    if commit.data_folder
                    else commit
                )
                for commit in source.commits
            )
        return lake

    @property
    def sources(self) -> set[str]:
        """The names of the inputs that have already been committed."""
        return {source for commit in self.commits for source in commit.sources}

    def append(
        self, rows: DataFrame, added_fields: Sequence[StructField] = (), **commit_fields
    ) -> Commit:
        """Append ``rows`` as a new version, extending the schema with any ``added_fields``."""
        return self.commit(
            self.stage(rows, added_fields),
            APPEND,
            **widening(added_fields),
            **commit_fields,
        )

    def overwrite(
        self,
        rows: DataFrame,
        partition_by: dict[str, Column] | None = None,
        **commit_fields,
    ) -> Commit:
        """Overwrite the table with ``rows`` as a new version, optionally partitioned by derived columns."""
        staged = self.stage(rows, partition_by=partition_by)
        return self.commit(
            staged, OVERWRITE, partition_by=list(partition_by or ()), **commit_fields
        )

    def fill(self, rows: DataFrame, history: Sequence[Mapping[str, Any]]) -> None:
        """Bulk load a full history into an empty lake in a single pass, and publish it atomically.

        ``rows`` must have a zero-based ``batch_version`` column. ``history`` holds ``Commit`` fields for
        each version: at least its ``write_mode`` and, if known, the expected ``num_output_rows``.
        """
        if self.commits:
            raise FileExistsError(f"{self.root} holds a lake already")
        self.extend(
            rows,
            [
                {**commit_fields, "batch_version": version}
                for version, commit_fields in enumerate(history)
            ],
        )

    def extend(self, rows: DataFrame, history: Sequence[Mapping[str, Any]]) -> None:
        """Bulk load additional versions as in ``fill``. Each ``history`` entry must include its ``batch_version``."""
        added_columns = {
            name
            for commit_fields in history
            for name in commit_fields.get("added_columns", ())
        }
        staged = self.stage_versions(
            rows, [field for field in rows.schema if field.name in added_columns]
        )
        pending_lake = Lake(self.spark, self.root, self.commits)
        for commit_fields in map(dict, history):
            version = commit_fields["batch_version"]
            expected_count = commit_fields.pop("num_output_rows", None)
            staged_write = staged.get(version, StagedWrite())
            if expected_count not in (None, staged_write.num_output_rows):
                raise ValueError(
                    f"version {version} has {staged_write.num_output_rows} rows instead of {expected_count}"
                )
            pending_lake.commits.append(
                build_next_commit(pending_lake, staged_write, **commit_fields)
            )
        self.record(pending_lake.commits[len(self.commits) :])

    def mirror(self, source: Lake, staged: Mapping[int, StagedWrite]) -> None:
        """Copy the history of ``source`` into an empty lake, keeping its version numbers but using the staged data.

        Versions that have expired in the source keep their commit records and remain unreadable.
        """
        if self.commits:
            raise FileExistsError(f"{self.root} holds a lake already")
        pending_lake = Lake(self.spark, self.root, [])
        unexpired = {c.batch_version for c in source.unexpired_commits()}
        for commit in source.commits:
            if commit.batch_version in unexpired:
                staged_write = staged.get(commit.batch_version, StagedWrite())
                num_removed_rows = build_next_commit(
                    pending_lake, staged_write, commit.write_mode
                ).num_removed_rows
                commit = replace(
                    commit,
                    external_path=None,
                    num_removed_rows=num_removed_rows,
                    **vars(staged_write),
                )
            pending_lake.commits.append(commit)
        self.record(pending_lake.commits)

    def restore(self, version: int | None) -> Commit:
        """Restore an earlier version as a new commit, without copying any data.

        Restoring ``None`` empties the table.
        """
        if version is None:
            return self.commit(StagedWrite(), OVERWRITE, operation_name="RESTORE")
        snapshot = self.as_of(version)
        snapshot.rows()  # Triggers a file listing, which fails fast if the snapshot's files are missing.
        versions = [
            commit.batch_version
            for commit in snapshot.holders(snapshot.visible_commits())
        ]
        return self.commit(
            StagedWrite(),
            OVERWRITE,
            operation_name="RESTORE",
            kept_versions=versions,
            restored_version=version,
        )

    def stage(
        self, rows: DataFrame, added_fields: Sequence[StructField] = (), **write_options
    ) -> StagedWrite:
        """Stage ``rows`` for the next version. ``write_options`` accepts ``partition_by`` and ``sort_by``."""
        versioned_df = rows.withColumn(
            "batch_version", F.lit(self.next_version).cast("long")
        )
        return self._write(versioned_df, added_fields, **write_options).get(
            self.next_version, StagedWrite()
        )

    def stage_versions(
        self, rows: DataFrame, added_fields: Sequence[StructField] = ()
    ) -> dict[int, StagedWrite]:
        """Stage multiple versions in a single pass, partitioning ``rows`` by ``batch_version``."""
        # Rebalancing avoids one file per task per version, while still splitting large versions across tasks.
        with step_defaults(self.spark, SMALL_PARTITION_SETTINGS):
            return self._write(rows.hint("rebalance", "batch_version"), added_fields)

    def _write(
        self,
        rows: DataFrame,
        added_fields: Sequence[StructField],
        partition_by: dict[str, Column] | None = None,
        sort_by: Sequence[str] = (),
    ) -> dict[int, StagedWrite]:
        """Validate ``rows`` against the table schema, then write them partitioned by version."""
        lineage_types = {
            name: data_type
            for name, data_type in LINEAGE_TYPES.items()
            if name in rows.columns
        }
        schema = StructType([*self.schema(), *added_fields])
        validated_df = conform_to_schema(
            rows, extend_schema(schema, **lineage_types, batch_version=LongType())
        )

        folder = NewFolder(self.spark, f"{self.root}/{DATA_FOLDER}", "write-")
        partition_cols = {
            VERSION_PARTITION: F.col("batch_version"),
            **(partition_by or {}),
        }
        prepared_df = validated_df.withColumns(partition_cols)
        output_df = (
            prepared_df.sortWithinPartitions(*partition_cols, *sort_by)
            if sort_by
            else prepared_df
        )
        output_df.write.partitionBy(*partition_cols).parquet(folder.location)

        staged = {}
        for version, *metrics in collect_metadata(
            self.stored_metrics(folder.name), "versions in one write"
        ):
            data_folder = f"{DATA_FOLDER}/{folder.name}/{VERSION_PARTITION}={version}"
            staged[version] = StagedWrite(data_folder, *metrics)
            self._staged_here[data_folder] = (folder, version)
        return staged

    def stored_metrics(self, write_name: str = "") -> DataFrame:
        """Return file, row and byte counts per version for one write, or for all writes by default.

        File and byte counts come from the file system and row counts from Parquet footers, so no data is scanned.
        """
        data_root = Folder(self.spark, f"{self.root}/{DATA_FOLDER}")
        metrics = defaultdict(Counter)
        for name in [write_name] if write_name else data_root.names():
            for version, num_rows in self._row_counts(
                Folder(self.spark, f"{data_root.location}/{name}")
            ).items():
                num_files, num_bytes = Folder(
                    self.spark,
                    f"{data_root.location}/{name}/{VERSION_PARTITION}={version}",
                ).usage()
                metrics[version].update(
                    num_files=num_files,
                    num_output_rows=num_rows,
                    num_output_bytes=num_bytes,
                )
        records = (
            {"batch_version": version, **counts} for version, counts in metrics.items()
        )
        return create_metadata_df(self.spark, records, METRICS_SCHEMA)

    def _row_counts(self, write_folder: Folder) -> Counter[int]:
        counts = Counter()
        if not write_folder.names(f"{VERSION_PARTITION}=*"):
            return counts
        with step_defaults(self.spark, AGGREGATE_PUSHDOWN_SETTINGS):
            partitions_df = self.spark.read.schema(
                f"{VERSION_PARTITION} bigint"
            ).parquet(write_folder.location)
            # The count is only pushed down when grouping by all partition columns.
            for row in collect_metadata(
                partitions_df.groupBy(*partitions_df.columns).count(),
                "folders in one write",
            ):
                counts[row[VERSION_PARTITION]] += row["count"]
        return counts

    def stored_folders(self) -> list[str]:
        """List all data folders under the root, including those that no commit references."""
        data_root = f"{self.root}/{DATA_FOLDER}"
        return [
            f"{DATA_FOLDER}/{write_name}/{partition_name}"
            for write_name in Folder(self.spark, data_root).names()
            for partition_name in Folder(self.spark, f"{data_root}/{write_name}").names(
                f"{VERSION_PARTITION}=*"
            )
        ]

    def commit(self, staged: StagedWrite, write_mode: str, **commit_fields) -> Commit:
        """Commit a staged write as the next version. ``commit_fields`` sets additional ``Commit`` fields."""
        self.record([build_next_commit(self, staged, write_mode, **commit_fields)])
        return self.commits[-1]

    def record(self, commits: Iterable[Commit]) -> None:
        """Atomically append commits to the history."""
        commits = list(commits)
        if not commits:
            return
        json_lines = "".join(
            json.dumps(vars(commit), default=datetime.isoformat) + "\n"
            for commit in commits
        )
        self._history.publish_text(f"{len(self.commits):020d}.json", json_lines)
        self.commits.extend(commits)

    def discard(self, data_folder: str) -> None:
        """Delete data staged by this writer instance. Raise ``PermissionError`` for any other folder."""
        if data_folder not in self._staged_here:
            raise PermissionError(f"{data_folder} was not written by this run")
        folder, version = self._staged_here.pop(data_folder)
        folder.remove_partition(VERSION_PARTITION, version)
