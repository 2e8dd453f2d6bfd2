"""Refresh served totals incrementally, one commit at a time, instead of recomputing them in full."""

import logging
from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tallylake.operators.cleaning import TOTALS_PAYLOAD_COLUMNS, distinct_ids, match_ids
from tallylake.operators.skew import find_hot_keys
from tallylake.operators.totals import (
    to_served_schema,
    compute_keyed_daily_cents,
    compute_total_changes,
)
from tallylake.schemas import SERVED_SCHEMA, TOTAL_KEY, extend_schema
from tallylake.sources.dated_table import DatePartitionedTable
from tallylake.sources.lake import Lake, open_lake, commit_version_filter
from tallylake.workspace import materialize, new_folder_path, write_temp_table

log = logging.getLogger(__name__)

RUNNING_TOTALS_SCHEMA = extend_schema(
    SERVED_SCHEMA, total_cents=LongType(), refreshed_version=LongType()
)


class RunningTotals(DatePartitionedTable):
    """A served table that also stores each total in exact cents, so changes can be applied incrementally."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(
            spark, root, RUNNING_TOTALS_SCHEMA, TOTAL_KEY, "transaction_date"
        )

    def add(self, changes: DataFrame, dates: Collection[str], version: int) -> None:
        """Add ``change_cents`` to the totals for ``dates``, deleting keys whose total becomes zero."""
        refreshed_version = F.lit(version).cast("long").alias("refreshed_version")
        deltas = changes.select(
            *TOTAL_KEY, F.col("change_cents").alias("total_cents"), refreshed_version
        )
        totals = (
            self.read(dates)
            .drop("daily_total")
            .unionByName(deltas)
            .groupBy(*TOTAL_KEY)
            .agg(
                F.sum("total_cents").alias("total_cents"),
                F.max("refreshed_version").alias("refreshed_version"),
            )
            .filter(F.col("total_cents") != 0)
        )
        self.replace_dates(
            to_served_schema(totals, "total_cents", "refreshed_version"),
            dates,
            progress=version,
        )


def fill(lake: Lake, table: RunningTotals) -> None:
    """Initialize the table with the totals of the lake's latest version, unless it already exists."""
    if not table.exists:
        table.replace_dates(
            to_served_schema(compute_keyed_daily_cents(lake.rows()), "total_cents"),
            progress=lake.latest_version,
        )


def refresh(lake: Lake, table: RunningTotals) -> list[int]:
    """Apply pending lake versions to the table in order and return those versions.

    Each step rewrites only the date partitions whose totals change, and records the applied version with them.
    """
    pending_versions = [
        version for version in lake.versions if not table.has_applied(version)
    ]
    if not pending_versions:
        return []
    changes = write_temp_table(
        get_changes_after(lake, table.progress), "changes", partition_by="batch_version"
    )
    for version in pending_versions:
        version_changes = changes.filter(F.col("batch_version") == version)
        dates = table.dates_of(version_changes)
        table.add(version_changes, dates, version)
        log.info("applied version %d to %d dates", version, len(dates))
    return pending_versions


def create_or_refresh_totals(lake: Lake, root: str) -> list[int]:
    """Initialize the table at ``root`` if it is missing; otherwise refresh it."""
    table = RunningTotals(lake.spark, root)
    fill(lake, table)
    return refresh(lake, table)


def get_changes_after(lake: Lake, applied_version: int | None) -> DataFrame:
    """Return ``compute_total_changes`` for versions after ``applied_version``, or for all versions if ``None``."""
    visible_commits, pending_commits = [], lake.commits
    if applied_version is not None:
        lake = lake.ignoring_compactions(after=applied_version)
        visible_commits = lake.as_of(applied_version).visible_commits()
        pending_commits = [
            commit for commit in lake.commits if commit.batch_version > applied_version
        ]
    old_rows, new_rows = (
        lake.rows_written(commits).select(
            "transaction_id", *TOTALS_PAYLOAD_COLUMNS, "batch_version"
        )
        for commits in (visible_commits, pending_commits)
    )
    if visible_commits and not any(commit.overwrites for commit in pending_commits):
        # An append can only affect the ids it contains, so filter out all other old rows early.
        old_rows = materialize(match_ids(old_rows, distinct_ids(new_rows)))
    rows = old_rows.union(new_rows)
    changes = compute_total_changes(
        lake.with_commit(rows, "replaced_at"), find_hot_keys(rows, ["transaction_id"])
    )
    return changes.filter(commit_version_filter(pending_commits))


def incremental_totals_refresh(
    spark: SparkSession, data_dir: str, start: datetime = datetime(2025, 4, 21)
) -> DataFrame:
    """Initialize a served table as of ``start``, then apply every later commit incrementally."""
    lake = open_lake(spark, data_dir)
    table = RunningTotals(spark, new_folder_path(spark, "served"))
    fill(lake.before_time(start), table)
    refresh(lake, table)
    return table.read().drop("total_cents")
