"""Time travel reports: commit history, snapshots of earlier versions, and the change feed."""

import logging
from functools import reduce
from operator import attrgetter

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from tallylake.preview import log_table
from tallylake.schemas import FIELDS, extend_schema
from tallylake.sources.lake import Lake, open_lake, commit_version_filter
from tallylake.workspace import create_metadata_df

log = logging.getLogger(__name__)

COMMIT_COLUMNS = (
    "committed_at",
    "operation_name",
    "write_mode",
    "read_version",
    "is_blind_append",
)
FILE_METRICS = ("num_files", "num_output_bytes")
COUNT_SCHEMA = extend_schema(StructType(), batch_version=LongType(), rows=LongType())


def report_history(lake: Lake) -> tuple[int, int]:
    """Log the latest commits, then log and return the row counts of the first and current versions.

    The counts come from commit metadata, so they remain available after a version's data has expired.
    """
    lake = lake.with_row_counts()
    columns = ("batch_version", *COMMIT_COLUMNS, "num_output_rows", *FILE_METRICS)
    log_table(
        log,
        "history of the lake",
        columns,
        map(attrgetter(*columns), reversed(lake.commits)),
    )
    first_count = lake.as_of(lake.versions[0]).row_count() if lake.commits else 0
    current_count = lake.row_count()
    log.info(
        "the first version shows %d rows, the current one %d",
        first_count,
        current_count,
    )
    return first_count, current_count


def compute_version_sizes(lake: Lake, count_ids: bool = False) -> DataFrame:
    """Return the commit history, newest first, with written and visible row counts and any recorded file metrics.

    Row counting only scans commits without a recorded count. ``count_ids`` adds the distinct transaction ID
    count of each snapshot, or null if any of its data has expired. Each ID is attributed to the first commit
    that contains it since the most recent Overwrite, so a single pass covers all versions.
    """
    records = [
        {"batch_version": c.batch_version, "rows": lake.recorded_row_count([c])}
        for c in lake.commits
    ]
    row_counts_df = create_metadata_df(
        lake.spark,
        (record for record in records if record["rows"] is not None),
        COUNT_SCHEMA,
    )
    if uncounted_commits := lake.commits_of(
        record["batch_version"] for record in records if record["rows"] is None
    ):
        row_counts_df = row_counts_df.union(
            lake.rows_written(uncounted_commits).groupBy("batch_version").count()
        )
    sizes_df = lake.per_commit(
        row_counts_df, *COMMIT_COLUMNS, *FILE_METRICS, "visible_from"
    )
    snapshot_window = Window.partitionBy("visible_from").orderBy("batch_version")
    counts = {
        "rows_written": F.zeroifnull("rows"),
        "rows_visible": F.zeroifnull(F.sum("rows").over(snapshot_window)),
    }
    if count_ids:
        unexpired_versions = {
            commit.batch_version for commit in lake.unexpired_commits()
        }
        readable_commits = [
            c
            for c in lake.commits
            if unexpired_versions >= {c.batch_version, *c.kept_versions}
        ]
        new_id_counts_df = (
            lake.with_commit(lake.rows_written(readable_commits), "visible_from")
            .groupBy("visible_from", "transaction_id")
            .agg(F.min("batch_version").alias("batch_version"))
            .groupBy("batch_version")
            .agg(F.count("*").alias("new_ids"))
        )
        sizes_df = sizes_df.join(new_id_counts_df, "batch_version", "left")
        is_complete = F.bool_and(commit_version_filter(readable_commits)).over(
            snapshot_window
        )
        counts["ids_visible"] = F.when(
            is_complete, F.zeroifnull(F.sum("new_ids").over(snapshot_window))
        )
    count_cols = (count.alias(name) for name, count in counts.items())
    return sizes_df.select(
        "batch_version", *COMMIT_COLUMNS, *count_cols, *FILE_METRICS
    ).orderBy(F.desc("batch_version"))


def read_snapshots(lake: Lake, versions: list[int]) -> DataFrame:
    """Union the snapshots at the given committed versions, tagging each row with ``as_of_version``."""
    snapshots = [lake.as_of(version) for version in sorted(set(versions))] or [
        Lake(lake.spark, lake.root, [])
    ]
    snapshot_dfs = (
        snapshot.rows().select(
            F.lit(snapshot.latest_version).cast("long").alias("as_of_version"),
            "batch_version",
            *FIELDS,
        )
        for snapshot in snapshots
    )
    return reduce(DataFrame.union, snapshot_dfs)


def get_default_snapshot_versions(lake: Lake) -> list[int]:
    """Return the first version, the version just before the last Overwrite, and the current version."""
    overwritten_versions = lake.versions[
        : len(lake.commits) - len(lake.visible_commits())
    ]
    return lake.versions[:1] + overwritten_versions[-1:] + lake.versions[-1:]


def build_change_feed(lake: Lake) -> DataFrame:
    """Compute the net change in the count of each distinct row per commit.

    A stored row contributes +1 at the commit that wrote it and -1 at the Overwrite that replaces it.
    """
    deltas = F.stack(
        F.lit(2), "batch_version", F.lit(1), "replaced_at", F.lit(-1)
    ).alias("batch_version", "copies")
    return (
        lake.with_commit(lake.rows_written(), "replaced_at")
        .select(*FIELDS, deltas)
        .filter(F.col("batch_version").isNotNull())
        .groupBy("batch_version", *FIELDS)
        .agg(F.sum("copies").alias("copies_change"))
        .filter(F.col("copies_change") != 0)
    )


def table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lake's commits, newest first, with their row, file and byte counts.

    A lake records these metrics in its commit metadata. A data folder does not, so its rows are counted from
    the version column, and its file and byte counts are null.
    """
    return compute_version_sizes(open_lake(spark, data_dir))


def time_travel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List commits with their snapshot row and ID counts, plus the row counts of the first and current versions."""
    lake = open_lake(spark, data_dir).with_row_counts()
    first_count, current_count = (
        F.lit(count).cast("long") for count in report_history(lake)
    )
    sizes_df = compute_version_sizes(lake, count_ids=True).drop(*FILE_METRICS)
    return sizes_df.withColumns(
        {"first_version_rows": first_count, "current_rows": current_count}
    )


def snapshot_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current snapshot, including the version that wrote each row."""
    return open_lake(spark, data_dir).rows()


def snapshot_as_of_version(
    spark: SparkSession, data_dir: str, versions: list[int] | None = None
) -> DataFrame:
    """Read the snapshots at ``versions``, defaulting to those from ``get_default_snapshot_versions``."""
    lake = open_lake(spark, data_dir)
    return read_snapshots(
        lake, get_default_snapshot_versions(lake) if versions is None else versions
    )


def version_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the net row changes of each commit for downstream consumers."""
    return build_change_feed(open_lake(spark, data_dir))
