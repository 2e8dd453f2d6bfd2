"""Import tables backed by JSON commit logs exactly as logged, including damaged files.

A file path is active from an add action until its next add or remove action. A commit that only adds files
becomes an Append. Any other becomes an Overwrite, which reuses unaffected batches and rewrites only the
remaining files of affected batches. Damage is reported, not repaired, and never causes existing rows to be dropped.
"""

import logging
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallylake.functions.money import from_cents, sum_valid_cents
from tallylake.operators.skew import broadcast_or_lookup_join
from tallylake.preview import log_preview
from tallylake.reports.commit_logs import build_commit_history
from tallylake.schemas import FIELDS
from tallylake.sources.commit_log import parse_actions, parse_json, get_valid_value
from tallylake.sources.files import NewFolder
from tallylake.sources.lake import APPEND, OVERWRITE, Lake, open_lake
from tallylake.sources.lake_writer import LakeWriter
from tallylake.sources.tables import read_table
from tallylake.workspace import (
    collect_metadata,
    create_metadata_df,
    new_folder_path,
    write_temp_table,
    store,
)

log = logging.getLogger(__name__)

FILE_KEY = ["table_id", "file_path"]
FILE_LIFETIME_SCHEMA = "since bigint, until bigint, batch_version bigint"

# The version that adds a set of files, and the version that removes or re-adds them, if any.
Lifetime = tuple[int, int | None]


@dataclass(frozen=True)
class ImportResult:
    """Lakes by table id, add actions with ``since``, ``until`` and ``is_damaged``, and data quality findings."""

    lakes: dict[int, Lake]
    adds: DataFrame
    findings: DataFrame


def import_tables(spark: SparkSession, data_dir: str, root: str) -> ImportResult:
    """Import each table in ``import_log_lines`` and ``import_file_rows`` into the lake ``root/table-ID``.

    Version numbers are preserved. A table's new commits are published atomically, and previously imported
    commits are skipped. Malformed lines, damaged files and orphan files are reported in ``root/findings``.
    """
    lines = read_table(spark, data_dir, "import_log_lines").withColumnRenamed(
        "line_id", "line_no"
    )
    rows = read_table(spark, data_dir, "import_file_rows")
    row_counts = write_temp_table(
        rows.groupBy(*FILE_KEY).agg(F.count("*").alias("found_rows")), "files"
    )
    is_damaged = F.coalesce(F.col("logged_rows") != F.col("found_rows"), F.lit(False))
    adds = (
        _get_effective_adds(lines)
        .join(row_counts, FILE_KEY, "left")
        .fillna(0, ["found_rows"])
        .withColumn("is_damaged", is_damaged)
    )
    adds = write_temp_table(adds, "adds")

    commits = defaultdict(list)
    lifetimes = defaultdict(set)
    for commit in collect_metadata(build_commit_history(lines), "commits"):
        commits[commit.table_id].append(commit)
    for table_id, *lifetime in collect_metadata(
        adds.select("table_id", "since", "until").distinct(), "lifetimes"
    ):
        lifetimes[table_id].add(tuple(lifetime))
    for table_id, table_commits in commits.items():
        lake = LakeWriter(spark, f"{root}/table-{table_id}")
        table_filter = F.col("table_id") == table_id
        _import_table(
            lake,
            table_commits,
            lifetimes[table_id],
            adds.filter(table_filter),
            rows.filter(table_filter),
        )

    findings = store(
        _find_import_issues(lines, adds, row_counts),
        NewFolder(spark, f"{root}/findings", "run-").location,
    )
    log_preview(log, "findings of the import", findings.groupBy("finding").count())
    return ImportResult(
        {
            table_id: open_lake(spark, f"{root}/table-{table_id}")
            for table_id in commits
        },
        adds,
        findings,
    )


def _get_effective_adds(lines: DataFrame) -> DataFrame:
    """Return each add that is the last action on its path in a commit, with its lifetime and ``logged_rows``."""
    last_action = F.max_by(
        F.struct(F.col("add").isNotNull().alias("is_add"), "add.stats"), "line_no"
    )
    return (
        parse_actions(lines, "add", "remove", check_all=False)
        .withColumns(
            {
                "file_path": F.coalesce("add.path", "remove.path"),
                "since": F.col("log_version"),
            }
        )
        .dropna(subset=["file_path"])
        .groupBy(*FILE_KEY, "since")
        .agg(last_action.alias("last"))
        .withColumn(
            "until",
            F.lead("since").over(Window.partitionBy(*FILE_KEY).orderBy("since")),
        )
        .filter("last.is_add")
        .withColumn("stats", parse_json(F.col("last.stats"), "numRecords: string"))
        .select(
            *FILE_KEY,
            "since",
            "until",
            get_valid_value("stats")["numRecords"]
            .try_cast("long")
            .alias("logged_rows"),
        )
    )


def _import_table(
    lake: LakeWriter,
    commits: Sequence[Row],
    lifetimes: Collection[Lifetime],
    adds: DataFrame,
    rows: DataFrame,
) -> None:
    """Map each file lifetime to the versions that write it, then write all missing versions in one pass."""
    lifetimes_by_start = defaultdict(set)
    batches = {}
    history = []
    assignments = []
    imported_versions = set(lake.versions)
    for since, until in lifetimes:
        lifetimes_by_start[since].add((since, until))
    for commit in sorted(commits, key=lambda commit: commit.log_version):
        version = commit.log_version
        affected_batches = [
            batch
            for batch, batch_lifetimes in batches.items()
            if any(until == version for _, until in batch_lifetimes)
        ]
        to_write = lifetimes_by_start[version] | {
            lifetime
            for batch in affected_batches
            for lifetime in batches.pop(batch)
            if lifetime[1] != version
        }
        if version not in imported_versions:
            assignments += [
                {"since": since, "until": until, "batch_version": version}
                for since, until in to_write
            ]
            history.append(
                {
                    "batch_version": version,
                    "committed_at": commit.committed_at,
                    "operation_name": commit.operation_name or "UNKNOWN",
                    "write_mode": OVERWRITE if affected_batches else APPEND,
                    "kept_versions": list(batches) if affected_batches else [],
                }
            )
        if to_write:
            batches[version] = to_write
    if history:
        assignments = create_metadata_df(
            lake.spark, assignments, StructType.fromDDL(FILE_LIFETIME_SCHEMA)
        )
        files = broadcast_or_lookup_join(adds, assignments, ["since", "until"]).select(
            "file_path", "batch_version"
        )
        lake.extend(
            broadcast_or_lookup_join(rows, files, ["file_path"]).select(
                *FIELDS, "batch_version"
            ),
            history,
        )


def _find_import_issues(
    lines: DataFrame, adds: DataFrame, row_counts: DataFrame
) -> DataFrame:
    malformed_lines = lines.filter(
        ~parse_json(F.col("action_json"), "add: string")["is_valid"]
    )
    issues_by_type = {
        "unreadable_line": malformed_lines.select("table_id", "log_version", "line_no"),
        "damaged_file": adds.filter("is_damaged")
        .withColumnRenamed("since", "log_version")
        .drop("until", "is_damaged"),
        "unlogged_file": row_counts.join(adds, FILE_KEY, "left_anti"),
    }
    issue_dfs = (
        df.select(F.lit(issue_type).alias("finding"), "*")
        for issue_type, df in issues_by_type.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), issue_dfs
    )


def compute_control_totals(lakes: Mapping[int, Lake], adds: DataFrame) -> DataFrame:
    """Return the row count, distinct id count, positive amount and damaged file count as of each lake version."""
    lakes, version_key = lakes or {0: Lake(adds.sparkSession, "", [])}, [
        "table_id",
        "batch_version",
    ]

    def union_with_table_id(dfs: list[DataFrame]) -> DataFrame:
        tagged_dfs = (
            df.withColumn("table_id", F.lit(table_id).cast("long"))
            for table_id, df in zip(lakes, dfs)
        )
        return reduce(DataFrame.union, tagged_dfs)

    rows = union_with_table_id(
        [
            lake.with_commit(lake.rows_written(), "visible_from")
            for lake in lakes.values()
        ]
    )
    batch_totals = rows.groupBy(*version_key).agg(
        F.count("*").alias("rows"), sum_valid_cents().alias("cents")
    )
    new_id_counts = (
        rows.dropna(subset=["transaction_id"])
        .groupBy("table_id", "visible_from", "transaction_id")
        .agg(F.min("batch_version").alias("batch_version"))
        .groupBy(*version_key)
        .agg(F.count("*").alias("ids"))
    )
    deltas = F.stack(F.lit(2), "since", F.lit(1), "until", F.lit(-1)).alias(
        "batch_version", "step"
    )
    damaged_deltas = (
        adds.filter("is_damaged")
        .select("table_id", deltas)
        .groupBy(*version_key)
        .agg(F.sum("step").alias("damaged"))
    )
    cumulative_window = Window.partitionBy("table_id").orderBy("batch_version")
    snapshot_window = Window.partitionBy("table_id", "visible_from").orderBy(
        "batch_version"
    )
    history = union_with_table_id([lake.history() for lake in lakes.values()])
    return reduce(
        lambda left, right: left.join(right, version_key, "left"),
        [batch_totals, new_id_counts, damaged_deltas],
        history,
    ).select(
        "table_id",
        F.col("batch_version").alias("log_version"),
        "committed_at",
        F.zeroifnull(F.sum("rows").over(snapshot_window)).alias("row_count"),
        F.zeroifnull(F.sum("ids").over(snapshot_window)).alias("id_count"),
        from_cents(F.zeroifnull(F.sum("cents").over(snapshot_window))).alias(
            "positive_amount"
        ),
        F.zeroifnull(F.sum("damaged").over(cumulative_window)).alias("damaged_files"),
    )


def logged_table_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import tables backed by JSON commit logs into new lakes and return control totals for every version.

    A file is damaged if its row count differs from the count in its add action; its rows are still imported.
    """
    result = import_tables(spark, data_dir, new_folder_path(spark, "imported"))
    return compute_control_totals(result.lakes, result.adds)
