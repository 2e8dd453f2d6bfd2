"""Merge deliveries into the lake by transaction id. Lines with a null id are ignored."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallylake.operators.cleaning import PAYLOAD_COLUMNS, distinct_ids, match_ids
from tallylake.plans.working_copies import create_working_lake
from tallylake.schemas import FIELDS
from tallylake.sources.deliveries import Deliveries, to_file_sources, open_deliveries
from tallylake.sources.lake import KEPT, Commit
from tallylake.sources.lake_writer import LakeWriter
from tallylake.workspace import collect_metadata, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MergeReport:
    """A merge commit and the counts of source lines that were inserted, replaced existing rows or were skipped."""

    commit: Commit
    inserted: int
    replaced: int
    skipped: int


def insert_new_ids(deliveries: Deliveries, lake: LakeWriter) -> MergeReport:
    """Append, as one version, the first delivered record for each id that is not in the current snapshot."""
    source_rows = _deduplicate_lines(deliveries, F.min_by)
    new_rows = source_rows.join(
        _find_matching_batches(source_rows, lake.rows()), "transaction_id", "left_anti"
    ).select(*FIELDS, "file_id")
    sources = to_file_sources(deliveries.fitting_files())
    commit = lake.append(
        new_rows, operation_name="MERGE", is_blind_append=False, sources=sources
    )
    line_count, _ = _count_lines_and_ids(source_rows)
    inserted_count = commit.num_output_rows
    return _log_report(
        MergeReport(
            commit, inserted_count, replaced=0, skipped=line_count - inserted_count
        )
    )


def upsert_by_id(deliveries: Deliveries, lake: LakeWriter) -> MergeReport:
    """Upsert, as one version, the latest delivered record for each id, replacing all existing rows with that id.

    Only batches that contain a delivered id are rewritten; the new version reuses the files
    of all other batches. Each row records its ``origin``: kept, replaced or inserted.
    """
    source_rows = _deduplicate_lines(deliveries, F.max_by)
    data_commits = lake.holders(lake.visible_commits())
    matches = materialize(
        _find_matching_batches(source_rows, lake.rows_held(data_commits))
    )
    affected_versions = {
        row[0]
        for row in collect_metadata(
            matches.select("batch_version").distinct(), "commits"
        )
    }

    replaced_ids = distinct_ids(matches).withColumn("origin", F.lit("replaced"))
    upserted_rows = (
        source_rows.select(*FIELDS)
        .join(replaced_ids, "transaction_id", "left")
        .fillna("inserted", ["origin"])
    )
    unchanged_rows = match_ids(
        lake.rows_held(lake.commits_of(affected_versions)), replaced_ids, "left_anti"
    ).drop("batch_version")
    commit = lake.overwrite(
        unchanged_rows.withColumn("origin", F.lit(KEPT)).unionByName(
            upserted_rows, allowMissingColumns=True
        ),
        operation_name="MERGE",
        sources=to_file_sources(deliveries.fitting_files()),
        kept_versions=[
            data_commit.batch_version
            for data_commit in data_commits
            if data_commit.batch_version not in affected_versions
        ],
    )
    (line_count, id_count), replaced_count = (
        _count_lines_and_ids(source_rows),
        replaced_ids.count(),
    )
    return _log_report(
        MergeReport(
            commit,
            id_count - replaced_count,
            replaced_count,
            skipped=line_count - id_count,
        )
    )


def _deduplicate_lines(
    deliveries: Deliveries, agg_func: Callable[[Column, Column], Column]
) -> DataFrame:
    """Keep one line per id, selected by ``agg_func`` on arrival order, with the id's line count in ``lines``."""
    return materialize(
        deliveries.good_rows()
        .filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            agg_func(
                F.struct(*PAYLOAD_COLUMNS, "file_id"),
                F.struct("arrived_at", "file_id", "line_id"),
            ).alias("line"),
            F.count("*").alias("lines"),
        )
        .select("transaction_id", "line.*", "lines")
    )


def _find_matching_batches(source_rows: DataFrame, target_rows: DataFrame) -> DataFrame:
    """Return the target's distinct (id, batch version) pairs that match a source id. No other column is read."""
    return match_ids(
        target_rows.select("transaction_id", "batch_version"), source_rows
    ).distinct()


def _count_lines_and_ids(source_rows: DataFrame) -> tuple[int, int]:
    """Return the line count before deduplication and the distinct id count."""
    return source_rows.agg(F.zeroifnull(F.sum("lines")), F.count("*")).first()


def _log_report(report: MergeReport) -> MergeReport:
    log.info(
        "merge inserted %d, replaced %d and skipped %d rows",
        report.inserted,
        report.replaced,
        report.skipped,
    )
    return report


def merge_new_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert delivered transactions whose ids are not yet in the lake and return the inserted rows."""
    lake = create_working_lake(spark, data_dir)
    report = insert_new_ids(open_deliveries(spark, data_dir), lake)
    return lake.rows_written([report.commit], lineage=["file_id"]).select(
        *FIELDS, "file_id"
    )


def merge_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the deliveries into the lake by id and return the new version with each row's origin."""
    lake = create_working_lake(spark, data_dir)
    upsert_by_id(open_deliveries(spark, data_dir), lake)
    return lake.rows(lineage=["origin"]).select(*FIELDS, "origin")
