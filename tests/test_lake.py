"""Tests for lake versioning, schema enforcement and maintenance."""

import os
import shutil
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tallylake.cli import main
from tallylake.plans import maintenance
from tallylake.reports.history import (
    report_history,
    snapshot_as_of_version,
    table_history,
    time_travel_report,
    compute_version_sizes,
)
from tallylake.reports.totals import daily_customer_totals
from tallylake.schemas import FIELDS, SchemaMismatchError
from tallylake.sources.files import ConcurrentWriteError
from tallylake.sources.lake import (
    ExpiredVersionError,
    Lake,
    UnknownVersionError,
    open_lake,
)
from tallylake.sources.lake_writer import LakeWriter
from tallylake.sources.served import ServedTable
from tallylake.workspace import collect_metadata
from tests.compare import assert_rows_equal, collect_rows, fetch_sql_rows
from tests.tables import BASE_TIMESTAMP, create_df, settings, txn


def ids(lake: Lake) -> str:
    return "".join(sorted(row.transaction_id for row in lake.rows().collect()))


def batch(spark, transaction_ids: str):
    return create_df(spark, map(txn, transaction_ids))


@pytest.fixture
def lake(spark, tmp_path) -> LakeWriter:
    """Create versions 0 to 3, committed one day apart, with snapshots a, abb, c and cd."""
    lake = LakeWriter(spark, tmp_path / "lake")
    writes = [
        (lake.append, "a"),
        (lake.append, "bb"),
        (lake.overwrite, "c"),
        (lake.append, "d"),
    ]
    for day, (write, transaction_ids) in enumerate(writes):
        write(
            batch(spark, transaction_ids),
            committed_at=BASE_TIMESTAMP + timedelta(days=day),
        )
    return lake


def test_snapshot_contains_rows_since_last_overwrite(spark, lake):
    reopened = open_lake(spark, lake.root)
    assert [ids(reopened.as_of(version)) for version in reopened.versions] == [
        "a",
        "abb",
        "c",
        "cd",
    ]
    assert [row.rows_visible for row in compute_version_sizes(reopened).collect()] == [
        2,
        1,
        3,
        1,
    ]
    assert report_history(reopened) == (1, 2)


def test_time_travel_by_timestamp(lake):
    second_commit_ts = BASE_TIMESTAMP + timedelta(days=1)
    assert (
        ids(lake.at_time(second_commit_ts)),
        ids(lake.before_time(second_commit_ts)),
    ) == ("abb", "a")
    assert ids(lake.before_time(BASE_TIMESTAMP)) == ""


def test_unknown_version_raises(spark, awkward_data):
    with pytest.raises(UnknownVersionError):
        snapshot_as_of_version(spark, awkward_data, versions=[27])


def test_history_records_write_metrics(spark, lake):
    for commit, written, removed in zip(
        open_lake(spark, lake.root).commits, [1, 2, 1, 1], [0, 0, 3, 0], strict=True
    ):
        files = list(Path(lake.root, commit.data_folder).glob("*.parquet"))
        assert (commit.num_files, commit.num_output_bytes) == (
            len(files),
            sum(file.stat().st_size for file in files),
        )
        assert (
            commit.num_output_rows,
            commit.num_removed_rows,
            commit.is_blind_append,
        ) == (written, removed, not removed)


def test_write_row_count_uses_parquet_footers(spark, lake, monkeypatch, capsys):
    def explain_and_collect(df, description):
        df.explain("formatted")
        return collect_metadata(df, description)

    monkeypatch.setattr(
        "tallylake.sources.lake_writer.collect_metadata", explain_and_collect
    )
    commits = lake.append(batch(spark, "e")), maintenance.compact(lake)
    plans = capsys.readouterr().out
    assert [commit.num_output_rows for commit in commits] == [1, 3]
    assert (
        plans.count("PushedAggregation: [COUNT(*)]") == plans.count("ReadSchema") == 2
    )


@pytest.mark.parametrize("from_footers", ["true", "false"])
def test_metrics_count_each_row_once_across_file_splits(spark, tmp_path, from_footers):
    lake = LakeWriter(spark, tmp_path)
    df = create_df(spark, [txn("a"), txn("a"), (None,) * 5]).repartition(2)
    assert_rows_equal(lake.stored_metrics(), [])
    conf = {
        "spark.sql.files.maxPartitionBytes": "512",
        "spark.sql.parquet.aggregatePushdown": from_footers,
    }
    with settings(spark, conf):
        assert [
            lake.stage(batch_df).num_output_rows
            for batch_df in (df, df.limit(0), df.limit(1))
        ] == [3, 0, 1]
        file_sizes = [file.stat().st_size for file in tmp_path.rglob("*.parquet")]
        assert_rows_equal(
            lake.stored_metrics(), [(0, len(file_sizes), 4, sum(file_sizes))]
        )


def test_long_history_read_by_spark_matches_direct_read(spark, lake, monkeypatch):
    lake.commit(lake.stage(batch(spark, "e")), "Append", committed_at=None)
    lake.restore(1)
    expected_commits = open_lake(spark, lake.root).commits
    monkeypatch.setattr("tallylake.sources.lake.FEW_HISTORY_FILES", 1)
    assert open_lake(spark, lake.root).commits == expected_commits


def test_uncommitted_write_stays_invisible_when_version_is_reused(spark, lake):
    lake.stage(batch(spark, "x"))
    restarted = LakeWriter(spark, lake.root)
    assert ids(restarted) == "cd"
    assert restarted.append(batch(spark, "e")).batch_version == 4
    assert ids(open_lake(spark, lake.root)) == "cde"


@pytest.mark.parametrize("column", ["surprise", "amount"])
def test_rejects_unknown_column_or_wrong_type_before_writing(spark, lake, column):
    folders = lake.stored_folders()
    with pytest.raises(SchemaMismatchError, match=column):
        lake.append(batch(spark, "x").withColumn(column, F.lit("1")))
    assert lake.stored_folders() == folders


def test_missing_columns_are_null(spark, lake):
    commit = lake.append(batch(spark, "e").select("amount", "transaction_id"))
    assert_rows_equal(lake.rows_written([commit]), [("e", None, 10.0, None, None, 4)])


def test_rejects_concurrent_writer(spark, lake):
    concurrent_writer = LakeWriter(spark, lake.root)
    lake.append(batch(spark, "e"))
    with pytest.raises(ConcurrentWriteError):
        concurrent_writer.append(batch(spark, "x"))
    assert ids(open_lake(spark, lake.root)) == "cde"


def test_data_folder_is_read_only(spark, awkward_data):
    with pytest.raises(ValueError, match="read-only"):
        LakeWriter(spark, awkward_data)


def test_writing_to_fork_leaves_source_lake_unchanged(spark, lake, tmp_path):
    LakeWriter.continuing(lake, tmp_path / "fork").append(batch(spark, "e"))
    assert (
        ids(open_lake(spark, tmp_path / "fork")),
        ids(open_lake(spark, lake.root)),
    ) == ("cde", "cd")


def test_adopt_records_absolute_table_paths(spark, awkward_data, tmp_path):
    lake_path = str(tmp_path / "lake")
    served_path = str(tmp_path / "served")
    main(
        [
            "adopt",
            "--data",
            os.path.relpath(awkward_data),
            "--lake",
            lake_path,
            "--served",
            served_path,
        ]
    )
    assert (
        open_lake(spark, lake_path).commits[0].external_path
        == f"file:{awkward_data}/lake_txns.parquet"
    )
    assert (
        ServedTable(spark, served_path).manifest.base_path
        == f"file:{awkward_data}/served_totals.parquet"
    )
    assert_rows_equal(
        open_lake(spark, lake_path).rows(),
        fetch_sql_rows(awkward_data, "FROM current_rows"),
    )


def test_copied_folder_is_independent_lake(spark, lake, tmp_path):
    copy = open_lake(spark, shutil.copytree(lake.root, tmp_path / "copied"))
    assert ids(copy) == "cd"
    assert all("/copied/" in file for file in copy.rows().inputFiles())


def test_restore_creates_version_without_copying_data(spark, lake):
    folders = lake.stored_folders()
    commit = lake.restore(1)
    assert (commit.batch_version, commit.operation_name, lake.stored_folders()) == (
        4,
        "RESTORE",
        folders,
    )
    lake.append(batch(spark, "e"))
    lake.restore(None)
    lake.restore(5)
    reopened = open_lake(spark, lake.root)
    assert [ids(reopened.as_of(version)) for version in (3, 4, 5, 6, 7)] == [
        "cd",
        "abb",
        "abbe",
        "",
        "abbe",
    ]
    assert {row.batch_version for row in reopened.rows().collect()} == {7}


def test_retention_removes_only_data_unreferenced_by_retained_versions(spark, lake):
    uncommitted = lake.stage(batch(spark, "x"))
    retention = timedelta(hours=1)
    assert maintenance.get_retention_statuses(lake, retention) == {
        0: "expired",
        1: "expired",
        2: "needed",
        3: "retained",
    }
    removable = maintenance.find_removable_folders(lake, retention)
    assert set(removable) == {
        lake.commits[0].data_folder,
        lake.commits[1].data_folder,
        uncommitted.data_folder,
    }
    for folder in removable:
        lake.discard(folder)
    assert ids(lake) == "cd"
    assert report_history(open_lake(spark, lake.root)) == (1, 2)
    history_df = table_history(spark, lake.root)
    assert history_df.inputFiles() == [] and all(
        row.num_output_bytes > row.num_files > 0 for row in history_df.collect()
    )
    sizes_df = time_travel_report(spark, lake.root).select(
        "batch_version", "rows_visible", "ids_visible"
    )
    assert_rows_equal(sizes_df, [(0, 1, None), (1, 3, None), (2, 1, 1), (3, 2, 2)])
    with pytest.raises(ExpiredVersionError):
        lake.as_of(1).rows()
    with pytest.raises(ExpiredVersionError):
        lake.restore(0)


def test_retention_preserves_full_history(spark, any_data):
    history_df = maintenance.history_after_retention(spark, any_data)
    expected_sql = """
        SELECT batch_version, committed_at, operation_name, write_mode,
               (SELECT count(*) FROM lake_txns t WHERE t.batch_version = c.batch_version),
               (SELECT count(*) FROM shown_rows WHERE version = c.batch_version),
               batch_version IN (
                   SELECT s.batch_version FROM shown_commits s JOIN lake_commits r ON r.batch_version = s.version
                   WHERE r.committed_at >= (SELECT max(committed_at) - INTERVAL 168 HOURS FROM lake_commits)
               )
        FROM lake_commits c
    """
    assert_rows_equal(
        history_df.drop("num_files", "num_output_bytes"),
        fetch_sql_rows(any_data, expected_sql),
    )
    for row in history_df.collect():
        assert (
            (row.num_files > 0)
            == (row.num_output_bytes > 0)
            == (row.num_output_rows > 0)
        )


def test_retention_keeps_data_referenced_by_restore(lake):
    lake.restore(1)
    statuses = maintenance.get_retention_statuses(lake, timedelta(hours=1))
    assert statuses == {
        0: "needed",
        1: "needed",
        2: "expired",
        3: "expired",
        4: "retained",
    }


def test_discard_rejects_data_from_another_run(spark, lake):
    with pytest.raises(PermissionError):
        LakeWriter(spark, lake.root).discard(lake.commits[0].data_folder)


def test_copy_matches_source_at_every_version(spark, awkward_data, tmp_path):
    source = open_lake(spark, awkward_data)
    copy = open_lake(spark, maintenance.copy_lake(source, tmp_path / "copy").root)
    for new_version, version in enumerate(source.versions):
        source_df = source.as_of(version).rows().select(*FIELDS)
        assert_rows_equal(
            copy.as_of(new_version).rows().select(*FIELDS), collect_rows(source_df)
        )
    assert_rows_equal(
        daily_customer_totals(spark, copy.root),
        collect_rows(daily_customer_totals(spark, awkward_data)),
    )
    with pytest.raises(FileExistsError):
        maintenance.copy_lake(source, copy.root)


def test_copy_write_metrics(spark, any_data):
    metrics_df = maintenance.versioned_write_metrics(spark, any_data)
    expected_sql = """
        SELECT n, batch_version, write_mode, nullif(n - 1, -1), write_mode <> 'Overwrite',
               (SELECT count(*) FROM lake_txns t WHERE t.batch_version = c.batch_version),
               (SELECT count(*) FROM shown_rows WHERE version = previous AND write_mode = 'Overwrite')
        FROM (
            SELECT *, row_number() OVER w - 1 AS n, lag(batch_version) OVER w AS previous
            FROM lake_commits WINDOW w AS (ORDER BY batch_version)
        ) c
    """
    assert_rows_equal(
        metrics_df.drop("num_files", "num_output_bytes"),
        fetch_sql_rows(any_data, expected_sql),
    )
    for row in metrics_df.collect():
        assert (
            (row.num_files > 0)
            == (row.num_output_bytes > 0)
            == (row.num_output_rows > 0)
        )


def test_compaction_preserves_rows_and_writes_one_file_per_date(
    spark, awkward_data, tmp_path
):
    source = open_lake(spark, awkward_data)
    lake = LakeWriter.continuing(source, tmp_path)
    commit = maintenance.compact(lake)
    source_rows = collect_rows(source.rows().select(*FIELDS))
    assert_rows_equal(lake.rows().select(*FIELDS), source_rows)
    assert_rows_equal(
        lake.as_of(source.latest_version).rows().select(*FIELDS), source_rows
    )
    dates_per_file = [
        {ts and ts.date() for ts in pq.ParquetFile(file).read()["txn_ts"].to_pylist()}
        for file in (tmp_path / commit.data_folder).rglob("*.parquet")
    ]
    assert {len(dates) for dates in dates_per_file} == {1}
    assert len(dates_per_file) == len(set.union(*dates_per_file)) == commit.num_files


def test_compaction_report(spark, any_data):
    expected_sql = """
        SELECT txn_ts::DATE, count(*), count(DISTINCT transaction_id),
               coalesce(sum(amount) FILTER (amount > 0 AND isfinite(amount)), 0), min(txn_ts), max(txn_ts), 1
        FROM current_rows GROUP BY 1
    """
    assert_rows_equal(
        maintenance.lake_compaction(spark, any_data),
        fetch_sql_rows(any_data, expected_sql),
    )
