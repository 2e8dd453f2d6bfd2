"""Tests for retries and restarts of the daily run."""

import logging
import shutil
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pytest

from tallylake.cli import main
from tallylake.plans.daily_run import (
    DailyRun,
    TaskFailedError,
    run_task,
    create_working_run,
)
from tallylake.plans.ingest import ingest_files
from tallylake.plans.publishing import TableStore
from tallylake.plans.recovery_drill import (
    SimulatedCrash,
    CrashingLakeWriter,
    CrashingServedTable,
    run_with_simulated_crashes,
)
from tallylake.plans.serving import load_totals
from tallylake.quality.served import served_reconciliation
from tallylake.sources.deliveries import open_deliveries
from tallylake.sources.files import Folder
from tallylake.sources.lake import open_lake
from tallylake.sources.lake_writer import LakeWriter
from tallylake.sources.served import ServedTable, read_served
from tallylake.sources.tables import TABLE_SCHEMAS
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import BASE_DATE, add_parquet_file, create_df, txn, write_lake

NO_DELAY = timedelta(0)


def test_task_succeeds_after_two_retries():
    divisors = iter([0, 0, 2])
    assert run_task("divide", lambda: 1 / next(divisors), NO_DELAY) == 0.5


def test_third_failure_aborts_run_and_reports_task_name(spark, tmp_path, caplog):
    run = DailyRun(
        spark, tmp_path / "nowhere", tmp_path / "lake", tmp_path / "served", NO_DELAY
    )
    with pytest.raises(TaskFailedError, match="ingest") as exc_info:
        run.run()
    assert isinstance(exc_info.value.__cause__, FileNotFoundError)
    assert caplog.text.count("is retried") == 2
    assert not ServedTable(spark, run.served_root).exists


def test_crash_does_not_expose_partial_writes(spark, awkward_data):
    run = create_working_run(spark, awkward_data)
    with pytest.raises(SimulatedCrash):
        ingest_files(
            open_deliveries(spark, awkward_data),
            CrashingLakeWriter(spark, run.lake_root),
        )
    lake = open_lake(spark, run.lake_root)
    assert {row.file_id for row in lake.rows(["file_id"]).collect()} == {None, 3}
    with pytest.raises(SimulatedCrash):
        load_totals(lake, CrashingServedTable(spark, run.served_root))
    assert_rows_equal(
        read_served(spark, run.served_root),
        collect_rows(read_served(spark, awkward_data)),
    )


def test_recovery_drill_commits_each_accepted_file_once(spark, awkward_data, caplog):
    run = create_working_run(spark, awkward_data)
    with caplog.at_level(logging.INFO, "tallylake"):
        run_with_simulated_crashes(run)
    assert caplog.text.count("the drill stopped the run") == 2
    new_commits = [
        (c.batch_version, *c.sources)
        for c in open_lake(spark, run.lake_root).commits
        if c.sources
    ]
    assert new_commits == [
        (30, "file:3"),
        (31, "file:4"),
        (32, "file:10"),
        (33, "file:1"),
    ]


def test_recovery_drill_computes_and_writes_totals_once(spark, awkward_data):
    run = create_working_run(spark, awkward_data)
    run_with_simulated_crashes(run)
    assert [
        len(Folder(spark, f"{run.served_root}/{name}").names())
        for name in ("data", "set_aside")
    ] == [1, 1]


@pytest.fixture
def stopped_load(spark, tmp_path) -> tuple[LakeWriter, ServedTable]:
    """Return a lake with duplicate IDs and null keys, and its served table after an interrupted load."""
    rows = [
        txn("a"),
        txn("a"),
        txn(None, 1.0),
        txn(None, 5.0),
        txn("b", 2.0, customer=None),
        txn("c", 3.0, time=None),
    ]
    source_lake = open_lake(
        spark, write_lake(tmp_path / "data", rows)
    ).with_row_counts()
    lake = LakeWriter.continuing(source_lake, tmp_path / "lake")
    with pytest.raises(SimulatedCrash):
        load_totals(lake, CrashingServedTable(spark, tmp_path / "served"))
    return lake, ServedTable(spark, tmp_path / "served")


def test_restarted_load_publishes_previously_staged_data(spark, stopped_load):
    lake, served = stopped_load
    [staged_folder] = Folder(spark, f"{served.root}/data").names()
    assert (served.exists, served.superseded_folders()) == (False, [])
    report = load_totals(open_lake(spark, lake.root), served)
    assert (served.manifest.folders, served.progress, report.lake_rows) == (
        {BASE_DATE.isoformat(): staged_folder},
        0,
        6,
    )
    assert_rows_equal(read_served(spark, served.root), [("C1", BASE_DATE, 11.0)])
    assert_rows_equal(
        spark.read.parquet(report.set_aside_path),
        [(None, BASE_DATE, 200), ("C1", None, 300)],
    )
    assert load_totals(lake, served).set_aside_path != report.set_aside_path


@pytest.mark.parametrize(
    "change", ["new commit", "late file", "served rows", "lost date"]
)
def test_restarted_load_recomputes_after_any_change(
    spark, stopped_load, tmp_path, change
):
    lake, served = stopped_load
    [staged_partition] = Path(served.root).glob("data/*/transaction_date=*")
    expected = [("C1", BASE_DATE, 11.0), ("C2", BASE_DATE, 10.0)]
    if change == "new commit":
        lake.append(create_df(spark, [txn("d", customer="C2")]))
    elif change == "late file":
        add_parquet_file(
            tmp_path / "data", "lake_txns", [(*txn("d", customer="C2"), 0)]
        )
    elif change == "served rows":
        served.upsert(create_df(spark, expected[1:], TABLE_SCHEMAS["served_totals"]))
    else:
        shutil.rmtree(staged_partition)
        expected.pop()
    previous_partitions = sorted(
        map(str, Path(served.root).glob("data/*/transaction_date=*"))
    )
    load_totals(lake, served)
    assert_rows_equal(read_served(spark, served.root), expected)
    assert served.superseded_folders() == previous_partitions


def test_restarted_load_of_empty_lake_produces_empty_table(spark, tmp_path):
    lake = LakeWriter(spark, tmp_path / "lake")
    with pytest.raises(SimulatedCrash):
        load_totals(lake, CrashingServedTable(spark, tmp_path / "served"))
    assert load_totals(lake, ServedTable(spark, tmp_path / "served")).lake_rows == 0
    assert_rows_equal(read_served(spark, tmp_path / "served"), [])


def test_incremental_runs_keep_totals_in_sync_with_lake(spark, awkward_data, tmp_path):
    lake_dir = create_working_run(spark, awkward_data).lake_root
    served_dir = str(tmp_path / "served")
    for deliveries_dir in (str(tmp_path), awkward_data):
        main(
            [
                "daily-run",
                "--incremental",
                "--deliveries",
                deliveries_dir,
                "--lake",
                lake_dir,
                "--served",
                served_dir,
            ]
        )
        assert {
            row.status
            for row in served_reconciliation(spark, lake_dir, served_dir).collect()
        } == {"equal"}
    assert ServedTable(spark, served_dir).progress == 33


class FailingStore(TableStore):
    """Store that simulates a partial write by upserting one customer's rows and then raising."""

    def upsert(self, df) -> None:
        super().upsert(df.filter("customer_id = 'C1'"))
        raise ConnectionError("made-up outage")


def test_publish_failure_fails_run_and_restart_sends_only_pending_rows(spark, tmp_path):
    inbox, lake_dir, served_dir, store_dir = (
        str(tmp_path / name) for name in ("inbox", "lake", "served", "store")
    )
    run = DailyRun(
        spark, inbox, lake_dir, served_dir, NO_DELAY, store=TableStore(spark, store_dir)
    )
    batch_df = create_df(
        spark,
        [
            txn("a"),
            txn("b", customer="C2"),
            txn("c", float("nan"), merchant="two\nlines"),
        ],
    )
    with pytest.raises(TaskFailedError, match="publish"):
        replace(run, batch=batch_df, store=FailingStore(spark, store_dir)).run()
    assert_rows_equal(run.run()["publish"], [("C2", BASE_DATE, 10.0, "insert")])
    results = run.run()
    assert (collect_rows(results["publish"]), results["history"]) == ([], (3, 3))
    assert_rows_equal(
        read_served(spark, store_dir),
        [("C1", BASE_DATE, 10.0), ("C2", BASE_DATE, 10.0)],
    )
