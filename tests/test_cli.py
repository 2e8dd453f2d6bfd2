"""Tests for running jobs through the command-line interface."""

import subprocess
import sys
from collections.abc import Callable
from datetime import timedelta
from pathlib import Path

import pytest

import tallylake
from tallylake.catalog import find_queries
from tallylake.cli import main
from tallylake.quality.served import served_reconciliation
from tallylake.sources.csv_export import read_export
from tallylake.sources.lake import open_lake
from tallylake.sources.served import read_served
from tallylake.streaming.sessions import open_session_table
from tallylake.streaming.totals import open_hourly_table
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import BASE_DATE, BASE_TIMESTAMP, commit, txn, write_tables


@pytest.fixture
def command(spark, capsys) -> Callable[..., str]:
    """Provide a function that runs a CLI command in the test Spark session and returns its stdout."""

    def run(*args) -> str:
        main([str(arg) for arg in args])
        return capsys.readouterr().out.strip()

    return run


@pytest.fixture
def tiny_data(tmp_path) -> str:
    """Create a lake with IDs a and b, and three deliveries: one valid, one malformed, one with a new column."""
    headers = ["transaction_id", "transaction_id", "transaction_id,channel"]
    lines = [(0, "b"), (0, "c"), (1, "d"), (1, "too,wide"), (2, "e,app")]
    return write_tables(
        tmp_path / "data",
        lake_txns=[
            (*txn("a"), 0),
            (*txn("b", time=BASE_TIMESTAMP - timedelta(days=1)), 0),
        ],
        lake_commits=[commit(0)],
        landing_files=[
            (file_id, f"{file_id}.csv", BASE_TIMESTAMP, header)
            for file_id, header in enumerate(headers)
        ],
        landing_lines=[(line_id, *line) for line_id, line in enumerate(lines)],
        served_totals=[("stale", BASE_DATE, 1.0)],
    )


@pytest.mark.parametrize(
    ("mode", "ids"),
    {
        "strict": "abbc",
        "lenient": "abbcd",
        "widen": "abbcde",
        "insert-new": "abcd",
        "upsert": "abcd",
        "reload": "bcd",
    }.items(),
)
def test_each_ingest_mode_is_idempotent(spark, tiny_data, tmp_path, command, mode, ids):
    lake_dir = tmp_path / "lake"
    command(
        "adopt",
        "--data",
        tiny_data,
        "--lake",
        lake_dir,
        "--served",
        tmp_path / "served",
    )
    for _ in range(2):
        command("ingest", "--mode", mode, "--deliveries", tiny_data, "--lake", lake_dir)
    assert_rows_equal(
        open_lake(spark, lake_dir).rows().select("transaction_id"), zip(ids)
    )


@pytest.mark.parametrize(
    ("job", "read", "rows"),
    [
        ("lines", lambda spark, output_dir: open_lake(spark, output_dir).rows(), 3),
        ("dedup", lambda spark, output_dir: open_lake(spark, output_dir).rows(), 2),
        ("totals", read_served, 2),
        (
            "hourly",
            lambda spark, output_dir: open_hourly_table(spark, output_dir).read(),
            2,
        ),
        (
            "sessions",
            lambda spark, output_dir: open_session_table(spark, output_dir).read(),
            2,
        ),
        (
            "late-rows",
            lambda spark, output_dir: open_lake(spark, output_dir / "on_time").rows(),
            2,
        ),
    ],
)
def test_each_streaming_job_populates_its_output_table(
    spark, tiny_data, tmp_path, command, job, read, rows
):
    command("stream", job, "--data", tiny_data, "--output", tmp_path / "output")
    assert read(spark, tmp_path / "output").count() == rows


def test_copied_lake_supports_show_history_and_backfill(
    spark, tiny_data, tmp_path, command, caplog
):
    copy_dir = tmp_path / "copy"
    served_dir = tmp_path / "served"
    command(
        "adopt",
        "--data",
        tiny_data,
        "--lake",
        tmp_path / "lake",
        "--served",
        served_dir,
    )
    command("copy", "--lake", tmp_path / "lake", "--output", copy_dir)
    assert (
        command("show-lake", "--lake", copy_dir, "--version", 0).count("STORE_1") == 2
    )
    command("history", "--lake", copy_dir)
    assert "the current one 2" in caplog.text
    command(
        "backfill",
        "--lake",
        copy_dir,
        "--served",
        served_dir,
        "--first-date",
        BASE_DATE,
        "--last-date",
        BASE_DATE,
    )
    assert_rows_equal(read_served(spark, served_dir), [("C1", BASE_DATE, 10.0)])


def test_every_query_is_listed(command):
    assert [line.split(":")[0] for line in command("queries").splitlines()] == list(
        find_queries()
    )


def test_commands_end_to_end(spark, tmp_path, command):
    def get_reconciliation_statuses(table_dir: Path) -> set[str]:
        return {
            row.status
            for row in served_reconciliation(spark, lake_dir, table_dir).collect()
        }

    lake_dir = tmp_path / "lake"
    served_dir = tmp_path / "served"
    incremental_dir = tmp_path / "running"
    generate_args = ["--rows", 50, "--duplicates", 5, "--end-time", "2025-03-10"]
    batch_path = command("generate", "--output", tmp_path / "in", *generate_args)
    command("ingest", "--deliveries", batch_path, "--lake", lake_dir)
    command("load", "--lake", lake_dir, "--served", served_dir)
    command("refresh", "--lake", lake_dir, "--served", incremental_dir)
    command(
        "daily-run",
        "--generate",
        30,
        "--deliveries",
        tmp_path / "in",
        "--lake",
        lake_dir,
        "--served",
        served_dir,
    )
    command("refresh", "--lake", lake_dir, "--served", incremental_dir)
    assert open_lake(spark, lake_dir).rows().count() == 55 + 50
    assert (
        get_reconciliation_statuses(served_dir)
        == get_reconciliation_statuses(incremental_dir)
        == {"equal"}
    )
    assert "daily_total" in command("show-served", "--served", served_dir)
    assert command("superseded", "--served", served_dir) == ""
    command(
        "backfill",
        "--lake",
        lake_dir,
        "--served",
        served_dir,
        "--first-date",
        "2025-03-09",
        "--last-date",
        "2025-03-09",
    )
    assert "transaction_date=2025-03-09" in command(
        "superseded", "--served", served_dir
    )

    command("restore", "--lake", lake_dir, "--to-version", 0)
    assert get_reconciliation_statuses(served_dir) == {"equal", "stale"}
    command("compact", "--lake", lake_dir)
    assert (
        len(command("removable", "--lake", lake_dir, "--retention", 0).splitlines())
        == 2
    )
    command("export", "--lake", lake_dir, "--output", tmp_path / "out")
    first_version_df = open_lake(spark, lake_dir).as_of(0).rows().drop("batch_version")
    assert_rows_equal(
        read_export(spark, tmp_path / "out"), collect_rows(first_version_df)
    )


def test_query_accepts_command_line_parameters(spark, awkward_data, tmp_path):
    output_dir = str(tmp_path / "result")
    timestamp_param = "moment=2025-03-07T01:00+01:00"
    main(
        [
            "query",
            "totals_as_of_time",
            "--data",
            awkward_data,
            "--set",
            timestamp_param,
            "--save-to",
            output_dir,
        ]
    )
    assert_rows_equal(
        spark.read.parquet(output_dir).select("as_of_version").distinct(), [(4,)]
    )


def test_failed_command_exits_with_nonzero_status(tmp_path):
    args = [
        "--local",
        "1",
        "load",
        "--lake",
        tmp_path / "nowhere",
        "--served",
        tmp_path / "served",
    ]
    result = subprocess.run(
        [sys.executable, "-m", "tallylake", *args],
        cwd=Path(tallylake.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode != 0
    assert "nowhere" in result.stderr
