"""Tests for importing tables backed by a JSON commit log and for reading log directories."""

import json
import random
import shutil
from datetime import datetime, timedelta, timezone
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tallylake.cli import main
from tallylake.plans.log_import import import_tables
from tallylake.plans.migration import import_logged_table
from tallylake.reports.commit_logs import log_version_sizes
from tallylake.sources.lake import open_lake, read_history
from tests.awkward import build_tables_with_logs
from tests.compare import assert_rows_equal
from tests.tables import add_parquet_file, write_tables

# Falls in the hour that repeats when DST ends in the test session's time zone.
DST_OVERLAP_TIMESTAMP = datetime(2025, 11, 2, 6, 30)


class LoggedTable:
    """A synthetic table with one data file per commit and one row per single-character transaction ID."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.log = folder / "_log"
        self.live = []
        self.log.mkdir(parents=True)

    def log_file(self, version: int) -> Path:
        return self.log / f"{version:020d}.json"

    def write(
        self, transaction_ids: str, removed: int = 0, operation: str = "WRITE"
    ) -> "LoggedTable":
        """Commit a new data file that replaces the ``removed`` oldest live files."""
        version = len(list(self.log.glob("*.json")))
        file_name = f"part {version}+%.parquet"
        timestamps = [DST_OVERLAP_TIMESTAMP.replace(tzinfo=timezone.utc)] * len(
            transaction_ids
        )
        pq.write_table(
            pa.table(
                {"transaction_id": list(transaction_ids), "timestamp": timestamps}
            ),
            self.folder / file_name,
        )
        metrics = {"numOutputRows": str(len(transaction_ids))}
        actions = [
            {
                "commitInfo": {
                    "timestamp": 1000 * version,
                    "operation": operation,
                    "operationMetrics": metrics,
                }
            },
            {
                "add": {
                    "path": quote(file_name),
                    "size": 1,
                    "stats": json.dumps({"numRecords": len(transaction_ids)}),
                }
            },
            *({"remove": {"path": path}} for path in self.live[:removed]),
        ]
        self.live = [*self.live[removed:], quote(file_name)]
        self.log_file(version).write_text(
            "".join(json.dumps(action) + "\n" for action in actions)
        )
        return self


@pytest.fixture
def table(tmp_path) -> LoggedTable:
    return (
        LoggedTable(tmp_path / "table [old]")
        .write("a")
        .write("bb")
        .write("c", removed=2)
        .write("d")
    )


def test_import_preserves_rows_and_commit_time_of_every_version(spark, table, tmp_path):
    main(["import", "--log", str(table.log), "--lake", str(tmp_path / "lake")])
    lake = open_lake(spark, tmp_path / "lake")
    assert [commit.write_mode for commit in lake.commits] == [
        "Append",
        "Append",
        "Overwrite",
        "Append",
    ]
    for version, transaction_ids in enumerate(["a", "abb", "c", "cd"]):
        snapshot_df = (
            lake.at_time(datetime(1970, 1, 1) + timedelta(seconds=version))
            .rows()
            .drop("batch_version")
        )
        assert_rows_equal(
            snapshot_df,
            [
                (txn_id, None, None, DST_OVERLAP_TIMESTAMP, None)
                for txn_id in transaction_ids
            ],
        )


@pytest.mark.parametrize(
    ("spoil", "message"),
    [
        (lambda table: table.log_file(1).unlink(), "lacks version 1"),
        (
            lambda table: table.log_file(2).write_text(
                table.log_file(2).read_text()[:-9]
            ),
            "version 2 is incomplete",
        ),
        (lambda table: table.write("e", removed=1), "version 4 is neither"),
        (
            lambda table: table.write("e", removed=2, operation="DELETE"),
            "version 4 is neither",
        ),
        (
            lambda table: next(table.folder.glob("part 1*")).unlink(),
            "version 1 has 0 rows instead of 2",
        ),
    ],
)
def test_import_rejects_corrupt_or_unsupported_table(
    spark, table, tmp_path, spoil, message
):
    spoil(table)
    with pytest.raises(ValueError, match=message):
        import_logged_table(spark, table.log, tmp_path / "lake")
    assert read_history(spark, tmp_path / "lake") == []


def test_reads_logs_from_multiple_table_folders(spark, tmp_path):
    table_a = LoggedTable(tmp_path / "one").write("a").write("bb")
    table_b = LoggedTable(tmp_path / "an other").write("ccc").write("d", removed=1)
    sizes_df = log_version_sizes(spark, f"{tmp_path}/*/_log").select(
        "table_id", "log_version", "live_rows"
    )
    expected = [(table_a, 0, 1), (table_a, 1, 3), (table_b, 0, 3), (table_b, 1, 1)]
    assert_rows_equal(
        sizes_df,
        [
            (f"file:{table.log}", version, row_count)
            for table, version, row_count in expected
        ],
    )


def test_incremental_import_tolerates_corruption_without_duplicating_commits(
    spark, tmp_path
):
    log_lines, file_rows = build_tables_with_logs(random.Random(1))
    data_dir = write_tables(
        tmp_path / "data", import_log_lines=log_lines[:11], import_file_rows=file_rows
    )
    main(["import-tables", "--data", data_dir, "--output", str(tmp_path / "lakes")])
    add_parquet_file(data_dir, "import_log_lines", log_lines[11:])
    imported = import_tables(spark, data_dir, tmp_path / "lakes")
    shutil.rmtree(data_dir)

    lake = imported.lakes[1]
    live_paths = {0: "ab", 1: "abc", 2: "bc", 5: "bc", 6: "abc", 7: "d"}
    assert lake.versions == list(live_paths)
    assert (lake.commits[2].kept_versions, lake.commits[2].num_output_rows) == ([1], 4)
    for version, paths in live_paths.items():
        expected = [row[3:] for row in file_rows if row[1] == 1 and row[2] in paths]
        assert_rows_equal(lake.as_of(version).rows().drop("batch_version"), expected)
    findings_df = imported.findings.filter("table_id = 1").select(
        "finding", "log_version", "file_path"
    )
    expected = [
        ("unreadable_line", 1, None),
        ("unreadable_line", 6, None),
        ("unlogged_file", None, "unlogged"),
    ]
    assert_rows_equal(
        findings_df,
        [*expected, ("damaged_file", 1, "c"), ("damaged_file", 1, "missing")],
    )
