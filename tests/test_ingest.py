"""Tests for ingesting CSV files from disk and for the rerun behavior of each ingest mode."""

import os
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from tallylake.operators.joins import BROADCAST_BYTES_SETTING
from tallylake.plans import ingest, maintenance, merge
from tallylake.plans.export import ingest_export
from tallylake.plans.typed_ingest import (
    csv_ingest_inferred_types,
    ingest_inferring_types,
)
from tallylake.quality.deliveries import validate_files
from tallylake.schemas import FIELDS, quoted
from tallylake.sources.csv_export import write_export
from tallylake.sources.deliveries import parse_file_ids, open_deliveries
from tallylake.sources.lake import open_lake
from tallylake.sources.lake_writer import LakeWriter
from tests.awkward import LANDING_FILES, HEADER
from tests.compare import assert_rows_equal, collect_rows, fetch_sql_rows
from tests.tables import create_df, settings, txn


def write_landing_file(
    landing_dir: Path, filename: str, content: str, arrival: int = 0
) -> None:
    landing_dir.mkdir(exist_ok=True)
    (landing_dir / filename).write_bytes(content.encode())
    os.utime(landing_dir / filename, (1_750_000_000 + arrival,) * 2)


@pytest.fixture
def inbox(tmp_path) -> Path:
    return tmp_path / "inbox"


@pytest.fixture
def lake(spark, tmp_path) -> LakeWriter:
    return LakeWriter(spark, tmp_path / "lake")


def test_files_are_committed_in_arrival_order(spark, inbox, lake):
    write_landing_file(
        inbox,
        "a late [1]+%20.csv",
        "﻿AMOUNT,transaction_id\r\n2.50,late\r\n\r\n",
        arrival=9,
    )
    write_landing_file(
        inbox,
        "b.csv",
        f'{HEADER}\nearly,C1,-1,2025-05-01T00:30:00+01:00,"A, ""B"""',
        arrival=1,
    )
    write_landing_file(inbox, "no lines.csv", f"{HEADER}\n", arrival=2)
    write_landing_file(
        inbox, "faulty.csv", "transaction_id,amount\ngood,1\nbad,one\n", arrival=3
    )
    write_landing_file(inbox, "zero bytes.csv", "", arrival=4)
    write_landing_file(inbox, "notes.txt", "not a delivery")

    report = ingest.ingest_files(open_deliveries(spark, inbox), lake)

    assert (report.lines_read, sorted(report.refused.values())) == (
        4,
        ["bad_lines", "no_header"],
    )
    assert [commit.num_output_rows for commit in report.commits] == [1, 0, 1]
    expected = [
        ("early", "C1", -1.0, datetime(2025, 4, 30, 23, 30), 'A, "B"', 0),
        ("late", None, 2.5, None, None, 2),
    ]
    assert_rows_equal(open_lake(spark, lake.root).rows(), expected)


def test_file_is_appended_once_unless_resent_under_new_name(spark, inbox, lake):
    write_landing_file(inbox, "monday.csv", "transaction_id\nt1\n")
    ingest.ingest_files(open_deliveries(spark, inbox), lake)
    assert (
        ingest.ingest_files(
            open_deliveries(spark, inbox, parse_file_ids(lake.sources)), lake
        ).commits
        == []
    )
    write_landing_file(inbox, "monday again.csv", "transaction_id\nt1\n")
    ingest.ingest_files(open_deliveries(spark, inbox), LakeWriter(spark, lake.root))
    assert_rows_equal(
        open_lake(spark, lake.root).rows().select("transaction_id", "batch_version"),
        [("t1", 0), ("t1", 1)],
    )


def test_file_overwritten_daily_is_appended_once_per_day(spark, tmp_path, lake):
    inbox = tmp_path / "inbox [daily]"
    for day in (1, 1, 2):
        write_landing_file(
            inbox, "today.csv", f"transaction_id\nt{day}\n", arrival=day * 86_400
        )
        write_landing_file(inbox, "other.csv", "transaction_id\nnot asked for\n")
        ingest.ingest_files(
            open_deliveries(spark, inbox / "today.csv", parse_file_ids(lake.sources)),
            lake,
        )
    assert_rows_equal(
        lake.rows().select("transaction_id", "batch_version"), [("t1", 0), ("t2", 1)]
    )


def test_file_split_across_partitions_preserves_line_order(spark, inbox):
    lines = [str(index) if index % 3 else "" for index in range(600)]
    write_landing_file(inbox, "long.csv", "\n".join(["transaction_id", *lines]) + "\n")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "100"}):
        deliveries = open_deliveries(spark, inbox)
    assert [
        row.raw_line for row in deliveries.lines.orderBy("line_id").collect()
    ] == lines
    assert deliveries.lines.select("line_id").distinct().count() == len(lines)


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_validation_results_match_for_files_and_landing_tables(
    spark, awkward_data, inbox, hot_keys, broadcast_bytes
):
    files = {
        file_id: content
        for file_id, content in LANDING_FILES.items()
        if content[0] is not None
    }
    for file_id, (header, lines) in files.items():
        write_landing_file(inbox, f"{file_id}.csv", "\n".join([header, *lines]))
    with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
        file_results_df, table_results_df = (
            validate_files(deliveries).drop(
                "file_id", "arrived_at", "first_bad_line_id"
            )
            for deliveries in (
                open_deliveries(spark, inbox),
                open_deliveries(spark, awkward_data).only(files),
            )
        )
    assert_rows_equal(file_results_df, collect_rows(table_results_df))


def test_missing_directory_raises(spark, inbox):
    with pytest.raises(FileNotFoundError):
        open_deliveries(spark, inbox)


def test_lenient_rerun_catches_up_lagging_table(spark, awkward_data, lake, tmp_path):
    deliveries = open_deliveries(spark, awkward_data)
    quarantine = ingest.open_quarantine(spark, tmp_path / "quarantine")
    ingest.ingest_lines(
        deliveries.only([1, 2]), LakeWriter(spark, tmp_path / "lost"), quarantine
    )
    for _ in range(2):
        ingest.ingest_lines(deliveries, lake, quarantine)
    written_ids_df = (
        lake.rows(["line_id"])
        .select("line_id")
        .union(quarantine.rows(["line_id"]).select("line_id"))
    )
    assert_rows_equal(written_ids_df, collect_rows(deliveries.parsed.select("line_id")))
    assert (lake.versions, quarantine.versions) == ([0], [0, 1])


def test_schema_evolution_adds_columns_without_changing_earlier_versions(
    spark, awkward_data, lake
):
    initial_commit = lake.append(create_df(spark, [txn("old")]))
    deliveries = open_deliveries(spark, awkward_data).only([8])
    ingest.ingest_with_new_columns(deliveries, lake)
    assert ingest.ingest_with_new_columns(deliveries, lake) is None

    reopened_lake = open_lake(spark, lake.root)
    added_columns = ["delivered_", "a.b`c", "delivered_batch_version", "channel"]
    assert reopened_lake.schema().names == [*FIELDS, *added_columns]
    assert reopened_lake.as_of(0).schema().names == list(FIELDS)
    assert reopened_lake.commits[0].data_folder == initial_commit.data_folder
    expected = [("old", None, None, None, None), ("w1", "y", "x", "9", " app ")]
    assert_rows_equal(
        reopened_lake.rows().select("transaction_id", *map(quoted, added_columns)),
        expected,
    )


def test_insert_new_ids_is_idempotent(spark, inbox, lake):
    lake.append(create_df(spark, [txn("held")]))
    write_landing_file(
        inbox, "a.csv", "transaction_id,amount\nheld,1\nnew,2\nnew,3\n,4\n"
    )
    deliveries = open_deliveries(spark, inbox)
    reports = [merge.insert_new_ids(deliveries, lake) for _ in range(2)]
    assert [(report.inserted, report.skipped) for report in reports] == [(1, 2), (0, 3)]
    assert_rows_equal(
        lake.rows().select("transaction_id", "amount"), [("held", 10.0), ("new", 2.0)]
    )


def test_upsert_replaces_all_matching_rows_and_preserves_previous_version(
    spark, inbox, lake
):
    lake.append(
        create_df(
            spark, [txn("wrong"), txn("wrong", 11.0), txn("fine"), txn(None), txn(None)]
        )
    )
    write_landing_file(
        inbox, "a.csv", "transaction_id,amount\nwrong,1\nwrong,\nnew,3\n"
    )
    deliveries = open_deliveries(spark, inbox)
    expected = [
        ("wrong", None),
        ("new", 3.0),
        ("fine", 10.0),
        (None, 10.0),
        (None, 10.0),
    ]
    for expected_counts in [(1, 1), (0, 2)]:
        report = merge.upsert_by_id(deliveries, lake)
        assert (report.inserted, report.replaced) == expected_counts
        assert_rows_equal(lake.rows().select("transaction_id", "amount"), expected)
    assert lake.as_of(0).rows().count() == 5


def test_upsert_rewrites_only_batches_with_matching_ids(spark, inbox, lake, tmp_path):
    def upsert_correction(line: str) -> tuple[list[int], int]:
        write_landing_file(inbox, "corrections.csv", f"transaction_id,amount\n{line}\n")
        commit = merge.upsert_by_id(open_deliveries(spark, inbox), lake).commit
        return commit.kept_versions, commit.num_output_rows

    for txn_ids in ("ab", "cd", "ef"):
        lake.append(create_df(spark, map(txn, txn_ids)))
    assert upsert_correction("c,1") == ([0, 2], 2)
    assert upsert_correction("e,2") == ([0, 3], 2)

    reopened_lake = open_lake(spark, lake.root)
    amounts = {**dict.fromkeys("abcdef", 10.0), "c": 1.0, "e": 2.0}
    expected = [
        (txn_id, amount, "replaced" if txn_id == "e" else "kept", 4)
        for txn_id, amount in amounts.items()
    ]
    assert_rows_equal(
        reopened_lake.rows(["origin"]).select(
            "transaction_id", "amount", "origin", "batch_version"
        ),
        expected,
    )
    removable_folders = maintenance.find_removable_folders(lake, timedelta(0))
    assert set(removable_folders) == {
        lake.commits[1].data_folder,
        lake.commits[2].data_folder,
    }
    lake_copy = maintenance.copy_lake(reopened_lake, tmp_path / "copy")
    assert_rows_equal(
        lake_copy.rows().select("transaction_id", "amount"), amounts.items()
    )
    lake.restore(3)
    assert_rows_equal(
        lake.rows().select("transaction_id", "amount"), {**amounts, "e": 10.0}.items()
    )


@pytest.mark.parametrize(
    "job",
    [ingest.ingest_files, ingest.reload_lake, merge.insert_new_ids, merge.upsert_by_id],
)
def test_processed_files_are_not_reingested_into_lake_or_copy(
    spark, inbox, lake, tmp_path, job
):
    write_landing_file(inbox, "a.csv", "transaction_id\nt1\n")
    deliveries = open_deliveries(spark, inbox)
    job(deliveries, lake)
    for table in (
        LakeWriter(spark, lake.root),
        maintenance.copy_lake(lake, tmp_path / "copy"),
    ):
        assert (ingest.ingest_files(deliveries, table).commits, table.row_count()) == (
            [],
            1,
        )


def test_ingest_from_export_location_reads_only_current_export(spark, inbox, lake):
    for txn_id in ("first", "second"):
        write_export(create_df(spark, [txn(txn_id)]), inbox)
    ingest.ingest_files(open_deliveries(spark, inbox), lake)
    assert_rows_equal(lake.rows(), [(*txn("second"), 0)])
    assert ingest_export(inbox, lake).commits == []


def test_reload_and_export_ingest_raise_without_committing_when_no_csv_files_exist(
    spark, inbox, lake
):
    write_landing_file(inbox, "notes.txt", "not a delivery")
    with pytest.raises(FileNotFoundError):
        ingest.reload_lake(open_deliveries(spark, inbox), lake)
    with pytest.raises(FileNotFoundError):
        ingest_export(inbox, lake)
    assert open_lake(spark, lake.root).commits == []


def test_new_columns_keep_inferred_types_and_type_conflicts_are_rejected(
    spark, inbox, lake, tmp_path
):
    file_contents = [
        "Transaction_ID,amount,timestamp,till,rate,unfilled\n007,3,2026-03-10 12:00:00,12,0.5,\n",
        "transaction_id,till,refused\nclash,12,x\nclash,1.5,x\n",
        "transaction_id,refused\nshort\n",
        "transaction_id,timestamp\nimpossible,2026-02-30 12:00:00\n",
        "till,TILL\n1,2\n",
        "transaction_id,rate,till,file_id\nlater,2,,2026-03-10T12:00:00+01:00\n",
    ]
    write_landing_file(inbox, "0.csv", file_contents[0])
    ingest_inferring_types(open_deliveries(spark, inbox), lake)
    for index, content in enumerate(file_contents):
        write_landing_file(inbox, f"{index}.csv", content, arrival=index)
    report = ingest_inferring_types(
        open_deliveries(spark, inbox), LakeWriter(spark, lake.root)
    )

    reasons = [reason.split(":")[0] for reason in report.refused.values()]
    assert (report.lines_read, reasons) == (
        6,
        ["type_clash", "bad_lines", "type_clash", "repeated_column"],
    )
    lake_copy = open_lake(
        spark,
        maintenance.copy_lake(open_lake(spark, lake.root), tmp_path / "copy").root,
    )
    df = lake_copy.rows().drop("customer_id", "merchant")
    assert df.dtypes[3:-1] == [
        ("till", "int"),
        ("rate", "double"),
        ("delivered_file_id", "timestamp_ntz"),
    ]
    noon_utc = datetime(2026, 3, 10, 12)
    eleven_utc = datetime(2026, 3, 10, 11)
    assert_rows_equal(
        df,
        [
            ("007", 3.0, noon_utc, 12, 0.5, None, 0),
            ("later", None, None, None, 2.0, eleven_utc, 1),
        ],
    )


def test_typed_ingest_accepts_sample_files_with_no_malformed_lines(spark, sample_data):
    expected_sql = """
        SELECT file_id, transaction_id, customer_id, amount, txn_ts, merchant, terminal_no::INT, channel
        FROM delivered_lines LEFT JOIN (
            SELECT line_id, max(text) FILTER (name = 'terminal_no') AS terminal_no,
                   max(text) FILTER (name = 'channel') AS channel
            FROM delivered_cells GROUP BY 1
        ) USING (line_id)
        QUALIFY count(fault) OVER (PARTITION BY file_id) = 0
    """
    assert_rows_equal(
        csv_ingest_inferred_types(spark, sample_data),
        fetch_sql_rows(sample_data, expected_sql),
    )
