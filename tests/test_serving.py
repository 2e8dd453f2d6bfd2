"""Tests for upserts, backfills and incremental refreshes of the served table."""

import logging
from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallylake.cli import main
from tallylake.operators.totals import to_served_schema, compute_keyed_daily_cents
from tallylake.plans.maintenance import compact
from tallylake.plans.refresh import RunningTotals, get_changes_after, fill, refresh
from tallylake.plans.serving import backfill, load_totals
from tallylake.quality.served import served_dump_check
from tallylake.schemas import SERVED_SCHEMA
from tallylake.sources.lake import open_lake
from tallylake.sources.lake_writer import LakeWriter
from tallylake.sources.served import ServedTable, read_served
from tallylake.sources.tables import TABLE_SCHEMAS
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import (
    BASE_DATE,
    BASE_TIMESTAMP,
    create_df,
    txn,
    write_lake,
    write_tables,
)

NEXT_DATE = BASE_DATE + timedelta(days=1)


def totals(spark, *rows):
    return create_df(spark, rows, TABLE_SCHEMAS["served_totals"])


@pytest.fixture
def served(spark, tmp_path) -> ServedTable:
    table = ServedTable(spark, tmp_path / "served")
    table.upsert(
        totals(
            spark,
            ("C1", BASE_DATE, 1.0),
            ("C2", BASE_DATE, None),
            ("C1", NEXT_DATE, 3.0),
        )
    )
    return table


def test_upsert_replaces_matching_keys_and_rewrites_only_affected_partitions(
    spark, served
):
    folders_before = served.manifest.folders
    served.upsert(totals(spark, ("C1", BASE_DATE, 5.0), ("c1", BASE_DATE, 6.0)))
    expected = [
        ("C1", BASE_DATE, 5.0),
        ("c1", BASE_DATE, 6.0),
        ("C2", BASE_DATE, None),
        ("C1", NEXT_DATE, 3.0),
    ]
    assert_rows_equal(read_served(spark, served.root), expected)
    assert [
        day
        for day, folder in served.manifest.folders.items()
        if folder != folders_before[day]
    ] == [BASE_DATE.isoformat()]


def test_upsert_skips_unchanged_partitions(spark, served):
    rows = [("C2", BASE_DATE, None), ("C1", BASE_DATE, 1.0), ("C1", NEXT_DATE, 3.0)]
    folders_before = served.manifest.folders
    ServedTable(spark, served.root).upsert(totals(spark, *rows))
    served = ServedTable(spark, served.root)
    assert (
        served.manifest.folders == folders_before and served.superseded_folders() == []
    )
    served.replace_dates(totals(spark), [BASE_DATE.isoformat()])
    served.upsert(totals(spark, *rows))
    assert_rows_equal(served.read(), rows)


def test_only_replaced_partitions_are_superseded(spark, served):
    assert served.superseded_folders() == []
    original_folder = served.manifest.folders[BASE_DATE.isoformat()]
    served.upsert(totals(spark, ("C1", BASE_DATE, 5.0)))
    assert served.superseded_folders() == [
        f"{served.root}/data/{original_folder}/transaction_date={BASE_DATE}"
    ]


def test_partition_is_sorted_by_customer_id(spark, tmp_path):
    customers = [f"C{i * 37 % 100:02d}" for i in range(100)]
    ServedTable(spark, tmp_path).upsert(
        totals(spark, *((customer, BASE_DATE, 1.0) for customer in customers))
    )
    (file,) = tmp_path.rglob("*.parquet")
    assert pq.ParquetFile(file).read()["customer_id"].to_pylist() == sorted(customers)


def test_publishes_totals_through_connector(spark, served, tmp_path):
    target_path = str(tmp_path / "store")
    for _ in range(2):
        main(
            [
                "publish",
                "--served",
                served.root,
                "--connector",
                "orc",
                "--option",
                f"path={target_path}",
                "--compare-all",
            ]
        )
    assert_rows_equal(spark.read.orc(target_path), collect_rows(served.read()))


def test_dump_check_compares_text_file_with_served_table(spark, served, tmp_path):
    dump_path = Path(tmp_path, "listing [1].csv")
    lines = [
        " customer_id , transaction_date , daily_total",
        f"  C1 , {BASE_DATE} ,1",
        "",
        f"C1,{NEXT_DATE},2.99",
        "C1,cut",
    ]
    dump_path.write_bytes("\r\n".join(lines).encode())
    result_df = served_dump_check(spark, dump_path, served.root).select(
        "line_id", "status"
    )
    assert_rows_equal(result_df, [(1, "equal"), (3, "different"), (4, "malformed")])


def test_reads_have_snapshot_isolation(spark, served):
    snapshot_df = read_served(spark, served.root)
    served.upsert(totals(spark, ("C1", BASE_DATE, 5.0), ("C1", NEXT_DATE, 5.0)))
    assert_rows_equal(
        snapshot_df,
        [("C1", BASE_DATE, 1.0), ("C2", BASE_DATE, None), ("C1", NEXT_DATE, 3.0)],
    )


@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ([("C1", None, 1.0)], "null"),
        ([(None, BASE_DATE, 1.0)], "null"),
        ([("C9", BASE_DATE, 1.0), ("C9", BASE_DATE, 2.0)], "twice"),
    ],
)
def test_upsert_rejects_null_and_duplicate_keys(spark, served, rows, message):
    with pytest.raises(ValueError, match=message):
        served.upsert(totals(spark, *rows))
    assert read_served(spark, served.root).count() == 3


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_served(spark, tmp_path)


def test_load_totals_is_idempotent(spark, served, tmp_path, caplog):
    rows = [txn("a", 291.95), txn("b", 2.0, customer=None), txn("c", 3.0, time=None)]
    lake = open_lake(spark, write_lake(tmp_path / "data", rows))
    with caplog.at_level(logging.INFO, "tallylake"):
        reports = [load_totals(lake, served) for _ in range(2)]
    assert_rows_equal(
        served.read(),
        [
            ("C1", BASE_DATE, 291.95001220703125),
            ("C2", BASE_DATE, None),
            ("C1", NEXT_DATE, 3.0),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(reports[-1].set_aside_path),
        [(None, BASE_DATE, 200), ("C1", None, 300)],
    )
    assert reports[0].lake_rows == 3
    assert "291.95" in caplog.text


def test_backfill_clears_stale_partitions_and_writes_only_within_date_range(
    spark, tmp_path
):
    existing_rows = [
        ("stale", BASE_DATE, 1.0),
        ("stale", NEXT_DATE, 1.0),
        ("outside", date(2025, 1, 1), 1.0),
    ]
    served = ServedTable.continuing(
        spark,
        write_tables(tmp_path / "old", served_totals=existing_rows),
        tmp_path / "served",
    )
    lake = open_lake(
        spark,
        write_lake(
            tmp_path / "data",
            [txn("a"), txn("b", time=BASE_TIMESTAMP - timedelta(days=1))],
        ),
    )
    for _ in range(2):
        backfill(lake, served, BASE_DATE, NEXT_DATE)
        assert_rows_equal(served.read(), [("C1", BASE_DATE, 10.0), existing_rows[2]])
    assert [day for day, folder in served.manifest.folders.items() if folder] == [
        BASE_DATE.isoformat()
    ]
    with pytest.raises(ValueError):
        backfill(lake, served, NEXT_DATE, BASE_DATE)


def test_refresh_rewrites_only_changed_partitions(spark, tmp_path):
    lake = LakeWriter(spark, tmp_path / "lake")
    table = RunningTotals(spark, tmp_path / "served")
    timestamps = [BASE_TIMESTAMP + timedelta(days=n) for n in range(3)]
    lake.append(
        create_df(
            spark, [txn("same", time=timestamps[0]), txn("moved", time=timestamps[1])]
        )
    )
    fill(lake, table)
    folders_before = table.manifest.folders
    lake.append(
        create_df(
            spark,
            [txn("same", time=timestamps[0]), txn("moved", 4.0, time=timestamps[2])],
        )
    )

    assert refresh(lake, table) == [1]
    assert_rows_equal(
        table.read(),
        [
            ("C1", BASE_DATE, 10.0, 1000, None),
            ("C1", timestamps[2].date(), 4.0, 400, 1),
        ],
    )
    assert (
        table.manifest.folders[BASE_DATE.isoformat()]
        == folders_before[BASE_DATE.isoformat()]
    )
    assert refresh(lake, RunningTotals(spark, table.root)) == []


def test_refresh_skips_compacted_files(spark, tmp_path):
    lake = LakeWriter(spark, tmp_path / "lake")
    table = RunningTotals(spark, tmp_path / "served")
    lake.append(create_df(spark, [txn("a"), txn("b")]))
    fill(lake, table)
    compaction = compact(lake)
    lake.append(create_df(spark, [txn("a", 1.0)]))
    assert not any(
        compaction.data_folder in file
        for file in get_changes_after(lake, table.progress).inputFiles()
    )
    assert refresh(lake, table) == [1, 2]

    fork = LakeWriter.continuing(lake, tmp_path / "fork")
    fork.append(create_df(spark, [txn("b", 2.0)]))
    assert refresh(fork, table) == [3]
    assert_rows_equal(table.read(), [("C1", BASE_DATE, 3.0, 300, 3)])


def test_refresh_resumes_after_last_applied_version(spark, awkward_data, tmp_path):
    lake = open_lake(spark, awkward_data)
    for version, expected_versions in [
        (4, [3, 4]),
        (12, [6, 7, 10, 12]),
        (20, [14, 20]),
    ]:
        table = RunningTotals(spark, tmp_path)
        assert refresh(lake.as_of(version), table) == expected_versions
        recomputed_df = to_served_schema(
            compute_keyed_daily_cents(lake.as_of(version).rows())
        )
        assert_rows_equal(
            table.read().select(*SERVED_SCHEMA.names), collect_rows(recomputed_df)
        )


def test_refresh_rejects_table_with_mismatched_schema(spark, served, awkward_data):
    with pytest.raises(ValueError, match="columns"):
        refresh(
            open_lake(spark, awkward_data).as_of(3), RunningTotals(spark, served.root)
        )
