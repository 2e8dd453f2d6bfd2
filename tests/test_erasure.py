"""Tests for customer erasure from a persisted lake: resulting file contents and restarts after each step."""

from datetime import timedelta
from itertools import count

import pyarrow.parquet as pq
import pytest

from tallylake.cli import main
from tallylake.plans.erasure import erase_dormant_customers
from tallylake.sources.files import Folder
from tallylake.sources.lake import ExpiredVersionError, open_lake
from tallylake.sources.lake_writer import LakeWriter
from tallylake.sources.served import read_served
from tests.compare import assert_rows_equal
from tests.tables import BASE_DATE, BASE_TIMESTAMP, create_df, txn, write_tables

OLD_TIMESTAMP = BASE_TIMESTAMP - timedelta(days=99)


def test_erasure_interrupted_after_each_step_leaves_no_erased_rows_in_output_files(
    spark, tmp_path, monkeypatch, capsys
):
    lake = LakeWriter(spark, tmp_path / "lake")
    output_dir = tmp_path / "erased"
    lake.discard(lake.append(create_df(spark, [txn("expired")])).data_folder)
    old_rows = [
        txn(name or "anonymous", customer=name, time=OLD_TIMESTAMP)
        for name in ("dormant", "served", "back", None)
    ]
    lake.overwrite(create_df(spark, old_rows), sources=["file:7"])
    lake.overwrite(
        create_df(
            spark,
            [
                txn("again", customer="back"),
                txn("undated", customer="dormant", time=None),
            ],
        )
    )
    lake.restore(1)
    served_dir = write_tables(
        tmp_path / "data",
        served_totals=[
            ("served", BASE_DATE, 1.0),
            ("dormant", OLD_TIMESTAMP.date(), 1.0),
        ],
    )
    original_publish = Folder.publish_text

    def publish_and_crash(*args) -> None:
        original_publish(*args)
        raise InterruptedError("made-up crash")

    monkeypatch.setattr(Folder, "publish_text", publish_and_crash)
    for attempt in count():
        try:
            main(
                [
                    "erase",
                    "--lake",
                    lake.root,
                    "--served",
                    served_dir,
                    "--cutoff",
                    str(BASE_DATE),
                    "--output",
                    str(output_dir),
                ]
            )
            break
        except InterruptedError:
            assert attempt < 3

    receipt_df = spark.read.parquet(capsys.readouterr().out.strip())
    assert_rows_equal(
        receipt_df.groupBy("store_name").sum("rows_erased", "rows_left"),
        [("lake", 2, 4), ("served", 1, 1)],
    )
    files = [
        file
        for table in ("lake", "served")
        for file in (output_dir / table).rglob("*.parquet")
    ]
    assert "dormant" not in {
        name
        for file in files
        for name in pq.ParquetFile(file).read()["customer_id"].to_pylist()
    }
    assert_rows_equal(
        read_served(spark, output_dir / "served"), [("served", BASE_DATE, 1.0)]
    )
    output_lake = open_lake(spark, output_dir / "lake")
    assert (output_lake.versions, output_lake.commits[1].sources) == (
        [0, 1, 2, 3],
        ["file:7"],
    )
    for version, expected in {
        1: old_rows[1:],
        2: [txn("again", customer="back")],
        3: old_rows[1:],
    }.items():
        assert_rows_equal(
            output_lake.as_of(version).rows().drop("batch_version"), expected
        )
    with pytest.raises(ExpiredVersionError):
        output_lake.as_of(0).rows()

    monkeypatch.undo()
    rerun_receipt_df = erase_dormant_customers(
        spark,
        output_dir / "lake",
        output_dir / "served",
        tmp_path / "second",
        BASE_DATE,
    )
    assert_rows_equal(
        rerun_receipt_df.groupBy().sum("rows_erased", "rows_left"), [(0, 5)]
    )
    with pytest.raises(ValueError, match="another cutoff"):
        erase_dormant_customers(
            spark, lake.root, served_dir, output_dir, OLD_TIMESTAMP.date()
        )
