"""Tests for CSV cell parsing against Python's csv module, and for export round trips."""

import csv
import io
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallylake.functions.csv_cells import cell_text, split_cells
from tallylake.schemas import FIELDS
from tallylake.sources.csv_export import get_current_export, read_export, write_export
from tallylake.sources.deliveries import open_deliveries
from tallylake.sources.synthetic import generate_transactions
from tests.awkward import HEADER
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import BASE_TIMESTAMP, create_df, txn

FEW_LARGE_EXAMPLES = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)
EDGE_CASE_CHARACTERS = ",\"' \\#\t\x00aé🛒﻿ "

texts = st.none() | st.text(EDGE_CASE_CHARACTERS + "\r\n", max_size=5)
times = st.none() | st.datetimes(datetime(1000, 1, 1))
transactions = st.tuples(texts, texts, st.none() | st.floats(), times, texts)


@FEW_LARGE_EXAMPLES
@given(
    st.lists(
        st.lists(st.text(EDGE_CASE_CHARACTERS, max_size=5), min_size=1, max_size=5),
        min_size=60,
        max_size=60,
    )
)
def test_parses_cells_written_by_csv_writer(spark, records):
    lines = []
    for index, record in enumerate(records):
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator="",
            quoting=csv.QUOTE_ALL if index % 2 else csv.QUOTE_MINIMAL,
        ).writerow(record)
        lines.append([buffer.getvalue()])
    cells_df = create_df(spark, lines, "line string").select(
        F.transform(split_cells(F.col("line")), cell_text)
    )
    assert [row[0] for row in cells_df.collect()] == [
        [text or None for text in record] for record in records
    ]


@FEW_LARGE_EXAMPLES
@given(st.lists(transactions, min_size=60, max_size=60))
def test_export_round_trips_transactions(spark, tmp_path_factory, rows):
    export_root = tmp_path_factory.mktemp("export")
    write_export(create_df(spark, rows), export_root)
    expected = [
        (
            transaction_id or None,
            customer or None,
            amount,
            time and time.replace(microsecond=0),
            merchant or None,
        )
        for transaction_id, customer, amount, time, merchant in rows
    ]
    assert_rows_equal(read_export(spark, export_root), expected)


def test_export_round_trips_all_short_edge_case_strings(spark, tmp_path):
    short_strings = (
        "".join(chars)
        for size in (1, 2, 3)
        for chars in product(EDGE_CASE_CHARACTERS + "\r\n", repeat=size)
    )
    rows = [txn(text, merchant=text) for text in short_strings]
    write_export(create_df(spark, rows), tmp_path)
    assert_rows_equal(read_export(spark, tmp_path), rows)


def test_export_uses_delivery_format(spark, tmp_path):
    export_dir = write_export(
        create_df(spark, [txn("a", 999999999.99, customer=None, merchant='A, "B"')]),
        tmp_path,
    )
    (csv_file,) = Path(export_dir).glob("*.csv")
    assert (
        csv_file.read_text()
        == f'{HEADER}\na,,999999999.99,2025-03-10T12:00:00Z,"A, ""B"""\n'
    )


def test_only_successful_export_replaces_previous_export(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        get_current_export(spark, tmp_path)
    write_export(create_df(spark, [txn("first")]), tmp_path)
    failing_df = create_df(spark, [txn("lost")]).withColumn(
        "merchant", F.raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        write_export(failing_df, tmp_path)
    assert_rows_equal(read_export(spark, tmp_path), [txn("first")])
    write_export(create_df(spark, [txn("second")]), tmp_path)
    assert_rows_equal(read_export(spark, tmp_path), [txn("second")])


def test_synthetic_batch_is_deterministic_and_ingestible(spark, tmp_path):
    batch_df = generate_transactions(spark, BASE_TIMESTAMP)
    rows = collect_rows(batch_df)
    assert (len(rows), len(set(rows))) == (1220, 1200)
    assert 0.06 < sum(amount <= 0 for _, _, amount, _, _ in rows) / len(rows) < 0.12
    assert set(rows).isdisjoint(
        collect_rows(generate_transactions(spark, BASE_TIMESTAMP, seed=1))
    )
    assert_rows_equal(
        open_deliveries(spark, write_export(batch_df, tmp_path))
        .good_rows()
        .select(*FIELDS),
        rows,
    )
