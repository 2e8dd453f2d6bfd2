"""Tests for cleaning rules and daily total invariants, using hand-computed expected results."""

from datetime import date, datetime

from pyspark.sql import functions as F

from tallylake.operators.cleaning import clean, drop_duplicate_ids
from tallylake.operators.totals import compute_daily_totals
from tallylake.plans.cleaning import get_dropped_rows
from tallylake.schemas import FIELDS
from tallylake.sources.lake import open_lake
from tests.awkward import INFINITY, NAN
from tests.compare import assert_rows_equal, collect_rows
from tests.tables import BASE_DATE, create_df, txn


def test_totals_exclude_duplicates_and_invalid_amounts(spark):
    invalid_rows = [
        txn(f"bad{n}", amount)
        for n, amount in enumerate([-3.5, 0.0, None, NAN, INFINITY, -INFINITY])
    ]
    rows = [
        txn("a", 10.25),
        txn("a", 10.25),
        txn("A", 1.0),
        txn("a ", 2.0),
        *invalid_rows,
    ]
    assert_rows_equal(
        compute_daily_totals(create_df(spark, rows)), [("C1", BASE_DATE, 13.25)]
    )


def test_deduplication_runs_before_amount_validation(spark):
    assert (
        compute_daily_totals(
            create_df(spark, [txn("a", 5.0), txn("a", -1.0)])
        ).collect()
        == []
    )


def test_deduplication_keeps_smallest_row_with_nulls_first_and_nan_last(spark):
    rows = [
        txn("a", NAN),
        txn("a", 7.0),
        txn("b", 1.0),
        txn("b", 9.0, customer=None),
        txn(None, 2.0),
        txn(None, 1.0),
    ]
    assert_rows_equal(
        drop_duplicate_ids(create_df(spark, rows)),
        [txn("a", 7.0), txn("b", 9.0, customer=None), txn(None, 1.0)],
    )


def test_totals_group_by_utc_date_and_keep_null_keys(spark):
    rows = [
        txn("a", 1.0, time=datetime(2025, 3, 10, 23, 59, 59)),
        txn("b", 2.0, time=datetime(2025, 3, 11)),
        txn("c", 3.0, time=None),
        txn("d", 4.0, customer=None),
    ]
    expected = [
        ("C1", BASE_DATE, 1.0),
        ("C1", date(2025, 3, 11), 2.0),
        ("C1", None, 3.0),
        (None, BASE_DATE, 4.0),
    ]
    assert_rows_equal(compute_daily_totals(create_df(spark, rows)), expected)


def test_sums_are_exact_to_the_cent(spark):
    assert (
        compute_daily_totals(create_df(spark, [txn(str(n), 0.1) for n in range(1000)]))
        .first()
        .daily_total
        == 100.0
    )


def test_totals_ignore_row_order_and_duplicate_batches(spark, awkward_data):
    df = open_lake(spark, awkward_data).rows()
    assert_rows_equal(
        compute_daily_totals(df.union(df).orderBy(F.rand(1))),
        collect_rows(compute_daily_totals(df)),
    )


def test_cleaning_is_idempotent(spark, awkward_data):
    cleaned_df = clean(open_lake(spark, awkward_data).rows())
    assert_rows_equal(clean(cleaned_df), collect_rows(cleaned_df))


def test_union_of_clean_and_dropped_rows_equals_input(spark, awkward_data):
    df = open_lake(spark, awkward_data).rows()
    assert_rows_equal(
        clean(df).select(*FIELDS).union(get_dropped_rows(df).select(*FIELDS)),
        collect_rows(df.select(*FIELDS)),
    )
