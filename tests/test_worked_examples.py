"""Tests for reports against hand-calculated results on small datasets."""

from datetime import date, datetime, timedelta

import pytest

from tallylake.catalog import find_queries
from tests.compare import assert_rows_equal
from tests.tables import (
    BASE_DATE,
    BASE_TIMESTAMP,
    commit,
    txn,
    write_lake,
    write_tables,
)

QUERIES = find_queries()
OVERWRITE_TIMESTAMP = datetime(2025, 4, 10)

# Before April, b gets a duplicate with a lower customer ID, which wins deduplication. In April, an Overwrite keeps only a and adds c.
A = txn("a", 1.0)
B = txn("b", 2.0)
LESSER_B = txn("b", 2.0, "C0")
C = txn("c", 4.0)
BATCHES = {0: [A, B], 1: [B, A], 2: [LESSER_B], 3: [A, C], 4: [txn("uncommitted")]}
COMMITS = [commit(0), commit(1), commit(2), commit(3, "Overwrite", OVERWRITE_TIMESTAMP)]

EXPECTED_MULTI_VERSION_RESULTS = {
    "totals_restatement": [
        ("C0", BASE_DATE, 2.0, None, -200, "removed"),
        ("C1", BASE_DATE, 1.0, 5.0, 400, "changed"),
    ],
    "served_state_replay": [
        ("C0", BASE_DATE, 2.0, 2, 2, True),
        ("C1", BASE_DATE, 5.0, 0, 3, False),
    ],
    "repeated_batches": [
        (0, 1, 2, 2, True),
        *((earlier_version, 2, 1, 1, False) for earlier_version in (0, 1)),
        *((earlier_version, 3, 1, 2, False) for earlier_version in (0, 1)),
    ],
    "totals_change_history": [
        ("C0", BASE_DATE, 2, 3, 2.0),
        *(
            ("C1", BASE_DATE, *interval)
            for interval in [(0, 2, 3.0), (2, 3, 1.0), (3, None, 5.0)]
        ),
    ],
    "version_change_feed": [
        *((version, *row, 1) for version in (0, 1, 2) for row in BATCHES[version]),
        *(
            (3, *row, count_delta)
            for row, count_delta in [(A, -1), (B, -2), (LESSER_B, -1), (C, 1)]
        ),
    ],
    "late_arrival_report": [(BASE_DATE, 0, 2, 2 / 3), (BASE_DATE, 31, 1, 1.0)],
}


@pytest.mark.parametrize("name", EXPECTED_MULTI_VERSION_RESULTS)
def test_report_handles_repeated_batch_conflicting_duplicate_and_overwrite(
    spark, tmp_path, name
):
    rows = [(*row, version) for version, batch in BATCHES.items() for row in batch]
    data_dir = write_tables(tmp_path, lake_txns=rows, lake_commits=COMMITS)
    assert_rows_equal(
        QUERIES[name](spark, data_dir), EXPECTED_MULTI_VERSION_RESULTS[name]
    )


def build_daily_transactions(
    customer: str, amounts_by_day: dict[int, float]
) -> list[tuple]:
    return [
        txn(f"{customer}{n}", amount, customer, BASE_TIMESTAMP + timedelta(days=n))
        for n, amount in amounts_by_day.items()
    ]


def day(offset: int) -> date:
    return BASE_DATE + timedelta(days=offset)


def test_spike_requires_five_active_days_in_four_weeks_and_total_above_five_times_median(
    spark, tmp_path
):
    baseline = {0: 1.0, 1: 1.0, 2: 2.0, 3: 3.0, 4: 9.0}
    rows = build_daily_transactions(
        "spike", baseline | {28: 10.01}
    ) + build_daily_transactions("exactly", baseline | {28: 10.0})
    rows += build_daily_transactions(
        "too late", baseline | {29: 99.0}
    ) + build_daily_transactions("twice", baseline | {5: 11.0, 6: 12.51})
    expected = [
        ("spike", day(28), 10.01, 5, 2.0),
        ("twice", day(5), 11.0, 5, 2.0),
        ("twice", day(6), 12.51, 6, 2.5),
    ]
    assert_rows_equal(
        QUERIES["daily_total_spikes"](spark, write_lake(tmp_path, rows)), expected
    )


def test_rolling_total_window_spans_seven_calendar_days(spark, tmp_path):
    rolling_df = QUERIES["customer_rolling_totals"](
        spark,
        write_lake(tmp_path, build_daily_transactions("C", {0: 1.0, 6: 2.0, 7: 4.0})),
    )
    expected = [
        (day(0), 1.0, 1.0, 1.0, None),
        (day(6), 2.0, 3.0, 3.0, 6),
        (day(7), 4.0, 6.0, 7.0, 1),
    ]
    assert_rows_equal(rolling_df.drop("customer_id"), expected)


def test_double_charge_requires_distinct_id_within_two_minutes_of_previous_charge(
    spark, tmp_path
):
    txn_offsets = [("a", 0), ("a", 0), ("b", 120), ("c", 130.9), ("d", 251)]
    rows = [
        txn(txn_id, time=BASE_TIMESTAMP + timedelta(seconds=offset))
        for txn_id, offset in txn_offsets
    ]
    suspects_df = QUERIES["double_charge_suspects"](spark, write_lake(tmp_path, rows))
    assert_rows_equal(
        suspects_df.select("transaction_id", "previous_id", "gap_seconds"),
        [("b", "a", 120), ("c", "b", 10)],
    )
