"""Tests that estimates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from tallylake.reports import estimates
from tallylake.sources.synthetic import generate_transactions
from tests.compare import assert_rows_equal, fetch_sql_rows
from tests.tables import BASE_TIMESTAMP


@pytest.fixture(params=[3, estimates.TASKS_PER_MERGE])
def any_merge_width(request, monkeypatch) -> None:
    monkeypatch.setattr(estimates, "TASKS_PER_MERGE", request.param)


def test_active_customers(spark, any_data):
    payments = fetch_sql_rows(
        any_data,
        """SELECT txn_ts::DATE, customer_id FROM current_rows
           WHERE customer_id IS NOT NULL AND txn_ts IS NOT NULL AND amount > 0 AND isfinite(amount)""",
    )
    result = estimates.approx_active_customers(spark, any_data).collect()
    assert_rows_equal(
        [row[:2] for row in result], Counter(day for day, _ in payments).items()
    )
    for row in result:
        for window_days, estimate in ((1, row.customers_1d), (7, row.customers_7d)):
            exact_count = len(
                {
                    customer
                    for day, customer in payments
                    if 0 <= (row.transaction_date - day).days < window_days
                }
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=2)


def test_daily_sketches_have_bounded_size_and_support_date_range_estimates(
    spark, any_merge_width
):
    df = generate_transactions(spark, BASE_TIMESTAMP, rows=300_000)
    sketches_df = estimates.build_daily_customer_sketches(df).checkpoint()
    start_date = date(2025, 3, 7)
    end_date = date(2025, 3, 9)
    in_range_df = df.filter(
        (F.col("amount") > 0)
        & F.col("txn_ts").cast("date").between(start_date, end_date)
    )
    exact_count = in_range_df.select("customer_id").distinct().count()
    assert estimates.estimate_customers_between(
        sketches_df, start_date, end_date
    ) == pytest.approx(exact_count, rel=0.03)
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 40_000


def test_amount_quantiles(spark, any_data):
    amounts = dict(
        fetch_sql_rows(
            any_data,
            "SELECT merchant, list(amount ORDER BY amount) FROM clean_rows GROUP BY ALL",
        )
    )
    result = estimates.approx_amount_quantiles(spark, any_data).collect()
    assert_rows_equal(
        [row[:2] for row in result],
        [(merchant, len(values)) for merchant, values in amounts.items()],
    )
    for row in result:
        values, rank_tolerance = amounts[row.merchant], 0.005 * row.txn_count + 1
        assert row.p50 <= row.p90 <= row.p99
        for column, quantile in estimates.QUANTILES.items():
            min_rank = bisect_left(values, row[column]) + 1
            max_rank = bisect_right(values, row[column])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * row.txn_count
                <= max_rank + rank_tolerance
            )


def test_heavy_hitters(spark, any_data):
    rows = fetch_sql_rows(
        any_data, f"SELECT {', '.join(estimates.KEY_COLUMNS)} FROM current_rows"
    )
    exact_counts = Counter(
        pair for row in rows for pair in zip(estimates.KEY_COLUMNS, row)
    )
    result = estimates.approx_heavy_keys(spark, any_data).collect()
    assert {row[:2] for row in result} >= {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    }
    for row in result:
        assert row.total_rows == len(rows)
        assert exact_counts[row[:2]] >= 0.005 * len(rows)
        assert abs(row.estimated_rows - exact_counts[row[:2]]) <= 0.005 * len(rows)


def test_heavy_hitters_when_cardinality_far_exceeds_counter_capacity(
    spark, any_merge_width
):
    bucket = F.col("id") % 1000
    key = (
        F.when(bucket < 10, "one percent")
        .when(bucket < 14, "too rare")
        .when(bucket < 990, F.col("id").cast("string"))
    )
    result = estimates.find_heavy_hitters(
        spark.range(1_000_000, numPartitions=16).select(key.alias("key")), ["key"]
    ).collect()
    assert {row.key_value for row in result} == {"one percent", None}
    assert all(abs(row.estimated_rows - 10_000) <= 2000 for row in result)


def test_seen_ids(spark, any_data):
    delivered_counts = fetch_sql_rows(
        any_data,
        "SELECT transaction_id, count(*) FROM delivered_rows WHERE transaction_id NOT NULL GROUP BY 1",
    )
    stored_ids = {
        row[0]
        for row in fetch_sql_rows(any_data, "SELECT transaction_id FROM current_rows")
    }
    result = estimates.approx_seen_ids(spark, any_data).collect()
    assert_rows_equal([row[:2] for row in result], delivered_counts)
    assert {row.maybe_seen for row in result if row.transaction_id in stored_ids} == {
        True
    }
    false_positive_flags = [
        row.maybe_seen for row in result if row.transaction_id not in stored_ids
    ]
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 5
