"""Tests that evaluate the models against holdout data and simple baselines and check for data leakage."""

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallylake.models import anomalies, forecast, recommendations, returns, segments
from tallylake.operators.cleaning import clean
from tallylake.operators.joins import BROADCAST_BYTES_SETTING
from tallylake.quality.batches import batch_amount_drift
from tallylake.sources.lake import open_lake
from tests.compare import assert_rows_equal, collect_rows, fetch_sql_rows
from tests.tables import BASE_TIMESTAMP, create_df, settings, txn

CUTOFF = date(2025, 4, 7)
FORECAST_START = date(2025, 4, 14)


@pytest.fixture(scope="module")
def transactions(spark, small_data):
    return clean(open_lake(spark, small_data).rows()).checkpoint()


def compute_squared_distances(
    points: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's squared distance to its assigned centroid and to the nearest centroid."""
    clusters, cluster_indices = np.unique(labels, return_inverse=True)
    distances = np.stack(
        [
            ((points - points[labels == cluster].mean(0)) ** 2).sum(1)
            for cluster in clusters
        ],
        axis=1,
    )
    return distances[np.arange(len(points)), cluster_indices], distances.min(1)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_segmentation_converges_and_beats_median_split(spark, any_data):
    result_df = segments.customer_segments(spark, any_data)
    features_sql = "SELECT customer_id, count(*), avg(amount) FROM clean_rows WHERE customer_id NOT NULL GROUP BY 1"
    assert_rows_equal(result_df.drop("segment"), fetch_sql_rows(any_data, features_sql))

    customers_pdf = result_df.toPandas()
    log_features = np.log(customers_pdf[["txn_count", "mean_amount"]].to_numpy())
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    assigned_dist, nearest_dist = compute_squared_distances(
        points, customers_pdf.segment.to_numpy()
    )
    assert set(customers_pdf.segment) <= {0, 1, 2, 3}
    assert (assigned_dist <= nearest_dist).mean() >= 0.95
    assert (
        assigned_dist.sum()
        <= compute_squared_distances(points, (points > np.median(points, 0)) @ [2, 1])[
            0
        ].sum()
    )


def test_identical_customers_share_segment(spark):
    df = create_df(spark, [txn(str(n), customer=f"C{n}") for n in range(5)])
    assert (
        len({row.segment for row in segments.segment_customers(clean(df)).collect()})
        == 1
    )


def test_segmentation_logs_non_convergence(transactions, monkeypatch, caplog):
    monkeypatch.setattr(segments, "MAX_ITERATIONS", 1)
    segments.segment_customers(transactions)
    assert "unsettled" in caplog.text


def test_forecast_beats_merchant_mean_baseline(spark, sample_data):
    revenue = defaultdict(dict)
    daily_sql = "SELECT merchant, transaction_date, sum(cents) / 100 FROM clean_rows WHERE merchant NOT NULL GROUP BY ALL"
    for merchant, day, total in fetch_sql_rows(sample_data, daily_sql):
        revenue[merchant][day] = total
    lookback, horizon = (
        [FORECAST_START + timedelta(days=n) for n in offsets]
        for offsets in (range(-42, 0), range(7))
    )
    log_means = {
        merchant: np.log1p([totals.get(day, 0) for day in lookback]).mean()
        for merchant, totals in revenue.items()
        if len(totals.keys() & lookback) >= 14
    }

    result_df = forecast.merchant_total_forecast(spark, sample_data)
    assert_rows_equal(
        result_df.drop("forecast_total"),
        [(m, day, revenue[m].get(day, 0.0)) for m in log_means for day in horizon],
    )
    result_pdf = result_df.toPandas()
    log_actual = np.log1p(result_pdf.actual_total)
    assert result_pdf.forecast_total.between(0, 1e12).all()
    baseline_error = ((log_actual - result_pdf.merchant.map(log_means)) ** 2).sum()
    assert (
        (log_actual - np.log1p(result_pdf.forecast_total)) ** 2
    ).sum() < 0.95 * baseline_error


def test_forecast_does_not_leak_future_data(transactions):
    train_df = transactions.where(F.col("transaction_date") < FORECAST_START)
    train_forecast_df, full_forecast_df = (
        forecast.forecast_week(df, FORECAST_START) for df in (train_df, transactions)
    )
    assert_rows_equal(
        train_forecast_df.drop("actual_total"),
        collect_rows(full_forecast_df.drop("actual_total")),
    )


def test_return_model_recency_labels_and_probability_range(spark, any_data):
    result_df = returns.customer_return_model(spark, any_data)
    expected_sql = """
        SELECT customer_id, DATE '2025-04-07' - max(transaction_date) FILTER (transaction_date < '2025-04-07') AS days,
               bool_or(transaction_date BETWEEN '2025-04-07' AND '2025-04-20')
        FROM keyed_rows GROUP BY 1 HAVING days NOT NULL
    """
    rows = collect_rows(result_df)
    assert_rows_equal([row[:3] for row in rows], fetch_sql_rows(any_data, expected_sql))
    assert all(0 <= row[3] <= 1 for row in rows)


def test_return_probabilities_are_calibrated_and_beat_recency_baseline(
    spark, sample_data
):
    result_pdf = returns.customer_return_model(spark, sample_data).toPandas()
    assert result_pdf.return_chance.mean() == pytest.approx(
        result_pdf.came_back.mean(), abs=0.1
    )
    recency_auc = compute_roc_auc(-result_pdf.days_since_last, result_pdf.came_back)
    assert (
        compute_roc_auc(result_pdf.return_chance, result_pdf.came_back) >= recency_auc
    )


def test_return_probabilities_do_not_leak_future_data(transactions):
    train_df = transactions.where(F.col("transaction_date") < CUTOFF)
    train_probs, full_probs = (
        dict(
            returns.predict_return_probabilities(df, CUTOFF)
            .select("customer_id", "return_chance")
            .collect()
        )
        for df in (train_df, transactions)
    )
    assert train_probs == pytest.approx(full_probs)


def get_merchants_by_customer(data_dir: str, date_filter: str) -> dict[str, set[str]]:
    query = f"SELECT customer_id, list(merchant) FROM keyed_rows WHERE merchant NOT NULL AND {date_filter} GROUP BY 1"
    return defaultdict(
        set,
        {
            customer: set(merchants)
            for customer, merchants in fetch_sql_rows(data_dir, query)
        },
    )


def test_recommendations_are_complete_and_beat_popularity_baseline(spark, any_data):
    train_visits = get_merchants_by_customer(
        any_data, "transaction_date < '2025-04-07'"
    )
    holdout_visits = get_merchants_by_customer(
        any_data, "transaction_date >= '2025-04-07'"
    )
    customer_counts = Counter(
        merchant for merchants in train_visits.values() for merchant in merchants
    )
    by_popularity = sorted(
        customer_counts, key=lambda merchant: (-customer_counts[merchant], merchant)
    )

    recs = defaultdict(list)
    for row in (
        recommendations.merchant_recommendations(spark, any_data)
        .orderBy("pick_rank")
        .collect()
    ):
        recs[row.customer_id].append(row)
    assert recs.keys() <= train_visits.keys()
    hits = baseline_hits = 0
    for customer, merchants in train_visits.items():
        rows, unvisited = recs[customer], [
            merchant for merchant in by_popularity if merchant not in merchants
        ]
        assert [row.pick_rank for row in rows] == list(
            range(1, min(5, len(unvisited)) + 1)
        )
        assert len({row.merchant for row in rows} & set(unvisited)) == len(rows)
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )
        assert all(
            row.was_visited == (row.merchant in holdout_visits[customer])
            for row in rows
        )
        hits += sum(row.was_visited for row in rows)
        baseline_hits += len(holdout_visits[customer] & set(unvisited[:5]))
    assert len(train_visits) < 500 or hits > baseline_hits


def test_recommends_remaining_merchants_when_few_are_unvisited(spark, hot_keys):
    frequent_customer_txns = [
        txn(f"a{n}", customer="A", merchant=f"M{n}") for n in range(60)
    ]
    rare_merchant_txns = [
        txn(f"b{n}", customer=f"B{n}", merchant=f"rare{n}") for n in range(3)
    ]
    recs = recommendations.recommend(
        clean(create_df(spark, frequent_customer_txns + rare_merchant_txns)), CUTOFF
    ).collect()
    assert {row.merchant for row in recs if row.customer_id == "A"} == {
        "rare0",
        "rare1",
        "rare2",
    }
    assert Counter(row.customer_id for row in recs) == {
        "A": 3,
        "B0": 5,
        "B1": 5,
        "B2": 5,
    }


def test_recommendations_match_brute_force_with_low_transition_probabilities(
    spark, monkeypatch
):
    monkeypatch.setattr(recommendations, "WIDENING", 4)
    rng = random.Random(4)
    merchants = [f"M{n}" for n in range(300)]
    sequences = {
        f"C{n}": rng.choices(merchants, k=rng.choice([1, 3, 40, 900, 2500]))
        for n in range(120)
    }
    transitions = Counter(
        edge
        for seq in sequences.values()
        for pair in pairwise(seq)
        for edge in (pair, pair[::-1])
    )
    transitions = {
        src: {dst: transitions[src, dst] for dst in merchants if dst != src}
        for src in merchants
    }
    transition_probs = np.array(
        [[transitions[src].get(dst, 0) for dst in merchants] for src in merchants],
        float,
    )
    transition_probs /= transition_probs.sum(axis=1, keepdims=True)
    visits = np.array(
        [
            [counts[merchant] for merchant in merchants]
            for counts in map(Counter, sequences.values())
        ]
    )
    popularity = (visits > 0).sum(axis=0) / (visits > 0).sum()
    expected = []
    for customer, customer_visits in zip(sequences, visits):
        scores = np.maximum(
            (customer_visits[:, None] * transition_probs).max(axis=0), popularity
        )
        top_merchants = sorted(
            (-float(scores[n]), merchants[n])
            for n in np.flatnonzero(customer_visits == 0)
        )[:5]
        expected += [
            (customer, rank, merchant, -score)
            for rank, (score, merchant) in enumerate(top_merchants, 1)
        ]

    rows = [
        txn(f"{c} {n:04d}", customer=c, merchant=m)
        for c, seq in sequences.items()
        for n, m in enumerate(seq)
    ]
    assert np.quantile(transition_probs, 0.9999) < 0.02
    assert_rows_equal(
        recommendations.recommend(create_df(spark, rows), CUTOFF).drop("was_visited"),
        expected,
    )


def test_recommendations_do_not_leak_future_data(transactions):
    train_df = transactions.where(F.col("transaction_date") < CUTOFF)
    train_recs_df, full_recs_df = (
        recommendations.recommend(df, CUTOFF).drop("was_visited")
        for df in (train_df, transactions)
    )
    assert_rows_equal(train_recs_df, collect_rows(full_recs_df))


def test_injected_anomalies_get_highest_scores(spark):
    """Each anomaly's amount is within the valid range and typical for one of the two merchants."""
    rng = random.Random(2)
    normal_txns = [
        txn(
            f"{merchant}{n}",
            round(price * rng.uniform(0.8, 1.2), 2),
            f"{merchant} fan {n % 3}",
            BASE_TIMESTAMP,
            merchant,
        )
        for merchant, price in (("bakery", 4), ("jeweller", 400))
        for n in range(600)
    ]
    anomalous_txns = {
        "customer": txn("customer", 400.0, "bakery fan 0", BASE_TIMESTAMP, "jeweller"),
        "merchant": txn("merchant", 400.0, "jeweller fan 0", BASE_TIMESTAMP, "bakery"),
        "time": txn(
            "time", 4.0, "bakery fan 1", BASE_TIMESTAMP.replace(hour=3), "bakery"
        ),
    }
    scores_df = anomalies.score_anomalies(
        clean(create_df(spark, [*normal_txns, *anomalous_txns.values()]))
    )
    top_rows = (
        scores_df.orderBy(F.desc("anomaly_score"))
        .select("transaction_id", "main_reason")
        .take(3)
    )
    assert dict(top_rows) == {reason: reason for reason in anomalous_txns}


def test_top_anomaly_scores_identify_batch_with_inflated_amounts(spark, sample_data):
    """The batch is not a model feature, and only amounts that pass the fixed range check are ranked."""
    faulty_version = (
        batch_amount_drift(spark, sample_data)
        .orderBy(F.desc("drift_index"))
        .first()
        .batch_version
    )
    batch_ids_sql = (
        f"SELECT transaction_id FROM lake_txns WHERE batch_version = {faulty_version}"
    )
    scores_pdf = (
        anomalies.transaction_anomaly_scores(spark, sample_data)
        .where("amount <= 500")
        .toPandas()
    )
    scores_pdf["is_faulty"] = scores_pdf.transaction_id.isin(
        [row[0] for row in fetch_sql_rows(sample_data, batch_ids_sql)]
    )
    assert (
        scores_pdf.nlargest(len(scores_pdf) // 100, "anomaly_score").is_faulty.mean()
        > 10 * scores_pdf.is_faulty.mean()
    )


def test_every_clean_transaction_gets_a_finite_score(spark, awkward_data, hot_keys):
    result_df = anomalies.transaction_anomaly_scores(spark, awkward_data)
    scores = result_df.select("transaction_id", "anomaly_score").collect()
    assert_rows_equal(
        [row[:1] for row in scores],
        fetch_sql_rows(awkward_data, "SELECT transaction_id FROM clean_rows"),
    )
    assert all(0 <= row.anomaly_score < 1000 for row in scores)


def test_anomaly_scores_match_with_and_without_broadcast(spark, awkward_data, hot_keys):
    def collect_scores() -> dict[str, float]:
        result_df = anomalies.transaction_anomaly_scores(spark, awkward_data)
        return dict(result_df.select("transaction_id", "anomaly_score").collect())

    with settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        shuffle_join_scores = collect_scores()
    assert shuffle_join_scores == pytest.approx(collect_scores())


def test_threshold_evaluation_uses_latest_labeled_review_per_id(spark):
    scores = [("a", 7.5), ("b", 2.0), ("c", 2.9), ("d", 0.1), (None, 9.0)]
    reviews = [
        (1, "a", False),
        (2, "a", True),
        (3, "a", None),
        (4, "b", False),
        (5, "d", True),
        (6, None, True),
    ]
    metrics_df = anomalies.evaluate_thresholds(
        create_df(spark, scores, "transaction_id string, anomaly_score double"),
        create_df(
            spark, reviews, "review_id bigint, transaction_id string, is_faulty boolean"
        ),
    )
    expected = [
        (9, 1, 0, 0, None, 0.0),
        (7, 2, 1, 1, 1.0, 0.5),
        (2, 4, 2, 1, 0.5, 0.5),
        (0, 5, 3, 2, 2 / 3, 1.0),
    ]
    assert_rows_equal(metrics_df, expected)
