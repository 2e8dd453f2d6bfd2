"""Tests for the quality classifier against held-out labels and numerical gradients."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallylake.llm import quality
from tallylake.llm.passages import NUM_FEATURES
from tallylake.llm.quality import (
    compute_gradients,
    initialize_weights,
    score_quality,
    train_quality_model,
)
from tallylake.llm.queries import is_held_out, train_and_score_quality
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import (
    documents,
    build_edge_case_corpus,
    generate_prose,
    add_conflicting_columns,
)
from tests.tables import create_df

# Synthetic spam, about one passage long.
SPAM = " BUY NOW!!! $$$ 100% FREE ***" * 20


def labels(spark, rows):
    return add_conflicting_columns(create_df(spark, rows, "doc_id bigint, quality int"))


def generate_corpus_with_spam(
    seed: int, num_docs: int, num_words: int
) -> dict[int, str]:
    rng = random.Random(seed)
    spam_offsets = (rng.randrange(num_words) for _ in range(num_docs))
    return {
        n: generate_prose(rng, offset)
        + SPAM * (n % 2)
        + " "
        + generate_prose(rng, num_words - offset)
        for n, offset in enumerate(spam_offsets)
    }


@pytest.fixture(scope="module")
def model(spark):
    texts = generate_corpus_with_spam(1, 120, 500)
    return train_quality_model(
        documents(spark, texts), labels(spark, [(n, 1 - n % 2) for n in texts])
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: value.astype(float) for name, value in initialize_weights(rng).items()
    }
    batch = (
        rng.standard_normal((7, NUM_FEATURES)),
        np.array([0, 1, 4, 7]),
        np.array([1.0, 0.0, 1.0]),
    )

    def compute_loss(overrides: dict) -> float:
        return -np.log(
            np.abs(1 - batch[2] - compute_gradients(weights | overrides, *batch)[0])
        ).mean()

    for name, gradient in compute_gradients(weights, *batch)[1].items():
        step = 1e-6 * rng.standard_normal(gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4), name


def test_attention_detects_one_spam_passage_in_texts_much_longer_than_training_texts(
    spark, model
):
    unseen_texts = generate_corpus_with_spam(2, 30, 5000) | {
        31: generate_prose(random.Random(3), 5000) + SPAM
    }
    predictions_df = score_quality(documents(spark, unseen_texts), model).select(
        "doc_id", "predicted"
    )
    assert_rows_equal(predictions_df, [(n, 1 - n % 2) for n in unseen_texts])


def test_batch_scores_match_individual_scores_for_edge_case_documents(spark, model):
    rows = [*build_edge_case_corpus().items(), (5, "repeated row"), (5, "repeated row")]
    expected = [
        (doc_id, float(model.score(pa.array([text or ""]))[0])) for doc_id, text in rows
    ]
    assert all(0 <= score <= 1 for _, score in expected)
    actual = sorted(score_quality(documents(spark, rows), model).collect())
    assert [
        (row.doc_id, pytest.approx(row.score, abs=1e-9)) for row in actual
    ] == sorted(expected)
    assert all(row.predicted == (row.score >= 0.7) for row in actual)
    assert_rows_equal(score_quality(documents(spark, {}), model), [])


def test_accepts_all_documents_when_no_label_is_usable(spark):
    docs_df = documents(spark, {1: SPAM, 2: None, 3: "text"})
    invalid_labels_df = labels(
        spark, [(1, 0), (1, 1), (2, None), (3, 7), (4, 0), (None, 0)]
    )
    assert_rows_equal(
        score_quality(docs_df, train_quality_model(docs_df, invalid_labels_df)),
        [(n, 1.0, 1) for n in (1, 2, 3)],
    )


@pytest.mark.parametrize(
    ("bounds", "sampled"), [({"max_documents": 30}, 30), ({"max_bytes": 1500}, 150)]
)
def test_training_sample_is_bounded(spark, monkeypatch, bounds, sampled):
    monkeypatch.setattr(quality, "fit_bags", lambda bags, *_: len(bags))
    texts = dict.fromkeys(range(400), "ten bytes.")
    assert (
        train_quality_model(
            documents(spark, texts), labels(spark, [(n, 1) for n in texts]), **bounds
        )
        == sampled
    )


def test_held_out_labels_do_not_affect_scores(spark, monkeypatch):
    monkeypatch.setattr(quality, "TRAINING_STEPS", 20)
    docs_df = documents(spark, generate_corpus_with_spam(4, 40, 60))
    labels_df = labels(spark, [(n, 1 - n % 2) for n in range(40)])
    flipped_df = labels_df.withColumn(
        "quality", F.col("quality").bitwiseXOR(is_held_out().cast("int"))
    )
    assert_rows_equal(
        train_and_score_quality(docs_df, flipped_df),
        collect_rows(train_and_score_quality(docs_df, labels_df)),
    )
