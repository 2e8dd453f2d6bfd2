"""A quality classifier using attention-based multiple-instance learning (Ilse, Tomczak and Welling, 2018).

Labels are per document, but quality problems may be confined to a few passages. Each passage is therefore
encoded, the encodings are weighted by gated attention learned from the document labels, and
their weighted mean is scored.

The model is fitted on a bounded sample of the labelled documents. Scoring covers every passage of every
document in one scan, without a shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.batches import (
    Columns,
    sizes_to_offsets,
    to_binary_array,
    get_bytes_and_offsets,
    map_batches,
)
from tallylake.llm.corpus import select_document_texts, sample_documents
from tallylake.llm.learning import Adam, Weights, sigmoid
from tallylake.llm.passages import (
    NUM_FEATURES,
    NUM_SHAPE_FEATURES,
    split_passages,
    extract_passage_features,
)
from tallylake.workspace import write_temp_table

ENCODING_SIZE = 32
ATTENTION_SIZE = 16
TRAINING_STEPS = 800
DOCUMENTS_PER_STEP = 64
LEARNING_RATE = 0.01
WEIGHT_DECAY = 0.1
MIN_DOCUMENTS_IN_BUDGET = 128

# Features are not scaled to unit variance, which would amplify the noise in rare ones. Bag-of-words features
# are down-weighted, so the model needs many labels before it relies on individual words.
FEATURE_SCALES = np.where(np.arange(NUM_FEATURES) < NUM_SHAPE_FEATURES, 4, 0.5).astype(
    np.float32
)
TRAINING_NOISE = 0.15


@dataclass(frozen=True)
class QualityModel:
    """The mean passage features of the training sample, and the learned weights."""

    centre: np.ndarray
    weights: Weights

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted probability of label 1 for each text."""
        content, offsets = get_bytes_and_offsets(texts)
        passage_offsets, bag_offsets = split_passages(offsets)
        inputs = (
            (chunk.astype(float) - self.centre) * FEATURE_SCALES
            for chunk in extract_passage_features(content, passage_offsets)
        )
        return _AttentionPooling(
            self.weights,
            np.concatenate([_encode(self.weights, chunk) for chunk in inputs]),
            bag_offsets,
        ).scores


def train_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    max_bytes: int = 32 * 2**20,
    seed: int = 0,
) -> QualityModel:
    """Train on the documents whose ``quality`` in ``labels`` is 0 or 1.

    Other values and conflicting labels are ignored. Whole documents are sampled by a hash of their ids:
    at most ``max_documents``, with at most ``max_bytes`` of text in total. Documents larger than 1/128
    of that budget are excluded. With no usable labels there is no basis for rejecting a document, so the
    model scores every document as 1.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(documents.select("doc_id"), "doc_id", "semi")
        .withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    )
    sampled_labels = (
        sample_documents(valid_labels, 2 * max_documents, seed)
        .orderBy("draw")
        .limit(max_documents)
    )
    texts = select_document_texts(documents).filter(
        F.octet_length("text") <= max_bytes // MIN_DOCUMENTS_IN_BUDGET
    )
    sample = write_temp_table(
        texts.join(F.broadcast(sampled_labels), "doc_id").distinct(), "training-sample"
    )
    sizes = sorted(sample.select("draw", F.octet_length("text")).collect())
    num_within_budget = np.searchsorted(
        np.cumsum([size for _, size in sizes]), max_bytes, "right"
    )
    training_set = (
        sample.filter(F.col("draw") < sizes[num_within_budget].draw)
        if num_within_budget < len(sizes)
        else sample
    )
    bags = map_batches(
        training_set, _extract_bag_features, "draw bigint, label double, bag binary"
    )
    table = bags.toArrow().sort_by("draw")
    features = [
        np.frombuffer(bag.as_buffer(), np.float16).reshape(-1, NUM_FEATURES)
        for bag in table["bag"]
    ]
    return fit_bags(features, table["label"].to_numpy(), seed)


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= threshold``, else 0).

    The text is the only input. A null or empty text is scored as one empty passage. Duplicate rows are each scored.
    """
    scores = map_batches(
        select_document_texts(documents),
        lambda batch: (batch["doc_id"], model.score(batch["text"])),
        "doc_id bigint, score double",
    )
    return scores.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _extract_bag_features(batch: pa.RecordBatch) -> Columns:
    content, offsets = get_bytes_and_offsets(batch["text"])
    passage_offsets, bag_offsets = split_passages(offsets)
    features = np.concatenate(
        [
            chunk.astype(np.float16)
            for chunk in extract_passage_features(content, passage_offsets)
        ]
    )
    return (
        batch["draw"],
        batch["label"],
        to_binary_array(features.ravel(), bag_offsets * NUM_FEATURES),
    )


def fit_bags(
    bags: Sequence[np.ndarray], labels: np.ndarray, seed: int = 0
) -> QualityModel:
    """Fit the model to the passage features of labelled documents, using mini-batches with Gaussian input noise."""
    rng = np.random.default_rng(seed)
    weights = initialize_weights(rng)
    if not len(bags):
        return QualityModel(
            np.zeros(NUM_FEATURES), weights | {"output_bias": np.full(1, np.inf)}
        )
    feature_means = np.mean(
        [bag.mean(axis=0, dtype=np.float32) for bag in bags], axis=0
    )
    optimizer = Adam(weights, LEARNING_RATE, WEIGHT_DECAY, TRAINING_STEPS)
    for _ in range(TRAINING_STEPS):
        batch_indices = rng.integers(len(bags), size=DOCUMENTS_PER_STEP)
        inputs = (
            np.concatenate([bags[index] for index in batch_indices]) - feature_means
        ) * FEATURE_SCALES
        inputs += TRAINING_NOISE * rng.standard_normal(inputs.shape, np.float32)
        optimizer.step(
            compute_gradients(
                weights,
                inputs,
                sizes_to_offsets([len(bags[index]) for index in batch_indices]),
                labels[batch_indices],
            )[1]
        )
    return QualityModel(feature_means, weights)


def initialize_weights(rng: np.random.Generator) -> Weights:
    shapes = {
        "encoder": (NUM_FEATURES, ENCODING_SIZE),
        "content": (ENCODING_SIZE, ATTENTION_SIZE),
        "gate": (ENCODING_SIZE, ATTENTION_SIZE),
        "attention": (ATTENTION_SIZE,),
        "output": (ENCODING_SIZE,),
    }
    weights = {
        name: rng.standard_normal(shape, np.float32) / shape[0] ** 0.5
        for name, shape in shapes.items()
    }
    return weights | {
        "encoder_bias": np.zeros(ENCODING_SIZE, np.float32),
        "output_bias": np.zeros(1, np.float32),
    }


def _encode(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    return np.maximum(inputs @ weights["encoder"] + weights["encoder_bias"], 0)


class _AttentionPooling:
    """The forward pass from encoded passages to document scores, with documents delimited by ``bag_offsets``."""

    def __init__(self, weights: Weights, encoded: np.ndarray, bag_offsets: np.ndarray):
        self.document = np.repeat(np.arange(len(bag_offsets) - 1), np.diff(bag_offsets))
        self.content = np.tanh(encoded @ weights["content"])
        self.gate = sigmoid(encoded @ weights["gate"])
        attention_logits = (self.content * self.gate) @ weights["attention"]
        exp_logits = np.exp(
            attention_logits
            - np.maximum.reduceat(attention_logits, bag_offsets[:-1])[self.document]
        )
        self.shares = (
            exp_logits / np.add.reduceat(exp_logits, bag_offsets[:-1])[self.document]
        )
        self.pooled = np.add.reduceat(self.shares[:, None] * encoded, bag_offsets[:-1])
        self.scores = sigmoid(self.pooled @ weights["output"] + weights["output_bias"])


def compute_gradients(
    weights: Weights, inputs: np.ndarray, bag_offsets: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, Weights]:
    """Return the document scores and the gradients of the mean cross-entropy loss."""
    encoded = _encode(weights, inputs)
    forward = _AttentionPooling(weights, encoded, bag_offsets)
    grad_logits = ((forward.scores - labels) / len(labels)).astype(inputs.dtype)
    grad_pooled = np.outer(grad_logits[forward.document], weights["output"])
    grad_attention_logits = forward.shares * (
        grad_pooled * (encoded - forward.pooled[forward.document])
    ).sum(axis=1)
    grad_gated = np.outer(grad_attention_logits, weights["attention"])
    grad_content = grad_gated * forward.gate * (1 - forward.content**2)
    grad_gate = grad_gated * forward.content * forward.gate * (1 - forward.gate)
    grad_encoded = (
        forward.shares[:, None] * grad_pooled
        + grad_content @ weights["content"].T
        + grad_gate @ weights["gate"].T
    )
    grad_encoded *= encoded > 0
    return forward.scores, {
        "encoder": inputs.T @ grad_encoded,
        "encoder_bias": grad_encoded.sum(axis=0),
        "content": encoded.T @ grad_content,
        "gate": encoded.T @ grad_gate,
        "attention": (forward.content * forward.gate).T @ grad_attention_logits,
        "output": forward.pooled.T @ grad_logits,
        "output_bias": grad_logits.sum(keepdims=True),
    }
