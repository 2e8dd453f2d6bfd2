"""Detect licenses with a trained paragraph classifier.

A logistic regression over sparse word n-grams, calibrated on held-out examples, assigns every paragraph a
probability for each license family and for "unknown". Paragraphs with a notice probability above 0.5 are
matched against the templates of every family to confirm the findings and identify license versions.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallylake.llm.batches import Columns, get_bytes_and_offsets, map_batches
from tallylake.llm.corpus import select_document_texts, sample_documents
from tallylake.llm.learning import Adam, softmax
from tallylake.llm.license_notices import (
    SENTENCE_TEMPLATES,
    TERMS_BY_FAMILY,
    UNKNOWN_LICENSE_NAMES,
    NEGATIVE_EXAMPLES,
    Notice,
    build_known_notices,
)
from tallylake.llm.words import ALPHANUMERIC_BYTE_MAP, split_words

MAX_NGRAM_LENGTH = 3
EXAMPLES_PER_FAMILY = 150
TRAINING_STEPS = 100
MAX_BACKGROUND_BYTES = 2000
LINE_SEPARATOR = r"\n"
BLANK_LINE_SEPARATOR = r"\n\s*\n"
# Split only on blank lines or after lines that end a sentence, so hard-wrapped license names stay intact.
WRAPPED_TEXT_SEPARATOR = rf"{BLANK_LINE_SEPARATOR}|(?<=[.!?])[ \t\r]*\n"

FINDING_SCHEMA = (
    "doc_id bigint, paragraph int, family string, probability double, unknown_probability double, "
    "similarity double, confirmed boolean, license string"
)


class NgramVocabulary:
    """A vocabulary of word n-grams used to encode paragraphs as binary features."""

    def __init__(self, texts: Sequence[str]):
        texts = pa.array(texts)
        self._words = pc.unique(_tokenize_paragraphs(texts)[0])
        self._codes = np.unique(self._grams(texts)[1])

    def __len__(self) -> int:
        return len(self._codes)

    def find(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row and column indices of nonzero entries in the sparse feature matrix, sorted by row."""
        rows, codes = self._grams(paragraphs)
        columns = np.searchsorted(self._codes, codes) % len(self)
        return np.divmod(
            np.unique((rows * len(self) + columns)[self._codes[columns] == codes]),
            len(self),
        )

    def _grams(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and integer code of each n-gram of up to ``MAX_NGRAM_LENGTH`` known tokens."""
        tokens, offsets = _tokenize_paragraphs(paragraphs)
        token_ids = (
            pc.index_in(tokens, self._words).fill_null(-1).to_numpy().astype(np.int64)
            + 1
        )
        end_positions = np.flatnonzero(token_ids)
        rows = [np.searchsorted(offsets, end_positions, "right") - 1]
        codes = [token_ids[end_positions]]
        for _ in range(MAX_NGRAM_LENGTH - 1):
            can_extend = (end_positions + 1 < offsets[rows[-1] + 1]) & (
                token_ids.take(end_positions + 1, mode="clip") > 0
            )
            end_positions = end_positions[can_extend] + 1
            rows.append(rows[-1][can_extend])
            codes.append(
                codes[-1][can_extend] * (len(self._words) + 1)
                + token_ids[end_positions]
            )
        return np.concatenate(rows), np.concatenate(codes)


def _tokenize_paragraphs(paragraphs: pa.Array) -> tuple[pa.Array, np.ndarray]:
    normalized = pc.replace_substring(paragraphs, "icence", "icense")
    return split_words(*get_bytes_and_offsets(normalized), ALPHANUMERIC_BYTE_MAP)


def _tokenize_text(text: str) -> list[bytes]:
    return _tokenize_paragraphs(pa.array([text]))[0].to_pylist()


class NoticeTemplates:
    """A token and n-gram index for matching paragraphs against known notices."""

    def __init__(self, notices: Sequence[Notice], grams: NgramVocabulary):
        self._notices = notices
        self._families = np.array([notice.family for notice in notices])
        self._grams = grams
        self._holds = np.zeros((len(grams), len(notices)), bool)
        self._holds[grams.find(pa.array([notice.text for notice in notices]))[::-1]] = (
            True
        )
        self._sizes = self._holds.sum(axis=0)
        self._tells_family = (
            sum(
                self._holds[:, self._families == family].any(axis=1)
                for family in set(self._families)
            )
            == 1
        )
        self._by_first_word = {}
        for notice in notices:
            notice_tokens = _tokenize_text(notice.text)
            self._by_first_word.setdefault(b"".join(notice_tokens[:1]), []).append(
                (notice_tokens, notice)
            )

    def shares(self, features: np.ndarray) -> np.ndarray:
        """Return the fraction of each notice's n-grams that are present in ``features``."""
        return self._holds[features].sum(axis=0) / self._sizes

    def quoted(self, tokens: list[bytes]) -> Iterator[tuple[range, Notice]]:
        """Yield the token span and notice for each exact match in ``tokens``.

        Longer matches take precedence, so a notice that appears only as part of another is skipped, such as a
        license name within the name of its non-commercial variant.
        """
        matches = (
            (range(start, start + len(notice_tokens)), notice)
            for start, token in enumerate(tokens)
            for notice_tokens, notice in self._by_first_word.get(token, ())
            if tokens[start : start + len(notice_tokens)] == notice_tokens
        )
        family_by_position = {}
        for span, notice in sorted(matches, key=lambda match: -len(match[0])):
            if set(map(family_by_position.get, span)) - {notice.family} == {None}:
                family_by_position.update(dict.fromkeys(span, notice.family))
                yield span, notice

    def closest(
        self, paragraph: str, families: Sequence[str], lend: bool = True
    ) -> Iterator[tuple[float, Notice]]:
        """Yield ``(similarity, notice)`` for each family's exactly matched licenses, or else its closest notice.

        Tokens from exact matches could combine into a false match, so they count toward another notice only if
        ``lend`` is set and the remaining text contains an n-gram of that notice unique to its family. Ties go to
        the longest notice.
        """
        tokens = _tokenize_text(paragraph)
        exact_matches = list(self.quoted(tokens))
        matched_positions = {position for span, _ in exact_matches for position in span}
        runs = groupby(range(len(tokens)), matched_positions.__contains__)
        unmatched_texts = (
            b" ".join(tokens[position] for position in run).decode()
            for is_matched, run in runs
            if not is_matched
        )
        rows, columns = self._grams.find(pa.array([paragraph, *unmatched_texts]))
        unmatched_features = np.unique(columns[rows > 0])
        has_distinctive_ngram = self._holds[
            unmatched_features[self._tells_family[unmatched_features]]
        ].any(axis=0)
        similarities = np.where(
            has_distinctive_ngram & lend,
            self.shares(columns[rows == 0]),
            self.shares(unmatched_features),
        )
        best_by_family = {
            self._notices[index].family: index
            for index in np.lexsort((self._sizes, similarities))
        }
        for family in families:
            matches_by_license = {
                notice.license: notice
                for _, notice in exact_matches
                if notice.family == family
            }
            versioned_prefixes = {
                match[1]
                for license_id in matches_by_license
                if (match := re.match(r"(.+?)-\d", license_id))
            }
            yield from (
                (1.0, notice)
                for license_id, notice in matches_by_license.items()
                if license_id not in versioned_prefixes
            )
            if not matches_by_license:
                yield float(similarities[best_by_family[family]]), self._notices[
                    best_by_family[family]
                ]


class Finding(NamedTuple):
    """A license finding, with the ``FINDING_SCHEMA`` fields that follow ``doc_id`` and ``paragraph``."""

    family: str
    probability: float
    unknown_probability: float
    similarity: float
    confirmed: bool
    license: str | None


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated classifier and its notice templates. The last class is "unknown"."""

    families: Sequence[str]
    grams: NgramVocabulary
    weights: np.ndarray
    bias: np.ndarray
    templates: NoticeTemplates

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        return softmax(
            _sparse_product(*self.grams.find(paragraphs), self.weights, len(paragraphs))
            + self.bias
        )

    def findings(self, paragraphs: pa.Array, min_similarity: float) -> Iterator[tuple]:
        """Yield the most likely family and any other confirmed ones for each paragraph classified as a notice.

        Multiline paragraphs are classified both as a whole and line by line.
        """
        lines = pc.split_pattern(paragraphs, "\n")
        parent_rows = pc.list_parent_indices(lines).to_numpy()
        is_multiline = np.bincount(parent_rows) > 1
        probs = self.probabilities(paragraphs)
        is_notice = _is_notice(probs)
        if is_multiline.any():
            line_mask = is_multiline[parent_rows]
            is_notice[
                parent_rows[line_mask][
                    _is_notice(self.probabilities(lines.flatten().filter(line_mask)))
                ]
            ] = True
        for row in np.flatnonzero(is_notice):
            compare = self._compare_block if is_multiline[row] else self._compare
            for finding in compare(paragraphs[row].as_py(), probs[row], min_similarity):
                yield row, *finding

    def _compare_block(
        self, text: str, probs: np.ndarray, min_similarity: float
    ) -> list[Finding]:
        """Merge line-level findings with those detected only in the whole block.

        A notice wrapped across lines is kept in one segment, because part of its name could match another license.
        """
        lines = text.split("\n")
        tokens, offsets = _tokenize_paragraphs(pa.array(lines))
        continuation_positions = {
            position
            for span, _ in self.templates.quoted(tokens.to_pylist())
            for position in span[1:]
        }
        starts = [
            index
            for index in range(len(lines))
            if offsets[index] not in continuation_positions
        ]
        segments = [
            "\n".join(lines[start:end])
            for start, end in pairwise([*starts, len(lines)])
        ]
        line_findings = []
        for segment, segment_probs in zip(
            segments, self.probabilities(pa.array(segments))
        ):
            if "\n" in segment or _is_notice(segment_probs):
                line_findings += self._compare(segment, segment_probs, min_similarity)
        line_licenses = {finding.license for finding in line_findings}
        block_findings = self._compare(text, probs, min_similarity, lend=False)
        extra_findings = [
            finding
            for finding in block_findings
            if not line_findings
            or (finding.confirmed and finding.license not in line_licenses)
        ]
        extra_families = {finding.family for finding in extra_findings}
        return [
            finding
            for finding in line_findings
            if finding.confirmed or finding.family not in extra_families
        ] + extra_findings

    def _compare(
        self, text: str, probs: np.ndarray, min_similarity: float, lend: bool = True
    ) -> Iterator[Finding]:
        prob_by_family = dict(zip(self.families, probs))
        ranked_families = sorted(prob_by_family, key=prob_by_family.get, reverse=True)
        for similarity, notice in self.templates.closest(text, ranked_families, lend):
            confirmed = similarity >= min_similarity
            if confirmed or notice.family == ranked_families[0]:
                license_id = notice.license if confirmed else None
                yield Finding(
                    notice.family,
                    prob_by_family[notice.family],
                    probs[-1],
                    similarity,
                    confirmed,
                    license_id,
                )


def _is_notice(probs: np.ndarray) -> np.ndarray:
    return probs[..., -1] < 0.5


def split_paragraphs(
    documents: DataFrame, separator: str = LINE_SEPARATOR
) -> DataFrame:
    """Return ``doc_id``, zero-based ``paragraph`` and ``text``. Use ``WRAPPED_TEXT_SEPARATOR`` for hard-wrapped text."""
    paragraphs = F.posexplode(F.split("text", separator)).alias("paragraph", "text")
    return select_document_texts(documents).select("doc_id", paragraphs)


def train_license_model(
    documents: DataFrame,
    separator: str = LINE_SEPARATOR,
    notices: Sequence[Notice] | None = None,
    background_paragraphs: int = 2000,
    seed: int = 0,
) -> LicenseModel:
    """Train a license family classifier on the notices, using corpus text as negative examples.

    Samples up to ``background_paragraphs`` paragraphs by hash, each at most ``MAX_BACKGROUND_BYTES`` long.
    """
    sample = (
        split_paragraphs(
            sample_documents(documents, background_paragraphs, seed), separator
        )
        .filter(F.octet_length("text") <= MAX_BACKGROUND_BYTES)
        .select(F.xxhash64("doc_id", "paragraph", F.lit(seed)).alias("draw"), "text")
        .orderBy("draw")
        .take(background_paragraphs)
    )
    return fit_notice_classifier(
        notices or build_known_notices(), [row.text for row in sample], seed
    )


def scan_paragraphs(
    paragraphs: DataFrame, model: LicenseModel, min_similarity: float = 0.7
) -> DataFrame:
    """Classify every paragraph and return one ``FINDING_SCHEMA`` row per detected license.

    A finding is ``confirmed`` if the paragraph contains at least ``min_similarity`` of the n-grams in one of its
    family's templates, which determines ``license``. Empty paragraphs have no findings. Ties go to the first family.
    """
    broadcast_model = paragraphs.sparkSession.sparkContext.broadcast(model)

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        rows, *columns = (
            list(zip(*broadcast_model.value.findings(batch["text"], min_similarity)))
            or [[]] * 7
        )
        paragraph_keys = batch.select(["doc_id", "paragraph"]).take(
            pa.array(rows, pa.int64())
        )
        return *paragraph_keys.columns, *columns

    return map_batches(
        select_document_texts(paragraphs, F.col("paragraph")),
        scan_batch,
        FINDING_SCHEMA,
    )


def summarize_licenses(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """One row per document, also for null or empty texts, and one for all copies of a repeated row.

    ``families`` and ``licenses`` list what is confirmed, and ``suspected`` the families that are only
    predicted. ``terms`` are the most restrictive of the confirmed ones, or "unknown". ``probability`` is
    that of the likeliest notice, and 0 without a finding.
    """
    ordered_families = F.lit(list(TERMS_BY_FAMILY))
    confirmed = {
        name: F.when(F.col("confirmed"), F.col(name)) for name in ("family", "license")
    }
    strictest_index = (
        F.max(F.array_position(ordered_families, confirmed["family"])).cast("int") - 1
    )
    documents_and_findings = (
        select_document_texts(documents)
        .select("doc_id")
        .unionByName(findings, allowMissingColumns=True)
    )
    return documents_and_findings.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(confirmed["family"])).alias("families"),
        F.sort_array(F.collect_set(confirmed["license"])).alias("licenses"),
        F.sort_array(F.collect_set(F.when(~F.col("confirmed"), F.col("family")))).alias(
            "suspected"
        ),
        F.coalesce(
            F.get(F.lit(list(TERMS_BY_FAMILY.values())), strictest_index),
            F.lit("unknown"),
        ).alias("terms"),
        F.zeroifnull(1 - F.min("unknown_probability")).alias("probability"),
    )


def fit_notice_classifier(
    notices: Sequence[Notice], background: Sequence[str], seed: int = 0
) -> LicenseModel:
    """Fit the classifier using half of the background texts, then calibrate on new examples using the other half."""
    rng = np.random.default_rng(seed)
    families = list(dict.fromkeys(notice.family for notice in notices))
    vocabulary = NgramVocabulary(
        [
            *(notice.text for notice in notices),
            *SENTENCE_TEMPLATES,
            *UNKNOWN_LICENSE_NAMES,
            *NEGATIVE_EXAMPLES,
        ]
    )
    templates = NoticeTemplates(notices, vocabulary)
    rows, columns = vocabulary.find(pa.array(background, pa.string()))
    negatives = [
        text
        for row, text in enumerate(background)
        if templates.shares(columns[rows == row]).max() < 1
    ]

    texts, labels = zip(
        *_generate_examples(notices, families, ["", *negatives[::2]], rng)
    )
    (rows, columns), targets = (
        vocabulary.find(pa.array(texts)),
        np.eye(len(families) + 1)[list(labels)],
    )
    weights = {
        "grams": np.zeros((len(vocabulary), len(families) + 1)),
        "bias": np.zeros(len(families) + 1),
    }
    optimizer = Adam(weights, rate=0.3, decay=0, steps=TRAINING_STEPS)
    for _ in range(TRAINING_STEPS):
        errors = (
            softmax(
                _sparse_product(rows, columns, weights["grams"], len(texts))
                + weights["bias"]
            )
            - targets
        )
        ngram_gradients = (
            _sparse_product(columns, rows, errors, len(vocabulary))
            + 0.1 * weights["grams"]
        )
        optimizer.step({"grams": ngram_gradients, "bias": errors.sum(axis=0)})

    texts, labels = zip(
        *_generate_examples(notices, families, ["", *negatives[1::2]], rng)
    )
    logits = (
        _sparse_product(*vocabulary.find(pa.array(texts)), weights["grams"], len(texts))
        + weights["bias"]
    )
    scale, shift = _calibrate(logits, np.array(labels))
    return LicenseModel(
        families,
        vocabulary,
        scale * weights["grams"],
        scale * weights["bias"] + shift,
        templates,
    )


def _generate_examples(
    notices: Sequence[Notice],
    families: Sequence[str],
    background: Sequence[str],
    rng: np.random.Generator,
) -> Iterator[tuple[str, int]]:
    """Yield ``(text, label)`` pairs: notices in random sentences and contexts, followed by negative examples."""

    def sample_text(texts: Sequence[str]) -> str:
        return texts[rng.integers(len(texts))]

    def add_context(sentence: str) -> str:
        return (
            " ".join(
                part
                for part in (sample_text(background), sample_text(NEGATIVE_EXAMPLES))
                if rng.random() < 0.2
            )
            + f" {sentence}"
        )

    for label, family in enumerate(families):
        notice_texts = [notice.text for notice in notices if notice.family == family]
        for index in range(max(EXAMPLES_PER_FAMILY, 8 * len(notice_texts))):
            yield add_context(
                sample_text(SENTENCE_TEMPLATES).format(
                    notice_texts[index % len(notice_texts)]
                )
            ), label
    for _ in range(2 * EXAMPLES_PER_FAMILY):
        yield add_context(
            sample_text(SENTENCE_TEMPLATES).format(sample_text(UNKNOWN_LICENSE_NAMES))
        ), len(families)
        yield add_context(sample_text(NEGATIVE_EXAMPLES)), len(families)
        # Without these short negatives, paragraphs with almost no features would be assigned to the largest family.
        yield " ".join(
            rng.permutation(sample_text(SENTENCE_TEMPLATES).split())[: rng.integers(3)]
        ), len(families)
    yield from ((text, len(families)) for text in background)


def _calibrate(logits: np.ndarray, labels: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and "unknown" class shift that minimize held-out cross-entropy.

    As in Platt scaling, targets are smoothed based on class size so that perfectly separable examples
    do not make the model overconfident.
    """
    smoothing = 1 / (np.bincount(labels)[labels, None] + 2)
    targets = np.where(
        np.arange(logits.shape[1]) == labels[:, None],
        1 - smoothing,
        smoothing / (logits.shape[1] - 1),
    )
    shifts = np.outer(np.linspace(-3, 3, 13), np.eye(logits.shape[1])[-1])

    def compute_loss(params: tuple[float, np.ndarray]) -> float:
        return -(
            targets * np.log(softmax(params[0] * logits + params[1]) + 1e-300)
        ).sum()

    return min(product(np.geomspace(0.4, 2.5, 11), shifts), key=compute_loss)


def _sparse_product(
    rows: np.ndarray, columns: np.ndarray, dense: np.ndarray, num_rows: int
) -> np.ndarray:
    """Multiply a sparse binary matrix, with ones at ``rows`` and ``columns``, by a dense matrix."""
    return np.column_stack(
        [np.bincount(rows, column[columns], num_rows) for column in dense.T]
    )
