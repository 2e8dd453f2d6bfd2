"""Near-duplicate detection with b-bit MinHash signatures and a multi-index Hamming join.

A signature holds the low 16 bits of each of k minimum hashes (Li and König, 2010), and two sets of
Jaccard similarity J differ in about k(1 - J) of these symbols. The join follows Norouzi, Punjani and Fleet
(2012): when split into m chunks, two signatures that differ in fewer than m(e + 1) symbols have a chunk with at
most e errors. Each chunk is indexed once for every choice of e symbols to ignore, so all such pairs share a key.

Signatures within the Hamming radius form candidate clusters. Matches are then verified on the full shingle sets,
between all members of a cluster that are not connected yet. No bucket or cluster is ever capped; see ``linking``.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tallylake.llm.batches import (
    Columns,
    sizes_to_offsets,
    to_binary_array,
    split_ranges_by_size,
    get_bytes_and_offsets,
    map_batches,
    mix64,
)
from tallylake.llm.corpus import select_document_texts
from tallylake.llm.linking import connect_within_groups
from tallylake.llm.words import LOWERCASE_BYTE_MAP, hash_words, split_words
from tallylake.operators.skew import (
    HotKeys,
    skew_aware_lookup_join,
    find_hot_keys,
    with_group_aggregates,
)
from tallylake.workspace import write_temp_table, write_temp_table_with_count

SYMBOL_DTYPE = np.dtype("<u2")
SHINGLES_IN_CACHE = 2**15
TEXTS_PER_BLOCK = 128
LARGE_BUCKET_THRESHOLD = 64
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Similarity:
    """Two texts match if their sets of ``words``-word shingles have a Jaccard similarity of at least ``percent``%.

    Words are split on ASCII whitespace, and A-Z are lowercased. A text with fewer words is a single shingle,
    and one without words has none. Shingles are stored as 64-bit hashes.
    """

    words: int = 5
    percent: int = 80

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the sorted, distinct shingles of each full text."""
        words, offsets = split_words(*get_bytes_and_offsets(texts), LOWERCASE_BYTE_MAP)
        words = words.dictionary_encode()
        hashes = hash_words(words.dictionary)[words.indices.to_numpy()]
        words_remaining = (
            np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(hashes)) - 1
        )
        shingles = hashes
        for step in range(1, self.words):
            shingles = np.where(
                words_remaining >= step,
                mix64(shingles) + np.roll(hashes, -step),
                shingles,
            )
        shingles = mix64(shingles)
        windows = (
            shingles[start:end][: max(1, end - start - self.words + 1)]
            for start, end in pairwise(offsets)
        )
        return [_distinct(np.sort(window)) for window in windows]

    def compare(self, texts: pa.Array) -> PairPredicate:
        """Build an exact Jaccard predicate for pairs of these texts, intersecting only those that could match.

        A shingle unique to one text cannot be in an intersection. This upper bound prunes most pairs that
        only share a passage, and all pairs whose sizes differ too much.
        """
        texts = texts.dictionary_encode()
        sets = self.shingle_sets(texts.dictionary)
        set_indices = texts.indices.to_numpy()
        sizes = np.fromiter(map(len, sets), np.int64, len(sets))
        shingle_ids = (
            pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
        )
        num_shared = np.diff(
            sizes_to_offsets(np.bincount(shingle_ids)[shingle_ids] > 1)[
                sizes_to_offsets(sizes)
            ]
        )

        def union_size(left_id: int, right_id: int) -> int:
            return len(
                _distinct(
                    np.sort(
                        np.concatenate([sets[left_id], sets[right_id]]), kind="stable"
                    )
                )
            )

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            left_ids = set_indices[left]
            right_ids = set_indices[right]
            total_sizes = sizes[left_ids] + sizes[right_ids]
            max_overlap = np.where(
                left_ids == right_ids,
                sizes[left_ids],
                np.minimum(num_shared[left_ids], num_shared[right_ids]),
            )
            matches = 100 * max_overlap >= self.percent * (total_sizes - max_overlap)
            union_sizes = np.fromiter(
                map(
                    union_size, left_ids[matches].tolist(), right_ids[matches].tolist()
                ),
                np.int64,
            )
            matches[np.flatnonzero(matches)] = (
                100 * (total_sizes[matches] - union_sizes) >= self.percent * union_sizes
            )
            return matches

        return is_match


def _distinct(sorted_values: np.ndarray) -> np.ndarray:
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]


@dataclass(frozen=True)
class HammingIndex:
    """An index over signatures of ``chunks`` times ``chunk_symbols`` symbols, allowing ``errors`` mismatches per chunk."""

    chunks: int = 20
    chunk_symbols: int = 5
    errors: int = 1

    @property
    def symbols(self) -> int:
        return self.chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The Hamming distance up to which all pairs are guaranteed to be found."""
        return self.chunks * (self.errors + 1) - 1

    def miss_chance(self, jaccard: float) -> float:
        """Return the probability that the signatures of two sets with this similarity fall outside the radius."""
        missed_distances = range(self.radius + 1, self.symbols + 1)
        return sum(
            comb(self.symbols, n) * (1 - jaccard) ** n * jaccard ** (self.symbols - n)
            for n in missed_distances
        )

    def sign(self, shingle_sets: list[np.ndarray]) -> pa.Array:
        """Compute the MinHash signature of each shingle set; the signature of an empty set is meaningless."""
        padded_sets = [
            shingles if len(shingles) else np.zeros(1, np.uint64)
            for shingles in shingle_sets
        ]
        values = np.concatenate(padded_sets).astype(np.uint32)
        offsets = sizes_to_offsets(list(map(len, padded_sets)))
        multipliers = mix64(np.arange(1, self.symbols + 1, dtype=np.uint64)).astype(
            np.uint32
        ) | np.uint32(1)
        min_hashes = np.empty((self.symbols, len(shingle_sets)), np.uint32)
        for start, end in split_ranges_by_size(offsets, SHINGLES_IN_CACHE):
            batch = values[offsets[start] : offsets[end]]
            starts = offsets[start:end] - offsets[start]
            for symbol, multiplier in enumerate(multipliers):
                np.minimum.reduceat(
                    batch * multiplier, starts, out=min_hashes[symbol, start:end]
                )
        return to_binary_array(
            min_hashes.T.astype(SYMBOL_DTYPE, order="C").ravel(),
            np.arange(len(shingle_sets) + 1) * self.symbols,
        )

    def keys(self, signatures: pa.Array) -> np.ndarray:
        """Return the bucket keys of each signature, one per chunk and choice of ignored symbols."""
        exact_positions = np.array(
            list(
                combinations(
                    range(self.chunk_symbols), self.chunk_symbols - self.errors
                )
            )
        )
        positions = np.concatenate(
            [
                chunk * self.chunk_symbols + exact_positions
                for chunk in range(self.chunks)
            ]
        )
        symbols = self._matrix(signatures)
        keys = np.arange(1, len(positions) + 1, dtype=np.uint64)
        for position in positions.T:
            keys = mix64(keys) + symbols[:, position]
        return keys.astype(np.int64)

    def compare(self, signatures: pa.Array) -> PairPredicate:
        symbols = self._matrix(signatures)
        return (
            lambda left, right: np.count_nonzero(
                symbols[left] != symbols[right], axis=1
            )
            <= self.radius
        )

    def _matrix(self, signatures: pa.Array) -> np.ndarray:
        return (
            get_bytes_and_offsets(signatures)[0]
            .view(SYMBOL_DTYPE)
            .reshape(-1, self.symbols)
        )


def find_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    index: HammingIndex = HammingIndex(),
    block_rows: int = 512,
    block_shingles: int = 2**19,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Each connected component is identified by its smallest ``doc_id``, and that document is kept. A null text
    or one without words matches nothing. Duplicate input rows each produce an output row with the same result.

    With the defaults, a pair exactly at the threshold falls outside the radius with a probability of four in
    a million; an index with a miss rate above one in a thousand is rejected. ``block_rows`` and ``block_shingles``
    limit how much of one bucket or cluster a task holds at a time, and do not change the result.
    """
    if index.miss_chance(similarity.percent / 100) > 1e-3:
        raise ValueError(
            "the radius is too small for this similarity; use shorter chunks or allow more errors"
        )

    def compute_signatures(batch: pa.RecordBatch) -> Columns:
        shingle_sets = similarity.shingle_sets(batch["text"])
        return (
            batch["doc_id"],
            list(map(len, shingle_sets)),
            list(map(xxh3_128_digest, shingle_sets)),
            index.sign(shingle_sets),
        )

    texts = select_document_texts(documents)
    signatures = map_batches(
        texts,
        compute_signatures,
        "doc_id bigint, n_shingles bigint, digest binary, signature binary",
    )
    signatures, row_count = write_temp_table_with_count(signatures, "signatures")
    # Deduplicate identical shingle sets, using the smallest doc_id as the representative.
    distinct_sets = signatures.filter(F.col("n_shingles") > 0).groupBy("digest")
    distinct_sets = write_temp_table(
        distinct_sets.agg(
            *(F.min(name).alias(name) for name in ("doc_id", "n_shingles", "signature"))
        ),
        "sets",
    )

    clusters = cluster_signatures(
        distinct_sets.select("doc_id", "signature"), index, block_rows, row_count
    )
    members = (
        clusters.select(
            F.col("root").alias("group"),
            F.explode(F.array("node", "root")).alias("doc_id"),
        )
        .distinct()
        .join(distinct_sets, "doc_id")
        .select(
            "group",
            "doc_id",
            F.greatest("n_shingles", F.lit(block_shingles // TEXTS_PER_BLOCK)).alias(
                "weight"
            ),
        )
    )
    hot_keys = find_hot_keys(clusters, ["root"], row_count=row_count).on("group")
    roots = connect_within_groups(
        members,
        hot_keys,
        texts.toDF("doc_id", "payload"),
        similarity.compare,
        block_shingles,
    )

    set_roots = distinct_sets.join(roots.toDF("doc_id", "root"), "doc_id", "left")
    set_roots = set_roots.select("digest", F.coalesce("root", "doc_id").alias("root"))
    component_id = F.coalesce("root", "doc_id")
    return skew_aware_lookup_join(
        signatures.drop("signature"), set_roots, ["digest"], "left", row_count
    ).select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        (component_id == F.col("doc_id")).alias("kept"),
    )


def cluster_signatures(
    signatures: DataFrame,
    index: HammingIndex,
    block_rows: int,
    row_count: int | None = None,
) -> DataFrame:
    """Cluster a materialized table of ``doc_id`` and ``signature`` by connecting rows within the index's radius.

    Returns each ``node`` connected to a smaller one, with the smallest node of its component as ``root``.
    """

    def enumerate_keys(batch: pa.RecordBatch) -> Columns:
        keys = index.keys(batch["signature"])
        return keys.ravel(), np.repeat(batch["doc_id"].to_numpy(), keys.shape[1])

    def explode_bucket_keys(df: DataFrame) -> DataFrame:
        return map_batches(
            df,
            enumerate_keys,
            "group bigint not null, doc_id bigint not null",
            sized_by="signature",
        )

    hot_keys = find_hot_keys(
        signatures, ["group"], derive=explode_bucket_keys, row_count=row_count
    )
    members = write_temp_table(
        deduplicate_buckets(explode_bucket_keys(signatures), hot_keys), "buckets"
    ).withColumn("weight", F.lit(1))
    hot_groups = find_hot_keys(members, ["group"], row_count=row_count)
    return connect_within_groups(
        members,
        hot_groups,
        signatures.toDF("doc_id", "payload"),
        index.compare,
        block_rows,
    )


def deduplicate_buckets(keys: DataFrame, hot: HotKeys) -> DataFrame:
    """Return ``group`` and ``doc_id`` for buckets with multiple documents, deduplicated by member set.

    Most buckets are singletons, and near-duplicates share dozens of identical buckets. Buckets are re-keyed by a
    hash of their members; buckets with the same key merge, which loses no candidate pair.

    A large group of near-duplicates produces a large bucket for every key, each missing a few different members.
    These are keyed by their minimum id hash alone, so two of them merge with a probability equal to their Jaccard
    similarity: the group is processed a few times instead of once per key, and unrelated groups stay separate.
    """
    member_hash = F.xxhash64("doc_id")
    keys_with_stats = with_group_aggregates(
        keys,
        hot,
        size=F.count("*"),
        members=F.bit_xor(member_hash),
        least=F.min(member_hash),
    )
    bucket_key = F.when(
        F.col("size") >= LARGE_BUCKET_THRESHOLD, F.col("least")
    ).otherwise(F.col("members"))
    return (
        keys_with_stats.filter(F.col("size") > 1)
        .select(bucket_key.alias("group"), "doc_id")
        .distinct()
    )
