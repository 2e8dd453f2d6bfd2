"""Tests for near-duplicate detection, the Hamming join and connected components against brute-force references."""

import random
from collections.abc import Callable, Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tallylake.llm import linking, minhash
from tallylake.llm.components import find_component_roots
from tallylake.llm.minhash import (
    SYMBOL_DTYPE,
    HammingIndex,
    Similarity,
    find_near_duplicates,
    cluster_signatures,
)
from tallylake.operators.joins import BROADCAST_BYTES_SETTING
from tallylake.operators.skew import HOT_ROWS_SETTING, find_hot_keys
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    build_edge_case_corpus,
    generate_prose,
)
from tests.tables import create_df, settings


def get_shingles(text: str | None, size: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(1, len(words) - size + 1))
        }
        if words
        else set()
    )


def find_connected_components(
    nodes: Iterable[int], is_linked: Callable[[int, int], bool]
) -> dict[int, int]:
    roots = {node: node for node in nodes}
    for left, right in combinations(list(roots), 2):
        if roots[left] != roots[right] and is_linked(left, right):
            low, high = sorted([roots[left], roots[right]])
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def cluster_by_brute_force(
    texts: dict[int, str | None], shingle_size: int
) -> list[tuple]:
    shingles = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }

    def is_linked(left: int, right: int) -> bool:
        overlap = len(shingles[left] & shingles[right])
        return overlap > 0 and 100 * overlap >= 80 * (
            len(shingles[left]) + len(shingles[right]) - overlap
        )

    return [
        (doc_id, len(shingles[doc_id]), root, root == doc_id)
        for doc_id, root in find_connected_components(shingles, is_linked).items()
    ]


def to_signature_array(symbols: np.ndarray) -> pa.Array:
    return pa.array([row.astype(SYMBOL_DTYPE).tobytes() for row in symbols])


@pytest.mark.parametrize("size", [1, 2, 5])
def test_hashed_shingles_preserve_set_sizes_and_overlaps(size):
    texts = [text or "" for text in EDGE_CASE_TEXTS] + [
        "a b a b a",
        "b a",
        "A",
        "a b c d e f",
        "É é",
    ]
    hashed = Similarity(size).shingle_sets(pa.array(texts))
    shingles = [get_shingles(text, size) for text in texts]
    assert [[len(np.intersect1d(a, b)) for a in hashed] for b in hashed] == [
        [len(a & b) for a in shingles] for b in shingles
    ]


@pytest.mark.parametrize("size", [1, 2, 5])
def test_links_match_exact_jaccard_regardless_of_batch_contents(size):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(99 + size)]
    base = generate_prose(rng, 120)
    texts = [
        base,
        base,
        "alone",
        "alone",
        *(apply_random_edits(rng, base, rng.randint(1, 20)) for _ in range(30)),
    ]
    texts += [" ".join(words), " ".join(words[:-20]), " ".join(words[21:])]
    shingles = [get_shingles(text, size) for text in texts]
    pairs = list(combinations(range(len(texts)), 2))
    expected = [
        100 * len(shingles[left] & shingles[right])
        >= 80 * len(shingles[left] | shingles[right])
        for left, right in pairs
    ]
    compare = Similarity(size).compare
    pair_indices = np.array([[0], [1]])
    assert compare(pa.array(texts))(*np.array(pairs).T).tolist() == expected
    assert [
        compare(pa.array([texts[left], texts[right]]))(*pair_indices)[0]
        for left, right in pairs
    ] == expected


def test_skips_set_intersection_for_texts_that_only_share_a_passage(monkeypatch):
    passage = " ".join(f"p{i}" for i in range(100))
    texts = [
        passage + "".join(f" d{doc_id}w{i}" for i in range(15)) for doc_id in range(50)
    ]
    are_linked = Similarity(words=2).compare(pa.array(texts * 2))
    monkeypatch.setattr(
        minhash, "_distinct", lambda _: pytest.fail("two sets were intersected")
    )
    assert not are_linked(*np.triu_indices(50, 1)).any()


@pytest.mark.parametrize(
    "index", [HammingIndex(), HammingIndex(6, 7, 2), HammingIndex(9, 3, 0)]
)
def test_all_signatures_within_the_radius_share_a_key(index):
    """Spread mismatches as evenly as possible, so that only one chunk stays within its error limit."""
    rng = np.random.default_rng(3)
    for matching_chunk in range(index.chunks):
        errors = np.full(index.chunks, index.errors + 1) - (
            np.arange(index.chunks) == matching_chunk
        )
        is_error = rng.permuted(
            np.arange(index.chunk_symbols) < errors[:, None], axis=1
        ).ravel()
        signature = rng.integers(2**15, size=index.symbols)
        keys = index.keys(
            to_signature_array(np.array([signature, signature + is_error]))
        )
        assert is_error.sum() == index.radius and len(np.intersect1d(*keys)) == 1


def test_signature_distance_distribution_matches_independent_minhashes():
    index = HammingIndex()
    hashes = np.random.default_rng(4).integers(2**63, size=(2000, 100), dtype=np.uint64)
    left, right = (
        b"".join(index.sign(list(subset)).to_pylist())
        for subset in (hashes[:, :90], hashes[:, 10:])
    )
    distances = (
        (np.frombuffer(left, SYMBOL_DTYPE) != np.frombuffer(right, SYMBOL_DTYPE))
        .reshape(2000, -1)
        .sum(axis=1)
    )
    assert (distances.mean(), distances.std()) == pytest.approx((20, 4), abs=0.3)
    assert distances.max() <= index.radius and index.miss_chance(0.8) < 4e-6


def test_large_buckets_preserve_all_pairs_within_the_radius(spark):
    index = HammingIndex(2, 4, 1)
    symbols = np.random.default_rng(5).integers(5, size=(150, 8))
    symbols[:40, :4] = 0
    symbols[:40, 4:] = np.random.default_rng(6).integers(150, size=(40, 4))
    signatures_df = spark.createDataFrame(
        pa.table({"doc_id": range(150), "signature": to_signature_array(symbols)})
    )
    expected = find_connected_components(
        range(150),
        lambda left, right: (symbols[left] != symbols[right]).sum() <= index.radius,
    )
    assert len(set(expected.values())) > 20
    result_df = cluster_signatures(signatures_df, index, block_rows=6)
    assert_rows_equal(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_deduplicates_identical_buckets_and_drops_singletons(spark, hot_keys):
    hot_bucket = list(range(10, 70))
    buckets = [
        [1, 2],
        [2, 1],
        [1, 2, 3],
        [3],
        [4],
        hot_bucket,
        hot_bucket,
        hot_bucket[1:],
    ]
    rows = [
        (group, doc_id) for group, bucket in enumerate(buckets) for doc_id in bucket
    ]
    keys_df = create_df(spark, rows, "group bigint, doc_id bigint")
    hot_groups = find_hot_keys(keys_df, ["group"])
    result_df = (
        minhash.deduplicate_buckets(keys_df, hot_groups)
        .groupBy("group")
        .agg(F.sort_array(F.collect_list("doc_id")))
    )
    assert hot_groups and sorted(members for _, members in result_df.collect()) == [
        [1, 2],
        [1, 2, 3],
        hot_bucket,
        hot_bucket[1:],
    ]


@pytest.mark.parametrize("hot_rows", ["4", "250000"])
def test_merges_large_overlapping_buckets_without_losing_pairs(spark, hot_rows):
    rng = random.Random(9)
    clusters = [range(400), range(400, 800)]
    buckets = [
        set(rng.sample(cluster, 360)) for cluster in clusters for _ in range(100)
    ]
    rows = [
        (group, doc_id) for group, bucket in enumerate(buckets) for doc_id in bucket
    ]
    keys_df = create_df(spark, rows, "group bigint, doc_id bigint")
    with settings(spark, {HOT_ROWS_SETTING: hot_rows}):
        hot_groups = find_hot_keys(keys_df.filter(F.col("group") % 50 == 0), ["group"])
    result_df = (
        minhash.deduplicate_buckets(keys_df, hot_groups)
        .groupBy("group")
        .agg(F.collect_list("doc_id"))
    )
    merged = [set(members) for _, members in result_df.collect()]
    assert bool(hot_groups) == (hot_rows == "4")
    assert all(any(bucket <= members for members in merged) for bucket in buckets)
    assert all(
        any(members <= set(cluster) for cluster in clusters) for members in merged
    )
    assert sum(map(len, merged)) < len(rows) / 10


def test_merged_buckets_connect_exactly_the_signatures_within_the_radius(spark):
    index = HammingIndex(4, 4, 1)
    rng = np.random.default_rng(10)
    symbols = np.where(
        rng.random((300, index.symbols)) < 0.3,
        rng.integers(1, 2**15, (300, index.symbols)),
        0,
    )
    signatures_df = spark.createDataFrame(
        pa.table({"doc_id": range(300), "signature": to_signature_array(symbols)})
    )
    expected = find_connected_components(
        range(300),
        lambda left, right: (symbols[left] != symbols[right]).sum() <= index.radius,
    )
    assert 5 < len(set(expected.values())) < 100
    result_df = cluster_signatures(signatures_df, index, block_rows=32)
    assert_rows_equal(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )


def test_clusters_edge_cases_chains_and_groups_near_the_threshold(spark):
    rng = random.Random(7)
    base = generate_prose(rng, 120)
    chain = [generate_prose(rng, 100)]
    words = [f"w{i}" for i in range(101)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 4))
    texts = [
        *chain,
        *[base] * 20,
        *(apply_random_edits(rng, base, rng.randint(1, 12)) for _ in range(80)),
    ]
    texts += [" ".join(words), " ".join(words[:81]), " ".join(words[21:])]
    rng.shuffle(texts)
    texts = build_edge_case_corpus() | dict(enumerate(texts, 2))
    expected = cluster_by_brute_force(texts, 2)
    docs_df = documents(spark, [*texts.items(), (2, texts[2])])
    with settings(spark, {BROADCAST_BYTES_SETTING: "0"}):
        result_df = find_near_duplicates(
            docs_df, Similarity(words=2), block_rows=16, block_shingles=1500
        )
    assert_rows_equal(result_df, expected + [row for row in expected if row[0] == 2])


def test_tile_of_near_duplicates_needs_one_comparison_per_member():
    comparison_counts = []

    def make_always_true_comparator(payloads: pa.Array):
        return lambda left, right: comparison_counts.append(len(left)) or np.ones(
            len(left), bool
        )

    constant_columns = dict.fromkeys(
        [*linking.TILE_KEYS, "block"], np.zeros(500, np.int64)
    )
    is_relabeled, roots = linking._connect_batch(
        pa.record_batch(
            {**constant_columns, "label": range(500), "payload": [b""] * 500}
        ),
        make_always_true_comparator,
    )
    assert (sum(comparison_counts), is_relabeled.sum(), set(roots)) == (499, 499, {0})


def test_finds_components_of_shuffled_chain_and_skewed_star_graphs(spark, hot_keys):
    chain = random.Random(8).sample(range(12), 12)
    edges = [
        *zip(chain, chain[1:]),
        *((100, n) for n in range(101, 150)),
        *((999, n) for n in range(200, 250)),
        (7, 7),
    ]
    expected = [(n, 0) for n in range(1, 12)] + [(n, 100) for n in range(101, 150)]
    expected += [(n, 200) for n in [*range(201, 250), 999]]
    assert_rows_equal(
        find_component_roots(create_df(spark, edges, "node bigint, neighbour bigint")),
        expected,
    )


def test_handles_empty_input_and_rejects_insufficient_index_radius(spark):
    assert_rows_equal(find_near_duplicates(documents(spark, {})), [])
    with pytest.raises(ValueError, match="radius"):
        find_near_duplicates(documents(spark, {}), Similarity(percent=60))
