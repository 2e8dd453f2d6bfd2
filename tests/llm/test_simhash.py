"""Tests for SimHash fingerprints against a bit-by-bit reference, and for block tables against brute-force search."""

import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallylake.llm import simhash
from tallylake.llm.simhash import (
    group_by_fingerprint,
    fingerprint_documents,
    fingerprint_similarity,
    find_near_pairs,
    with_neighbours,
)
from tallylake.workspace import write_temp_table
from tests.compare import assert_rows_equal
from tests.llm.samples import (
    documents,
    apply_random_edits,
    build_edge_case_corpus,
    generate_prose,
)
from tests.tables import create_df

# The seed used by Spark's xxhash64.
SEED = 42


def compute_reference_simhash(text: str | None) -> str:
    term_counts = Counter(
        re.findall(
            f"[^{re.escape(string.whitespace + string.punctuation)}]+",
            (text or "").lower(),
        )
    )
    bit_weights = [0] * 128
    for term, count in term_counts.items():
        length = min(len(term), 15)
        term_seed = xxh64_intdigest(
            ((xxh64_intdigest(term, SEED) & ~15) + length).to_bytes(8, "little"), SEED
        )
        high, low = (
            xxh64_intdigest(half.to_bytes(4, "little"), term_seed) for half in (0, 1)
        )
        for bit in range(128):
            bit_weights[bit] += (
                length * min(count, 2) * (1 if (high << 64 | low) >> bit & 1 else -1)
            )
    return f"{sum(1 << bit for bit in range(128) if bit_weights[bit] > 0):032x}"


@pytest.fixture(scope="module")
def values() -> dict[int, int]:
    """Return clustered fingerprints, including duplicates, at Hamming distances above and below the tested radii."""
    rng = random.Random(2)
    centres = [0, 2**128 - 1, rng.getrandbits(128)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(128), rng.randrange(8)))
        for _ in range(150)
    )
    return dict(
        enumerate(
            [*(rng.choice(centres) ^ mask for mask in flip_masks), rng.getrandbits(128)]
        )
    )


def create_fingerprint_df(spark, fingerprints: dict[int, int]):
    return create_df(
        spark,
        [(n, f"{value:032x}") for n, value in fingerprints.items()],
        "doc_id bigint, fingerprint string",
    )


def test_edge_case_fingerprints_match_reference_simhash(spark):
    texts = build_edge_case_corpus() | {5: "a repeated row"}
    result_df = fingerprint_documents(documents(spark, [*texts.items(), (5, texts[5])]))
    assert_rows_equal(
        result_df,
        [(doc_id, compute_reference_simhash(text)) for doc_id, text in texts.items()],
    )


def test_similarity_decreases_as_more_words_change(spark):
    rng = random.Random(1)
    text = generate_prose(rng, 400)
    texts = dict(
        enumerate(
            [
                text,
                apply_random_edits(rng, text, 4),
                apply_random_edits(rng, text, 40),
                generate_prose(rng, 400),
            ]
        )
    )
    similarity_df = fingerprint_documents(documents(spark, texts)).select(
        "doc_id",
        fingerprint_similarity("fingerprint", F.lit(compute_reference_simhash(text))),
    )
    identical, lightly_edited, heavily_edited, unrelated = (
        value for _, value in sorted(similarity_df.collect())
    )
    assert (
        1 == identical > lightly_edited > 0.9 > heavily_edited > 0.62 > unrelated > 0.38
    )


@pytest.mark.parametrize(("radius", "blocks"), [(6, 8), (3, 4), (4, 7)])
def test_finds_each_pair_within_the_radius_exactly_once(
    spark, values, monkeypatch, radius, blocks
):
    monkeypatch.setattr(simhash, "TILE_ROWS", 8)
    min_doc_ids = {value: doc_id for doc_id, value in reversed(values.items())}
    pairs = (
        (min_doc_ids[a], min_doc_ids[b], (a ^ b).bit_count())
        for a in min_doc_ids
        for b in min_doc_ids
        if min_doc_ids[a] < min_doc_ids[b]
    )
    result_df = find_near_pairs(
        group_by_fingerprint(create_fingerprint_df(spark, values)), radius, blocks
    )
    assert_rows_equal(result_df, [pair for pair in pairs if pair[2] <= radius])


def test_neighbour_counts_include_duplicates_and_use_no_python_udfs(
    spark, values, written_plans
):
    min_doc_ids = {value: doc_id for doc_id, value in reversed(values.items())}
    expected = []
    for doc_id, value in values.items():
        neighbours = sorted(
            (distance, min_doc_ids[other])
            for other in values.values()
            if (distance := (value ^ other).bit_count()) <= 6
        )
        nearest = next((other for distance, other in neighbours if distance), None)
        expected.append(
            (doc_id, f"{value:032x}", min_doc_ids[value], len(neighbours) - 1, nearest)
        )
    assert_rows_equal(with_neighbours(create_fingerprint_df(spark, values)), expected)
    assert written_plans and not any(
        "Python" in plan or "InArrow" in plan for plan in written_plans
    )


def test_tables_that_scale_with_the_corpus_are_not_broadcast_even_when_small(
    spark, values, written_plans
):
    fingerprints_df = write_temp_table(
        create_fingerprint_df(spark, values), "fingerprints"
    )
    write_temp_table(with_neighbours(fingerprints_df), "neighbours")
    write_temp_table(find_near_pairs(group_by_fingerprint(fingerprints_df)), "pairs")
    assert any("Join" in plan for plan in written_plans)
    assert not any("Broadcast" in plan for plan in written_plans)


def test_joins_on_hot_buckets_and_fingerprints_broadcast_only_the_right_side(
    spark, hot_keys, written_plans
):
    values = dict(enumerate([0] * 40 + [1 << bit for bit in range(40)]))
    result_df = with_neighbours(
        write_temp_table(create_fingerprint_df(spark, values), "fingerprints"),
        radius=1,
        blocks=2,
    )
    assert_rows_equal(
        write_temp_table(result_df, "neighbours").select("doc_id", "n_near"),
        [(n, 40 if values[n] else 79) for n in values],
    )
    assert re.findall(r"BroadcastHashJoin .*(Build\w+)", "".join(written_plans)) == [
        "BuildRight",
        "BuildRight",
    ]


def test_handles_empty_input_and_rejects_too_few_blocks(spark):
    empty_df = fingerprint_documents(documents(spark, {}))
    assert_rows_equal(with_neighbours(empty_df), [])
    with pytest.raises(ValueError, match="blocks"):
        find_near_pairs(group_by_fingerprint(empty_df), radius=4, blocks=4)
