"""Tests for sequence packing against a sequential best-two-fit reference and the tokenizer's own token IDs."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallylake.llm.packing import (
    assemble_sequences,
    tokenize_and_split_documents,
    pack_pieces,
    plan_sequences,
)
from tallylake.llm.tokenizing import TOKEN_ID_DTYPE, TokenizerFile, tokenizer_path
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.samples import documents, build_edge_case_corpus


def pack_sequentially(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining, sequences = sorted(lengths, reverse=True), []
    while remaining:
        sequence = []
        for length in remaining[:]:
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        swap_candidates = [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= capacity - sum(sequence[:-1])
        ]
        if len(sequence) > 1 and swap_candidates:
            pair = max(swap_candidates, key=lambda pair: (sum(pair), min(pair)))
            remaining = sorted(
                (Counter([*remaining, sequence.pop()]) - Counter(pair)).elements(),
                reverse=True,
            )
            sequence += pair
        sequences.append(sorted(sequence))
    return sequences


def pack_with_planner(lengths: list[int], capacity: int) -> list[list[int]]:
    plan = plan_sequences(Counter(lengths), capacity)
    return [
        sorted(layout.lengths.elements())
        for layout in plan
        for _ in range(layout.sequences)
    ]


def assert_no_gaps(pieces: list, capacity: int) -> None:
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert sorted(sequence_lengths) == list(
        range(len(pack_with_planner([piece.length for piece in pieces], capacity)))
    )
    assert max(sequence_lengths.values()) <= capacity


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 9), max_size=12))
def test_plan_matches_sequential_packing(counts):
    lengths = list(Counter(counts).elements())
    assert pack_with_planner(lengths, 30) == pack_sequentially(lengths, 30)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert pack_with_planner([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


def test_plan_size_does_not_grow_with_corpus_size():
    rng = random.Random(2)
    counts = {
        length: rng.randrange(10**9, 10**10) * (1500 - length)
        for length in range(1, 1025)
    }
    plan = plan_sequences(counts, 1024)
    assert len(plan) < 3 * 1024
    assert (
        sum(layout.sequences for layout in plan)
        < 1.002 * sum(n * length for length, n in counts.items()) / 1024
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(" \n.,'sta") | st.text(st.characters(max_codepoint=0x17F)) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_chunked_encoding_matches_whole_text_encoding(
    tokenizer, whole_text_encoding, texts
):
    token_ids, offsets = tokenizer.encode(pa.array(texts))
    assert [ids.tolist() for ids in np.split(token_ids, offsets[1:-1])] == [
        whole_text_encoding(text).ids for text in texts
    ]


def test_edge_case_documents_are_split_and_packed_losslessly(
    spark, tokenizer, whole_text_encoding
):
    texts = build_edge_case_corpus() | {
        num_words: " a" * num_words for num_words in (254, 255, 256, 511)
    }
    packed_df = pack_pieces(
        tokenize_and_split_documents(documents(spark, texts), tokenizer, 256, 2), 256
    ).checkpoint()
    pieces = packed_df.orderBy("piece").collect()
    sequences = {row[0]: row for row in assemble_sequences(packed_df).collect()}
    assert_no_gaps(pieces, 256)
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        assert piece.start == len(tokens_by_doc[piece.doc_id]) and (
            piece.piece == 0 or piece.length == 256
        )
        sequence = sequences[piece.sequence_id]
        assert (piece.doc_id, piece.length) in zip(sequence.doc_ids, sequence.lengths)
        tokens_by_doc[piece.doc_id] += np.frombuffer(sequence.ids, TOKEN_ID_DTYPE)[
            piece.offset :
        ][: piece.length].tolist()
    assert tokens_by_doc == {
        doc_id: [*whole_text_encoding(text).ids, 2] for doc_id, text in texts.items()
    }


def test_handles_skewed_lengths_duplicate_rows_and_conflicting_columns(spark):
    length = F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id") % 20 + 1)
    unique_df = spark.range(900).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("piece"), length.alias("length")
    )
    pieces_df = unique_df.union(unique_df.limit(5)).withColumns(
        dict.fromkeys(["offset", "_rank", "_row"], F.lit("clash"))
    )
    packed_df = pack_pieces(pieces_df, 20)
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "length",
        "_rank",
        "_row",
        "sequence_id",
        "offset",
    ]
    assert packed_df.count() == 905
    assert_no_gaps(packed_df.collect(), 20)
    assert_rows_equal(
        pack_pieces(pieces_df.repartition(7), 20), collect_rows(packed_df)
    )


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark, tokenizer):
    assert_rows_equal(
        pack_pieces(
            tokenize_and_split_documents(documents(spark, {}), tokenizer, 8, 2), 8
        ),
        [],
    )
    invalid_df = spark.sql(
        "SELECT 1 AS doc_id, 0 AS piece, explode(array(0, 3, 9, NULL)) AS length"
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(invalid_df, 8)


def test_rejects_tokenizer_incompatible_with_chunking():
    with pytest.raises(ValueError, match="byte-level"):
        TokenizerFile(tokenizer_path("word_bpe_49k.json"))
