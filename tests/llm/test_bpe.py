"""Test byte-level BPE for parity with tiktoken and for lossless round trips."""

import base64
import sys
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm import tokenizing
from tallylake.llm.bpe import SPLIT_PATTERN, ByteBpe, decode_documents, encode_documents
from tallylake.llm.perfect_hash import PerfectHash
from tallylake.llm.tokenizing import TOKEN_ID_DTYPE, tokenizer_path
from tests.compare import assert_rows_equal
from tests.llm.samples import documents, build_edge_case_corpus

EDGE_CASE_CHARACTERS = " \n\t\r\x1c\x85\xa0 　'stlreaéß日🛒1٢.!"


def load_tokenizers(name: str) -> tuple[ByteBpe, tiktoken.Encoding]:
    lines = map(bytes.split, tokenizer_path(name).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN.pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return ByteBpe(tokenizer_path(name)), reference


@pytest.fixture(scope="module")
def english() -> tuple[ByteBpe, tiktoken.Encoding]:
    return load_tokenizers("byte_bpe_50k.tiktoken")


def assert_same_token_ids(
    bpe: ByteBpe, reference: tiktoken.Encoding, texts: list[str]
) -> None:
    ids, offsets = bpe.encode(pa.array(texts, pa.string()))
    ids_per_text = np.split(ids, offsets[1:-1])
    assert [
        text
        for text, token_ids in zip(texts, ids_per_text)
        if token_ids.tolist() != reference.encode_ordinary(text)
    ] == []
    assert bpe.decode(ids, offsets).to_pylist() == [text.encode() for text in texts]


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text(EDGE_CASE_CHARACTERS, max_size=20) | st.text(max_size=8),
        min_size=1,
        max_size=8,
    )
)
def test_token_ids_match_tiktoken_for_arbitrary_text(english, texts):
    assert_same_token_ids(*english, texts)


def test_splitting_matches_tiktoken_for_whitespace_and_control_characters(english):
    chars = [
        chr(code_point)
        for code_point in range(sys.maxunicode)
        if unicodedata.category(chr(code_point)) in "Zs Zl Zp Cc Cf"
    ]
    assert_same_token_ids(
        *english, [f"a{char} b {char}{char}\n\n{char}'s." for char in chars]
    )


def test_splitting_matches_tiktoken_across_unicode_versions(english):
    """How each contraction splits reveals whether the preceding character was classified as a symbol."""
    code_points = [0x088F, 0xA7CE, *range(0, 0xD800, 11), *range(0xE000, 0x40000, 11)]
    assert_same_token_ids(
        *english,
        [f"a{chr(code_point)}'s 1{chr(code_point)}'ll" for code_point in code_points],
    )


def test_invalid_utf8_round_trips(english):
    # Synthetic input: a truncated multi-byte character and bytes that are never valid in UTF-8.
    invalid_utf8 = [b"caf\xc3 au lait", b"\xff\xfe's \xe6\x97"]
    assert (
        english[0].decode(*english[0].encode(pa.array(invalid_utf8))).to_pylist()
        == invalid_utf8
    )


def test_alternate_vocabulary_matches_tiktoken_with_cache_overflow(monkeypatch):
    monkeypatch.setattr(tokenizing, "CACHE_BYTES", 500)
    bpe, reference = load_tokenizers("byte_bpe_multi_50k.tiktoken")
    for text in build_edge_case_corpus().values():
        assert_same_token_ids(bpe, reference, [text or ""])


def test_in_vocabulary_pieces_skip_merging(english, monkeypatch):
    merged_pieces = []
    monkeypatch.setattr(
        ByteBpe, "_merge", lambda self, piece: merged_pieces.append(piece) or [0]
    )
    english[0].encode_chunks([b"The", b" house,", b" zzqqzz"])
    assert merged_pieces == [b" zzqqzz"]


@pytest.mark.parametrize("size", [1, 2, 7, 5000])
def test_hash_is_minimal_and_perfect(size):
    keys = [b"key %d" % index for index in range(size)]
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(range(size))
    assert set(table.slots([b"", b"stranger"])) <= set(range(size))


def test_edge_case_documents_match_tiktoken_and_round_trip(spark, english):
    bpe, reference = english
    rows = [*build_edge_case_corpus().items(), (5, "repeated row"), (5, "repeated row")]
    encoded_df = encode_documents(documents(spark, rows), bpe).checkpoint()
    expected = [
        (doc_id, np.array(reference.encode_ordinary(text or ""), TOKEN_ID_DTYPE))
        for doc_id, text in rows
    ]
    assert_rows_equal(
        encoded_df, [(doc_id, len(ids), ids.tobytes()) for doc_id, ids in expected]
    )
    assert_rows_equal(
        decode_documents(encoded_df, bpe),
        [(doc_id, (text or "").encode()) for doc_id, text in rows],
    )


def test_handles_empty_input_and_null_token_ids(spark, english):
    assert_rows_equal(
        encode_documents(documents(spark, {}), english[0], with_decoded=True), []
    )
    assert_rows_equal(
        decode_documents(
            spark.sql("SELECT 1 AS doc_id, binary(NULL) AS ids"), english[0]
        ),
        [(1, b"")],
    )


def test_decode_rejects_out_of_vocabulary_id(english):
    with pytest.raises(ValueError, match="vocabulary"):
        english[0].decode(np.array([1, 50256], TOKEN_ID_DTYPE), np.array([0, 2]))
