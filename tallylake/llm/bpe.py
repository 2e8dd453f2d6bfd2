"""Byte-level BPE encoding and decoding from a merge-rank file, using a two-tier lookup.

A minimal perfect hash resolves pre-tokens that exactly match a vocabulary entry. Only the misses
are merged, lowest rank first, using a heap over a linked list of their bytes, so even a
multi-megabyte pre-token takes O(n log n) time. No shuffle is required.
"""

import base64
import sys
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import Replace

from tallylake.llm.batches import (
    Columns,
    sizes_to_offsets,
    to_binary_array,
    get_bytes_and_offsets,
    map_batches,
)
from tallylake.llm.corpus import select_document_texts
from tallylake.llm.perfect_hash import PerfectHash
from tallylake.llm.tokenizing import (
    PLAIN_WORD_PATTERN,
    TOKEN_ID_DTYPE,
    ChunkEncoder,
    pack_ids,
)

# Pre-tokenization pattern for the rank files: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
LETTERS_OR_NUMBERS = r"[\p{L}\p{N}]+"


class ByteBpe(ChunkEncoder):
    """BPE tokenizer loaded from a rank file. Each line holds a Base64 token and its rank, which is also its id."""

    def __init__(self, path: str | Path):
        super().__init__()
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([value]) not in self._ranks for value in range(256)):
            raise ValueError(f"{path} does not rank every single byte")
        id_to_token = {rank: token for token, rank in self._ranks.items()}
        self._tokens = [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)]
        self._token_array = pa.array(self._tokens, pa.large_binary())
        self._hash = PerfectHash(list(self._ranks))
        self._id_in_slot = np.empty(len(self._ranks), np.int64)
        self._id_in_slot[self._hash.slots(list(self._ranks))] = list(
            self._ranks.values()
        )
        self._newer_as_signs = dict.fromkeys(
            map(ord, _find_unsupported_characters()), "?"
        )

    def encode_chunks(self, chunks: list[bytes]) -> pa.Array:
        pieces_by_chunk = list(map(self._split, chunks))
        pieces = list(chain.from_iterable(pieces_by_chunk))
        candidate_ids = self._id_in_slot[self._hash.slots(pieces)].tolist()
        ids, offsets = pack_ids(
            [
                [id_] if self._tokens[id_] == piece else self._merge(piece)
                for piece, id_ in zip(pieces, candidate_ids)
            ]
        )
        return to_binary_array(
            ids, offsets[sizes_to_offsets(list(map(len, pieces_by_chunk)))]
        )

    def _split(self, chunk: bytes) -> list[bytes]:
        """Split a chunk into pre-tokens. Invalid UTF-8 bytes are preserved and treated as symbols."""
        if PLAIN_WORD_PATTERN.fullmatch(chunk):
            return [chunk]
        text = chunk.decode("utf-8", "surrogateescape")
        offsets = accumulate(
            map(len, SPLIT_PATTERN.findall(text.translate(self._newer_as_signs))),
            initial=0,
        )
        return [
            text[start:end].encode("utf-8", "surrogateescape")
            for start, end in pairwise(offsets)
        ]

    def _merge(self, piece: bytes) -> list[int]:
        """Repeatedly merge the lowest-ranked adjacent pair that forms a token, breaking ties left to right."""
        get_rank, size = self._ranks.get, len(piece)
        # Each part is indexed by its start offset. A part absorbed by a merge points to the end of the list.
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(piece[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_pos[start]
            if next_pos[middle] != end:
                continue
            next_pos[start], next_pos[middle], prev_pos[end] = end, size, start
            if start and (rank := get_rank(piece[prev_pos[start] : end])) is not None:
                heappush(heap, (rank, prev_pos[start], end))
            if (
                end < size
                and (rank := get_rank(piece[start : next_pos[end]])) is not None
            ):
                heappush(heap, (rank, start, next_pos[end]))
        ids, start = [], 0
        while start < size:
            ids.append(get_rank(piece[start : next_pos[start]]))
            start = next_pos[start]
        return ids

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode the id sequences delimited by ``offsets`` into bytes. Raise ``ValueError`` for an unknown id."""
        tokens = self._token_array.take(ids[ids < len(self._tokens)])
        if len(tokens) - tokens.null_count < len(ids):
            raise ValueError("an id is not in the vocabulary")
        data, token_offsets = get_bytes_and_offsets(tokens)
        return to_binary_array(data, token_offsets[offsets])


def _find_unsupported_characters() -> str:
    """Return the letters and numbers that ``regex`` recognizes but the tokenizer libraries treat as unassigned."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alphanumeric_chars = "".join(regex.findall(LETTERS_OR_NUMBERS, all_chars))
    return Replace(Regex(LETTERS_OR_NUMBERS), "").normalize_str(alphanumeric_chars)


def encode_documents(
    documents: DataFrame, tokenizer: ByteBpe, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each document's full text into one row with ``doc_id``, ``n_tokens`` and the packed ``ids``.

    No special tokens are added, so null or empty text produces no ids. Duplicate rows are encoded separately.
    ``with_decoded`` adds a ``decoded`` bytes column, computed from the ids in the same pass, to audit the round trip.
    """
    broadcast_tokenizer = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batch: pa.RecordBatch) -> Columns:
        ids, offsets = broadcast_tokenizer.value.encode(batch["text"])
        columns = [batch["doc_id"], np.diff(offsets), to_binary_array(ids, offsets)]
        return (
            [*columns, broadcast_tokenizer.value.decode(ids, offsets)]
            if with_decoded
            else columns
        )

    schema = "doc_id bigint, n_tokens bigint, ids binary" + (
        ", decoded binary" if with_decoded else ""
    )
    return map_batches(select_document_texts(documents), encode, schema)


def decode_documents(encoded_df: DataFrame, tokenizer: ByteBpe) -> DataFrame:
    """Return ``doc_id`` and the bytes ``decoded`` from each row's packed ``ids``; null ids decode to empty bytes."""
    broadcast_tokenizer = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batch: pa.RecordBatch) -> Columns:
        packed, offsets = get_bytes_and_offsets(batch["ids"])
        if np.any(offsets % TOKEN_ID_DTYPE.itemsize):
            raise ValueError("packed ids take four bytes each")
        return batch["doc_id"], broadcast_tokenizer.value.decode(
            packed.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize
        )

    ids_df = encoded_df.select(
        F.col("doc_id").cast("bigint"), F.coalesce("ids", F.lit(b"")).alias("ids")
    )
    return map_batches(ids_df, decode, "doc_id bigint, decoded binary", sized_by="ids")
