"""Shared code for the byte-level tokenizers, which encode each distinct chunk of a corpus once per worker.

A chunk ends before whitespace, or between a letter and a period or comma. Pre-tokens never cross these
boundaries, so a text's token ids are exactly the concatenated ids of its chunks.

Token ids are serialized as one binary value per row: unsigned 32-bit little-endian integers.
"""

import json
import os
import re
from abc import ABC, abstractmethod
from codecs import charmap_decode
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tallylake.llm.batches import (
    sizes_to_offsets,
    to_binary_array,
    get_bytes_and_offsets,
)

TOKEN_ID_DTYPE = np.dtype("<u4")

# A worker clears its chunk cache once it uses roughly this much memory.
CACHE_BYTES = 80 * 2**20
BYTES_PER_CACHE_ENTRY = 120

# The last two UTF-8 bytes of every non-ASCII whitespace character.
UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(code).encode()[-2:])
    for code in range(0x80, 0x3001)
    if chr(code).isspace()
]

# UTF-8 encoded Latin-1 letters, with an optional leading space.
PLAIN_WORD_PATTERN = re.compile(
    rb" ?(?:[A-Za-z]++|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])++"
)

# Byte-level vocabularies map visible bytes to their Latin-1 characters, and the rest to code points from U+0100.
INVISIBLE_BYTES = [
    value for value in range(256) if value == ord(" ") or not chr(value).isprintable()
]
BYTE_TO_UNICODE = "".join(map(chr, range(256))).translate(
    {value: 256 + n for n, value in enumerate(INVISIBLE_BYTES)}
)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


class ChunkEncoder(ABC):
    """Base class for tokenizers that are broadcast to workers, so their chunk cache persists across tasks."""

    def __init__(self) -> None:
        self._cache: dict[bytes, bytes] = {}
        self._cache_bytes = 0

    @abstractmethod
    def encode_chunks(self, chunks: list[bytes]) -> pa.Array:
        """Return the packed token ids of each chunk."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of the token ids of all texts, and each text's offsets into it."""
        content, offsets = get_bytes_and_offsets(texts)
        chunk_offsets = _chunk_bounds(content, offsets)
        chunks = to_binary_array(content, chunk_offsets).dictionary_encode()
        distinct_encodings = self._recall(
            chunks.dictionary.to_numpy(zero_copy_only=False)
        )
        packed, packed_offsets = get_bytes_and_offsets(
            distinct_encodings.take(chunks.indices)
        )
        return (
            packed.view(TOKEN_ID_DTYPE),
            packed_offsets[np.searchsorted(chunk_offsets, offsets)]
            // TOKEN_ID_DTYPE.itemsize,
        )

    def _recall(self, chunks: np.ndarray) -> pa.Array:
        if self._cache_bytes > CACHE_BYTES:
            self._cache, self._cache_bytes = {}, 0
        packed = np.fromiter(map(self._cache.get, chunks), object, len(chunks))
        misses = np.flatnonzero(~packed.astype(bool))
        if len(misses):
            encoded = self.encode_chunks(chunks[misses].tolist())
            packed[misses] = encoded.to_numpy(zero_copy_only=False)
            self._cache.update(zip(chunks[misses], packed[misses]))
            self._cache_bytes += (
                sum(map(len, chunks[misses]))
                + encoded.nbytes
                + BYTES_PER_CACHE_ENTRY * len(misses)
            )
        return pa.array(packed, pa.large_binary())


def _chunk_bounds(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets of the chunk boundaries.

    Splits between texts, before a space or newline known not to follow whitespace, and before a period or
    comma that follows a lowercase ASCII letter.
    """
    previous, current = content[1:-1], content[2:]
    is_boundary = np.zeros(len(content) + 1, bool)
    is_boundary[2:-1] = ((current == ord(" ")) | (current == ord("\n"))) & (
        previous > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[2:-1] & (previous >= 0x80)) + 2
    suffixes = (
        content[after_multibyte - 2].astype(np.uint16) << 8
        | content[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[2:-1] |= (
        ((current == ord(".")) | (current == ord(",")))
        & (previous >= ord("a"))
        & (previous <= ord("z"))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def pack_ids(id_lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Flatten lists of token ids into one array, and return it with the offsets of each list."""
    return np.fromiter(chain.from_iterable(id_lists), TOKEN_ID_DTYPE), sizes_to_offsets(
        list(map(len, id_lists))
    )


class TokenizerFile(ChunkEncoder):
    """A byte-level BPE tokenizer backed by the ``tokenizers`` library and loaded from its JSON format.

    Special token strings are encoded as ordinary text.
    """

    def __init__(self, path: str | Path):
        super().__init__()
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = config.get("pre_tokenizer") or {}
        if (
            (pre_tokenizer.get("type"), pre_tokenizer.get("add_prefix_space"))
            != ("ByteLevel", False)
            or not pre_tokenizer.get("use_regex", True)
            or config.get("normalizer")
            or not all(token["special"] for token in config["added_tokens"])
        ):
            raise ValueError(f"{path} is not a plain byte-level tokenizer")
        overrides = {
            "added_tokens": [],
            "post_processor": None,
            "truncation": None,
            "padding": None,
        }
        self._tokenizer = Tokenizer.from_str(json.dumps(config | overrides))
        vocabulary = config["model"]["vocab"]
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
        self.token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_chunks(self, chunks: list[bytes]) -> pa.Array:
        tokenize, ids = self._tokenizer.model.tokenize, []
        for chunk in chunks:
            # Fast path: a plain word is a single pre-token, and skipping the pre-tokenizer halves the encoding time.
            if PLAIN_WORD_PATTERN.fullmatch(chunk):
                ids.append(
                    [
                        token.id
                        for token in tokenize(
                            charmap_decode(chunk, "strict", BYTE_TO_UNICODE)[0]
                        )
                    ]
                )
            else:
                ids.append(
                    self._tokenizer.encode(
                        chunk.decode(errors="replace"), add_special_tokens=False
                    ).ids
                )
        return to_binary_array(*pack_ids(ids))
