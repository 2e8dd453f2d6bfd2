"""Vectorized word splitting for batches of texts, without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tallylake.llm.batches import sizes_to_offsets, to_binary_array

# Byte maps for ``split_words``. Both lowercase A-Z; the first splits on ASCII whitespace, the second on all but a-z0-9.
LOWERCASE_BYTE_MAP = bytes(
    ord(" ") if bytes([value]).isspace() else value for value in range(256)
).lower()
ALPHANUMERIC_BYTE_MAP = bytes(
    value if bytes([value]).isalnum() else ord(" ") for value in range(256)
).lower()


def split_words(
    content: np.ndarray, offsets: np.ndarray, byte_map: bytes
) -> tuple[pa.Array, np.ndarray]:
    """Split concatenated texts into words, and return the word array and each text's offsets into it.

    ``byte_map`` is a translation table that maps each byte to its normalized form, and delimiters to a space.
    """
    normalized = np.frombuffer(content.tobytes().translate(byte_map), np.uint8)
    in_word = np.append(normalized != ord(" "), False)
    continues_word = in_word & np.roll(in_word, 1)
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word)
    ends = np.flatnonzero(in_word[:-1] & ~continues_word[1:]) + 1
    return to_binary_array(
        normalized[in_word[:-1]], sizes_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, words.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(words),
    )
