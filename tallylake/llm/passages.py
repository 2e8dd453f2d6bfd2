"""Split texts into passages and extract a fixed-length feature vector for each."""

from collections.abc import Iterator

import numpy as np

from tallylake.llm.batches import (
    BATCH_BYTES,
    sizes_to_offsets,
    enumerate_items,
    split_ranges_by_size,
    get_bytes_and_offsets,
)
from tallylake.llm.words import LOWERCASE_BYTE_MAP, hash_words, split_words

PASSAGE_BYTES = 512

# Byte classes; an implicit final class covers all other symbols and control characters.
BYTE_KINDS = (
    bytes(range(ord("a"), ord("z") + 1)) + bytes(range(0x80, 0x100)),
    bytes(range(ord("A"), ord("Z") + 1)),
    b"0123456789",
    b" \t",
    b"\r\n",
    b".,;:'\"()-",
    b"!?",
)
NUM_BYTE_KINDS = len(BYTE_KINDS) + 1
BYTE_TO_KIND = bytes(
    next(
        (kind for kind, members in enumerate(BYTE_KINDS) if value in members),
        NUM_BYTE_KINDS - 1,
    )
    for value in range(256)
)

WORD_LENGTH_BIN_EDGES = (3, 4, 6, 9, 13, 21)
WORD_BUCKETS = 128
NUM_SHAPE_FEATURES = NUM_BYTE_KINDS**2 + len(WORD_LENGTH_BIN_EDGES) + 4
NUM_FEATURES = NUM_SHAPE_FEATURES + WORD_BUCKETS


def split_passages(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split each text evenly into passages of up to ``PASSAGE_BYTES``; an empty text yields one empty passage.

    Returns the byte offsets of the passages, and the offsets of the texts into the list of passages.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // PASSAGE_BYTES))
    text_indices, passage_indices = enumerate_items(counts)
    return np.append(
        offsets[text_indices]
        + sizes[text_indices] * passage_indices // counts[text_indices],
        offsets[-1],
    ), sizes_to_offsets(counts)


def extract_passage_features(
    content: np.ndarray, offsets: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of bounded size, with one row of ``NUM_FEATURES`` values per passage in ``offsets``.

    The features are the relative frequencies of byte-class bigrams, of word lengths, and of words that repeat
    the previous word or any earlier word, plus the passage length and a hashed bag of words.
    """
    for start, end in split_ranges_by_size(offsets, BATCH_BYTES):
        yield _compute_features(
            content[offsets[start] : offsets[end]],
            offsets[start : end + 1] - offsets[start],
        )


def _compute_features(content: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sizes = np.diff(offsets)
    kinds = np.frombuffer(content.tobytes().translate(BYTE_TO_KIND), np.uint8)
    previous_kinds = np.roll(kinds, 1)
    previous_kinds[offsets[:-1][sizes > 0]] = BYTE_TO_KIND[ord(" ")]
    bigram_frequencies = _relative_frequencies(
        previous_kinds * NUM_BYTE_KINDS + kinds, sizes, NUM_BYTE_KINDS**2
    )

    words, word_offsets = split_words(content, offsets, LOWERCASE_BYTE_MAP)
    word_counts = np.diff(word_offsets)
    words = words.dictionary_encode()
    word_ids = words.indices.to_numpy()
    length_bins = np.digitize(
        np.diff(get_bytes_and_offsets(words.dictionary)[1]), WORD_LENGTH_BIN_EDGES
    )[word_ids]
    word_keys = np.repeat(np.arange(len(word_counts)) << 32, word_counts) + word_ids
    repeat_rates = [
        _relative_frequencies(np.diff(keys, prepend=-1) == 0, word_counts, 2)[:, 1]
        for keys in (word_keys, np.sort(word_keys))
    ]
    buckets = (hash_words(words.dictionary) % WORD_BUCKETS).astype(np.int64)[word_ids]
    features = [
        bigram_frequencies,
        _relative_frequencies(length_bins, word_counts, len(WORD_LENGTH_BIN_EDGES) + 1),
        *repeat_rates,
        sizes / PASSAGE_BYTES,
        _relative_frequencies(buckets, word_counts, WORD_BUCKETS),
    ]
    return np.sqrt(np.column_stack(features), dtype=np.float32)


def _relative_frequencies(
    values: np.ndarray, counts: np.ndarray, num_bins: int
) -> np.ndarray:
    """Return a normalized histogram per passage, where passage ``i`` has the next ``counts[i]`` values."""
    flat_indices = np.repeat(np.arange(len(counts)) * num_bins, counts) + values
    return (
        np.bincount(flat_indices, minlength=len(counts) * num_bins).reshape(
            -1, num_bins
        )
        / np.maximum(counts, 1)[:, None]
    )
