"""A minimal perfect hash of a fixed set of byte strings, using the hash-and-displace algorithm.

Keys are hashed into small buckets. Each bucket, largest first, is assigned the first displacement that
maps all its keys to free slots (Belazzougui, Botelho and Dietzfelbinger, ESA 2009).
"""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

from tallylake.llm.batches import sizes_to_offsets, mix64


class PerfectHash:
    """Maps n distinct keys one-to-one onto slots 0 to n - 1; any other string also maps to one of those slots."""

    def __init__(self, keys: Sequence[bytes]):
        hashes = _hash_keys(keys)
        if not keys or len(np.unique(hashes)) < len(keys):
            raise ValueError(
                "a perfect hash needs one or more keys with distinct hashes"
            )
        self._size = np.uint64(len(keys))
        # A negative entry directly encodes the slot of a single-key bucket as ~slot.
        self._displacements = np.zeros(len(keys), np.int64)
        buckets = self._buckets(hashes)
        sizes = np.bincount(buckets, minlength=len(keys))
        hashes_by_bucket = hashes[np.argsort(buckets)]
        offsets = sizes_to_offsets(sizes)
        occupied = np.zeros(len(keys), bool)
        for size in range(sizes.max(), 1, -1):
            bucket_ids = np.flatnonzero(sizes == size)
            self._place(
                bucket_ids,
                hashes_by_bucket[offsets[bucket_ids, None] + np.arange(size)],
                occupied,
            )
        self._displacements[sizes == 1] = ~np.flatnonzero(~occupied)

    def slots(self, keys: Sequence[bytes]) -> np.ndarray:
        hashes = _hash_keys(keys)
        displacements = self._displacements[self._buckets(hashes)]
        return np.where(
            displacements < 0,
            ~displacements,
            self._displaced(hashes, displacements.view(np.uint64)),
        )

    def _place(
        self, buckets: np.ndarray, hashes: np.ndarray, occupied: np.ndarray
    ) -> None:
        """Run a vectorized displacement search for equal-sized buckets; on a collision, the first key has priority."""
        displacement = 0
        while len(buckets):
            displacement += 1
            slots = self._displaced(hashes, np.uint64(displacement))
            is_first_occurrence = np.zeros(slots.shape, bool)
            is_first_occurrence.flat[np.unique(slots, return_index=True)[1]] = True
            fits = (is_first_occurrence & ~occupied[slots]).all(axis=1)
            occupied[slots[fits]] = True
            self._displacements[buckets[fits]] = displacement
            buckets, hashes = buckets[~fits], hashes[~fits]

    def _buckets(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self._size).astype(np.int64)

    def _displaced(
        self, hashes: np.ndarray, displacements: np.ndarray | np.uint64
    ) -> np.ndarray:
        return (mix64(hashes + displacements) % self._size).astype(np.int64)


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, keys), np.uint64, len(keys))
