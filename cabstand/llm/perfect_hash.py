"""Minimal perfect hashing using "hash and displace" (Belazzougui, Botelho and Dietzfelbinger, 2009)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabstand.llm.arrays import RaggedArray, hash_spans, mix64


class PerfectHash:
    """Maps ``n`` distinct byte strings to ``n`` slots without collisions, so a lookup takes one probe.

    The first hash selects a bucket. A bucket with multiple keys stores the seed of a second hash that maps them to
    free slots; a singleton bucket stores one of the remaining slots directly, encoded as a negative number.
    """

    def __init__(self, keys: pa.Array):
        hashes, n_keys = _hash_strings(keys), len(keys)
        if not n_keys or len(np.unique(hashes)) < n_keys:
            raise ValueError("a perfect hash needs at least one key, and no key twice")
        self._keys = keys
        self._seeds = np.zeros(n_keys, np.int64)
        self._key_in_slot = np.full(n_keys, -1)
        buckets = self._reduce(hashes)
        bucket_sizes = np.bincount(buckets)[buckets]
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            self._scatter(np.flatnonzero(bucket_sizes == bucket_size), hashes, buckets)
        singletons = np.flatnonzero(bucket_sizes == 1)
        free_slots = np.flatnonzero(self._key_in_slot < 0)
        self._seeds[buckets[singletons]] = ~free_slots
        self._key_in_slot[free_slots] = singletons

    def slots(self, strings: pa.Array) -> np.ndarray:
        """Return the slot for each string. Strings outside the key set map to an arbitrary slot."""
        hashes = _hash_strings(strings)
        seeds = self._seeds[self._reduce(hashes)]
        return np.where(
            seeds < 0, ~seeds, self._reduce(mix64(hashes + seeds.astype(np.uint64)))
        )

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return the index of each string among the keys, or -1 if it is not found."""
        positions = self._key_in_slot[self.slots(strings)]
        return np.where(pc.equal(self._keys.take(positions), strings), positions, -1)

    def _scatter(
        self, pending: np.ndarray, hashes: np.ndarray, buckets: np.ndarray
    ) -> None:
        """Try successive seeds on all pending buckets, assigning those whose keys all map to distinct free slots."""
        seed = 0
        while len(pending):
            seed += 1
            slots = self._reduce(mix64(hashes[pending] + seed))
            collisions = (self._key_in_slot[slots] >= 0) | (
                np.bincount(slots)[slots] > 1
            )
            assigned = ~np.isin(
                buckets[pending], buckets[pending[collisions]], kind="table"
            )
            self._seeds[buckets[pending[assigned]]] = seed
            self._key_in_slot[slots[assigned]] = pending[assigned]
            pending = pending[~assigned]

    def _reduce(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % len(self._seeds)).astype(np.int64)


def _hash_strings(strings: pa.Array) -> np.ndarray:
    spans = RaggedArray.of_bytes(strings)
    return hash_spans(spans.values, spans.offsets[:-1], spans.lengths)
