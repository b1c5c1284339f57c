"""Minimal perfect hashing of byte strings using hash and displace (Belazzougui et al., 2009)."""

from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from chartspark.llm.ragged import flatten_bytes
from chartspark.llm.words import splitmix64

_KEYS_PER_BUCKET = 2


@dataclass(frozen=True)
class PerfectHash:
    """A table with one slot per key, ``keys`` in slot order, and a displacement per bucket."""

    keys: pa.Array
    seeds: np.ndarray
    shifts: np.ndarray

    @classmethod
    def of(cls, keys: pa.Array) -> "PerfectHash":
        """Find a collision-free seed per multi-key bucket, then put singletons in free slots."""
        hashes, size = _hash_bytes(keys), len(keys)
        if not size or len(np.unique(hashes)) < size:
            raise ValueError("there must be keys, and they must be distinct")
        seeds, shifts = np.zeros((2, size // _KEYS_PER_BUCKET + 1), np.uint32)
        buckets = (hashes % len(seeds)).astype(np.intp)
        bucket_order = buckets.argsort()
        bucket_sizes = np.bincount(buckets)[buckets]
        slot_to_key = np.full(size, -1)
        for bucket_size in range(bucket_sizes.max(), 1, -1):
            pending = bucket_order[bucket_sizes[bucket_order] == bucket_size].reshape(
                -1, bucket_size
            )
            for seed in count():
                slots = _hash_to_slots(hashes[pending], np.uint32(seed), size)
                is_assigned = _claim_slots(slot_to_key, slots, pending)
                seeds[buckets[pending[is_assigned, 0]]] = seed
                if not len(pending := pending[~is_assigned]):
                    break
        singletons = np.flatnonzero(bucket_sizes == 1)
        free_slots = np.flatnonzero(slot_to_key < 0)
        shifts[buckets[singletons]] = (
            free_slots - _hash_to_slots(hashes[singletons], np.uint32(0), size)
        ) % size
        slot_to_key[free_slots] = singletons
        return cls(keys.take(slot_to_key), seeds, shifts)

    def find(self, strings: pa.Array) -> np.ndarray:
        """Return each string's slot, or -1 if absent, using one probe and a byte comparison."""
        hashes = _hash_bytes(strings)
        size = len(self.keys)
        buckets = (hashes % len(self.seeds)).astype(np.intp)
        slots = (
            _hash_to_slots(hashes, self.seeds[buckets], size) + self.shifts[buckets]
        ) % size
        return np.where(pc.equal(self.keys.take(slots), strings), slots, -1)


def _claim_slots(
    slot_to_key: np.ndarray, slots: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Assign each row of keys to its slots if all are free and no other key claims one."""
    claims = slot_to_key.copy()
    is_free = (slot_to_key[slots] < 0).all(axis=1)
    claims[slots[is_free]] = keys[is_free]
    is_assigned = is_free & (claims[slots] == keys).all(axis=1)
    slot_to_key[slots[is_assigned]] = keys[is_assigned]
    return is_assigned


def _hash_to_slots(hashes: np.ndarray, seeds: np.ndarray, size: int) -> np.ndarray:
    return (splitmix64(hashes + seeds) % size).astype(np.intp)


def _hash_bytes(strings: pa.Array) -> np.ndarray:
    """Hash each string by summing a pseudorandom value for each (position, byte) pair."""
    values, bounds = flatten_bytes(strings)
    positions = np.arange(1, len(values) + 1) - np.repeat(bounds[:-1], np.diff(bounds))
    prefix_sums = np.cumsum(
        splitmix64(np.append(0, positions << 8 | values).view(np.uint64))
    )
    return np.diff(prefix_sums[bounds])
