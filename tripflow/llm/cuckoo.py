"""A vectorized cuckoo filter (Fan et al., 2014) that operates on arrays of 64-bit hashes."""

import numpy as np

from tripflow.llm.words import mix64

SLOTS_PER_BUCKET = 4
TAG_DTYPE = np.dtype("<u2")
MAX_KICKS = 500
INITIAL_LOAD = 0.6


class FilterFullError(Exception):
    """Raised when an insert finds no free slot. The filter has lost entries and must be rebuilt with more capacity."""


class CuckooFilter:
    """A multiset of 16-bit fingerprints (tags), each in one of two buckets. It may overcount but never undercounts."""

    def __init__(self, table: bytes):
        self._table = (
            np.frombuffer(table, TAG_DTYPE).reshape(-1, SLOTS_PER_BUCKET).copy()
        )

    @classmethod
    def holding(cls, hashes: np.ndarray) -> "CuckooFilter":
        """Build a filter from the hashes, with spare capacity. A hash may occur up to ``2 * SLOTS_PER_BUCKET`` times."""
        num_buckets = (
            2 << int(len(hashes) / (2 * SLOTS_PER_BUCKET * INITIAL_LOAD)).bit_length()
        )
        for attempt in range(8):
            cuckoo_filter = cls(
                bytes((num_buckets << attempt) * SLOTS_PER_BUCKET * TAG_DTYPE.itemsize)
            )
            try:
                cuckoo_filter.insert(hashes)
            except FilterFullError:
                continue
            return cuckoo_filter
        raise FilterFullError(
            "A hash is repeated more often than its two buckets can hold"
        )

    def to_bytes(self) -> bytes:
        return self._table.tobytes()

    def count(self, hashes: np.ndarray) -> np.ndarray:
        """Estimate how many times each hash has been inserted."""
        buckets, tags = self._locate(hashes)
        slots = np.hstack(
            [self._table[buckets], self._table[self._other(buckets, tags)]]
        )
        return (slots == tags[:, None]).sum(axis=1)

    def insert(self, hashes: np.ndarray) -> None:
        """Insert one occurrence of each hash. If a bucket is full, evict an existing tag to its alternate bucket."""
        buckets, tags = self._locate(hashes)
        rng = np.random.default_rng(0)
        for _ in range(MAX_KICKS):
            unique_buckets, first_idx = np.unique(buckets, return_index=True)
            is_free = self._table[unique_buckets] == 0
            slots = np.where(
                is_free.any(axis=1),
                is_free.argmax(axis=1),
                rng.integers(SLOTS_PER_BUCKET, size=len(unique_buckets)),
            )
            tags[first_idx], self._table[unique_buckets, slots] = (
                self._table[unique_buckets, slots],
                tags[first_idx],
            )
            buckets = self._other(buckets, tags)[tags != 0]
            tags = tags[tags != 0]
            if not len(tags):
                return
        raise FilterFullError

    def delete(self, hashes: np.ndarray) -> None:
        """Delete one occurrence of each hash. Deleting a hash that was never inserted may remove another entry's tag."""
        buckets, tags = self._locate(hashes)
        while len(tags):
            in_bucket = (self._table[buckets] == tags[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(buckets, tags))
            unique_buckets, first_idx = np.unique(buckets, return_index=True)
            matches = self._table[unique_buckets] == tags[first_idx, None]
            if not matches.any(axis=1).all():
                raise KeyError("A hash to delete is not in the filter")
            self._table[unique_buckets, matches.argmax(axis=1)] = 0
            buckets = np.delete(buckets, first_idx)
            tags = np.delete(tags, first_idx)

    def _locate(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = hashes.view(np.uint64)
        return (hashes % len(self._table)).astype(np.int64), np.maximum(
            hashes >> 48, 1
        ).astype(TAG_DTYPE)

    def _other(self, buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
        return buckets ^ (
            (mix64(tags.astype(np.uint64)) % len(self._table)) | 1
        ).astype(np.int64)
