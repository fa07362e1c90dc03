"""A cuckoo filter over 64-bit digests, for one shard of an index.

Based on Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo Filter: Practically Better Than Bloom", 2014.
Each digest is stored as a 16-bit fingerprint in one of two four-slot buckets. All operations are vectorized.
"""

from __future__ import annotations

import numpy as np

from tillstream.llm.text_blocks import mix64

_SLOTS_PER_BUCKET = 4
_INITIAL_BUCKETS = 64
_MAX_EVICTIONS = 200


def _first_occurrence_indices(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_index=True)[1]


class CuckooFilter:
    """Approximate membership filter with no false negatives and a false positive rate of about 1 in 8,000."""

    def __init__(self, slots: np.ndarray):
        self.slots = slots.reshape(-1, _SLOTS_PER_BUCKET)

    @classmethod
    def empty(cls, num_buckets: int = _INITIAL_BUCKETS) -> CuckooFilter:
        """Create an empty filter. `num_buckets` must be a power of two."""
        return cls(np.zeros(num_buckets * _SLOTS_PER_BUCKET, np.uint16))

    def _locate(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(digests.astype(np.uint64))
        return np.maximum(hashes >> 48, 1).astype(np.uint16), (
            hashes % len(self.slots)
        ).astype(np.intp)

    def _other(self, fingerprints: np.ndarray, buckets: np.ndarray) -> np.ndarray:
        return buckets ^ (
            mix64(fingerprints.astype(np.uint64)) % len(self.slots)
        ).astype(np.intp)

    def contains(self, digests: np.ndarray) -> np.ndarray:
        fingerprints, buckets = self._locate(digests)
        candidate_slots = np.hstack(
            [self.slots[buckets], self.slots[self._other(fingerprints, buckets)]]
        )
        return (candidate_slots == fingerprints[:, None]).any(axis=1)

    def one_per_bucket(self, digests: np.ndarray) -> np.ndarray:
        """Return the index of one digest per primary bucket. The selected digests are therefore distinct."""
        return _first_occurrence_indices(self._locate(digests)[1])

    def insert(self, digests: np.ndarray) -> bool:
        """Insert digests. Return False on overflow: fingerprints were lost and the filter must be rebuilt larger."""
        fingerprints, buckets = self._locate(digests)
        if len(fingerprints) > self.slots.size:
            return False
        rng = np.random.default_rng(0)
        for _ in range(_MAX_EVICTIONS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per bucket. A full bucket evicts an entry, which retries in its alternate bucket.
            insert_idx = _first_occurrence_indices(buckets)
            bucket = buckets[insert_idx]
            free = self.slots[bucket] == 0
            slot = np.where(
                free.any(axis=1),
                free.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(bucket)),
            )
            fingerprints[insert_idx], self.slots[bucket, slot] = (
                self.slots[bucket, slot],
                fingerprints[insert_idx],
            )
            fingerprints, buckets = (
                fingerprints[fingerprints != 0],
                buckets[fingerprints != 0],
            )
            buckets = self._other(fingerprints, buckets)
        return not len(fingerprints)

    def delete(self, digests: np.ndarray) -> None:
        """Remove one fingerprint per digest. Every digest must have been inserted previously."""
        fingerprints, buckets = self._locate(digests)
        while len(fingerprints):
            in_bucket = (self.slots[buckets] == fingerprints[:, None]).any(axis=1)
            buckets = np.where(in_bucket, buckets, self._other(fingerprints, buckets))
            delete_idx = _first_occurrence_indices(buckets)
            matches = self.slots[buckets[delete_idx]] == fingerprints[delete_idx, None]
            if not matches.any(axis=1).all():
                raise KeyError("a digest to be deleted is not in the filter")
            self.slots[buckets[delete_idx], matches.argmax(axis=1)] = 0
            fingerprints = np.delete(fingerprints, delete_idx)
            buckets = np.delete(buckets, delete_idx)


class DigestShard:
    """A cuckoo filter with its sorted `digests` and their live document `counts`."""

    def __init__(
        self, cuckoo_filter: CuckooFilter, digests: np.ndarray, counts: np.ndarray
    ):
        self.filter = cuckoo_filter
        self.digests = digests
        self.counts = counts

    @classmethod
    def empty(cls) -> DigestShard:
        return cls(CuckooFilter.empty(), *np.zeros((2, 0), np.int64))

    def insert(self, digests: np.ndarray, counts: np.ndarray) -> None:
        """Increment each digest's document count by `counts`. `digests` may contain duplicates.

        A digest that misses the filter is new, and is inserted immediately so that its duplicates are hits. Only
        hits are looked up in the stored digests. A false positive is also new, and gets its own fingerprint.
        """
        is_hit = np.zeros(len(digests), bool)
        pending = np.arange(len(digests))
        while len(pending):
            is_hit[pending] = self.filter.contains(digests[pending])
            misses = pending[~is_hit[pending]]
            insert_idx = self.filter.one_per_bucket(digests[misses])
            self._store(digests[misses[insert_idx]], counts[misses[insert_idx]])
            pending = np.delete(misses, insert_idx)
        false_positives, false_positive_counts = self._change_stored(
            digests[is_hit], counts[is_hit]
        )
        new_digests, inverse_idx = np.unique(false_positives, return_inverse=True)
        self._store(new_digests, np.bincount(inverse_idx, false_positive_counts))

    def delete(self, digests: np.ndarray, counts: np.ndarray) -> None:
        """Decrement each digest's document count by `counts`, and remove digests with no documents left."""
        is_hit = self.filter.contains(digests)
        self._change_stored(digests[is_hit], -counts[is_hit])
        is_live = self.counts > 0
        self.filter.delete(self.digests[~is_live])
        self.digests, self.counts = self.digests[is_live], self.counts[is_live]

    def _change_stored(
        self, hits: np.ndarray, deltas: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply `deltas` to the counts of stored digests, and return the false positives with their deltas."""
        positions = np.minimum(
            np.searchsorted(self.digests, hits), len(self.digests) - 1
        )
        is_stored = self.digests[positions] == hits
        np.add.at(self.counts, positions[is_stored], deltas[is_stored])
        return hits[~is_stored], deltas[~is_stored]

    def _store(self, digests: np.ndarray, counts: np.ndarray) -> None:
        """Add new digests. On overflow, rebuild the filter from the stored digests at twice the size."""
        order = np.argsort(digests)
        positions = np.searchsorted(self.digests, digests[order])
        self.digests = np.insert(self.digests, positions, digests[order])
        self.counts = np.insert(self.counts, positions, counts[order])
        inserted = self.filter.insert(digests)
        while not inserted:
            self.filter = CuckooFilter.empty(2 * len(self.filter.slots))
            inserted = self.filter.insert(self.digests)
