"""Assign source blocks to the slots of each output shard in a mix.

Each shard is computed independently and deterministically from the seed, so shards can be planned in
parallel and a retried task produces the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillstream.llm.text_blocks import ODD_MULTIPLIER, mix64, spread

_FEISTEL_ROUNDS = 6


def capped_targets(
    sizes: np.ndarray, weights: np.ndarray, total: float, max_epochs: float
) -> np.ndarray:
    """Allocate `total` by weight, capping each source at `max_epochs` times its size and redistributing the excess.

    If all sources reach their caps, the targets sum to less than `total`.
    """
    caps = max_epochs * sizes.astype(np.float64) * (weights > 0)
    capped = weights <= 0
    targets = caps.copy()
    while not capped.all():
        targets[~capped] = (
            (total - caps[capped].sum()) * weights[~capped] / weights[~capped].sum()
        )
        over_cap = targets > caps
        if not over_cap.any():
            break
        targets[over_cap] = caps[over_cap]
        capped |= over_cap
    return targets


def permute_indices(
    indices: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Map each index through a keyed pseudorandom permutation of `range(size)`.

    Uses a Feistel network over the next power of four, with cycle walking for out-of-range values.
    """
    half_bits = np.maximum((np.frexp(sizes - 1)[1] + 1) // 2, 1).astype(np.uint64)
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        bits = half_bits[pending]
        mask = (np.uint64(1) << bits) - np.uint64(1)
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left
                ^ mix64(keys[pending] + np.uint64(round_no) + right * ODD_MULTIPLIER)
                & mask,
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= sizes[pending]]
    return values.astype(np.int64)


def _sample_source_counts(
    rng: np.random.Generator, n_slots: int, available: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts per source in proportion to its `available` blocks, resampling any overflow."""
    counts = np.zeros_like(available)
    while shortfall := n_slots - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts


@dataclass(frozen=True)
class MixingPlan:
    """A block sampling plan. `sizes` (words available) and `quotas` (words to sample) are indexed by source number.

    Each epoch of a source is a new permutation of its full blocks, followed by its partial last block.
    The final block sampled from a source is truncated to match the quota exactly.
    """

    sizes: np.ndarray
    quotas: np.ndarray
    block_words: int
    shard_blocks: int
    seed: int

    def _blocks(self, n_words: np.ndarray) -> np.ndarray:
        return -(-n_words // self.block_words)

    @property
    def draws(self) -> np.ndarray:
        epochs, remainder = np.divmod(self.quotas, np.maximum(self.sizes, 1))
        return epochs * self._blocks(self.sizes) + self._blocks(remainder)

    @property
    def shard_count(self) -> int:
        return -(-int(self.draws.sum()) // self.shard_blocks)

    def source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-source block counts for all preceding shards combined and for this shard.

        Bisects the shard range down to one shard. Each split depends only on the seed and the range being split.
        """
        low, high = 0, self.shard_count
        preceding = np.zeros_like(self.draws)
        counts = self.draws
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = _sample_source_counts(
                rng, (middle - low) * self.shard_blocks, counts
            )
            if shard < middle:
                high, counts = middle, left_counts
            else:
                low = middle
                preceding = preceding + left_counts
                counts = counts - left_counts
        return preceding, counts

    def slots(self, shard: int) -> dict[str, np.ndarray]:
        """Return the `source_no`, `epoch`, `block` index and `n_words` assigned to each `slot` of the `shard`."""
        preceding, counts = self.source_counts(shard)
        source, draw_idx = spread(counts)
        size = self.sizes[source]
        epoch, block_idx = np.divmod(preceding[source] + draw_idx, self._blocks(size))
        remaining_words = (
            np.minimum(size, self.quotas[source] - epoch * size)
            - block_idx * self.block_words
        )
        source_keys = mix64(
            source.astype(np.uint64) * ODD_MULTIPLIER + np.uint64(self.seed)
        )
        keys = mix64(source_keys + epoch.astype(np.uint64))
        n_full_blocks = size // self.block_words
        is_full = block_idx < n_full_blocks
        block_idx[is_full] = permute_indices(
            block_idx[is_full], n_full_blocks[is_full], keys[is_full]
        )
        return {
            "shard": np.full(len(source), shard),
            "slot": np.random.default_rng([self.seed, shard, shard + 1]).permutation(
                len(source)
            ),
            "source_no": source,
            "epoch": epoch,
            "block": block_idx,
            "n_words": np.minimum(remaining_words, self.block_words),
        }
