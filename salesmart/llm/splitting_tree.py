"""Assign blocks from multiple sources to shards in parallel, equivalent to a global shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from salesmart.llm.batches import mix64

# NumPy's multivariate hypergeometric sampler requires fewer than a billion items.
MAX_BLOCKS = 10**9 - 1
FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class SplittingTree:
    """A binary tree that partitions each source's block quota across shards.

    Each node samples blocks without replacement to fill its left child's shards and assigns the
    remainder to its right child. Sampling is seeded per node, so each shard computes its blocks
    from its root-to-leaf path alone, and assignments are consistent without coordination.
    """

    quotas: tuple[int, ...]
    shards: int
    seed: int

    def ranges(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard's start offset and block count for each source."""
        counts = np.array(self.quotas, np.int64)
        offsets = np.zeros_like(counts)
        total = sum(self.quotas)
        low, high = 0, self.shards
        while high - low > 1:
            middle = (low + high) // 2
            left_capacity = total * middle // self.shards - total * low // self.shards
            rng = np.random.default_rng([self.seed, low, high])
            left_counts = rng.multivariate_hypergeometric(counts, left_capacity)
            if shard < middle:
                counts, high = left_counts, middle
            else:
                counts = counts - left_counts
                offsets = offsets + left_counts
                low = middle
        return offsets, counts

    def blocks(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return source and block indices for the shard's range of each source's permutation."""
        offsets, counts = self.ranges(shard)
        sources = np.repeat(np.arange(len(counts)), counts)
        positions = (
            np.arange(len(sources)) + (offsets - (np.cumsum(counts) - counts))[sources]
        )
        keys = np.random.default_rng(self.seed).integers(
            1 << 63, size=len(counts), dtype=np.uint64
        )
        return sources, permute(
            positions, np.array(self.quotas, np.int64)[sources], keys[sources]
        )


def permute(places: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Evaluate a keyed permutation of `range(size)` at each position without materializing it.

    Uses cycle walking: a Feistel network permutes a domain rounded up to a power of four and is
    reapplied until the value is in range.
    """
    half_bits = np.ceil(np.log2(np.maximum(sizes, 2)) / 2).astype(np.uint64)
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    values = places.astype(np.uint64)
    pending = np.ones(len(places), bool)
    while pending.any():
        left, right = values >> half_bits, values & mask
        for round_idx in range(FEISTEL_ROUNDS):
            left, right = right, left ^ (
                mix64(right + mix64(keys + np.uint64(round_idx))) & mask
            )
        values = np.where(pending, (left << half_bits) | right, values)
        pending = values >= sizes.astype(np.uint64)
    return values.astype(np.int64)
