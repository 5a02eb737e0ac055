"""The log-frequency Bloom filter of Talbot and Osborne (2007).

Each count is quantized to the level ``1 + floor(log2(count))``, and its key is inserted once for
every level up to that. A lookup probes successive levels until the first miss. False positives can
overestimate a level, with geometrically decreasing probability, but never underestimate it.

The upper 32 bits of a 64-bit key select its shard and the lower 32 bits determine its probes, so
only four bytes per key need to be sent to a shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from delaylab.llm.arrays import lengths_to_offsets, mix64

MAX_LEVEL = 63
# All bits of a probe are in the same 64-bit cell, so each probe costs one memory access.
_BITS_PER_PROBE = 5


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range; level 0 maps to a count of 0."""
    return np.append(0, (3 * 2.0 ** np.arange(MAX_LEVEL) - 1) / 2)[levels]


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition keys into equal-width shards, so sorting by key also sorts by shard."""
    return (((keys >> 32) * np.uint64(num_shards)) >> 32).astype(np.int64)


def build_shard_cells(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: float
) -> np.ndarray:
    """Build one shard's bit array, sized for its distinct ``keys`` and their ``counts``."""
    levels = quantize_counts(counts)
    cells = np.zeros(int(levels.sum() * bits_per_entry) // 64 + 1, np.uint64)
    for level in range(1, int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(cells, *_compute_probes(keys, level, np.uint64(len(cells))))
    return cells


@dataclass(frozen=True, eq=False)
class LogFrequencyFilter:
    """A sharded Bloom filter stored in one flat array; shard ``i`` starts at ``bounds[i]``."""

    cells: np.ndarray
    bounds: np.ndarray

    @classmethod
    def empty(cls, shard_sizes: Sequence[int]) -> LogFrequencyFilter:
        offsets = lengths_to_offsets(np.maximum(shard_sizes, 1))
        return cls(np.zeros(offsets[-1], np.uint64), offsets)

    def load(self, shard_id: int, cells: np.ndarray) -> None:
        self.cells[self.bounds[shard_id] : self.bounds[shard_id] + len(cells)] = cells

    def levels(self, keys: np.ndarray) -> np.ndarray:
        shard_ids = assign_shards(keys, len(self.bounds) - 1)
        offsets = self.bounds[shard_ids]
        sizes = np.diff(self.bounds).astype(np.uint64)[shard_ids]
        levels = np.zeros(len(keys), np.uint8)
        active_indices = np.arange(len(keys))
        for level in range(1, MAX_LEVEL + 1):
            cell_indices, masks = _compute_probes(keys, level, sizes)
            hits = np.flatnonzero(
                self.cells.take(offsets + cell_indices) & masks == masks
            )
            if not len(hits):
                break
            active_indices = active_indices[hits]
            keys = keys[hits]
            offsets = offsets[hits]
            sizes = sizes[hits]
            levels[active_indices] = level
        return levels


def _compute_probes(
    keys: np.ndarray, level: int, num_cells: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bitmask for each key at the given level."""
    hashes = mix64(
        keys.astype(np.uint32) + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64)
    )
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << ((hashes >> 6 * bit) & 63)
    return (((hashes >> 32) * num_cells) >> 32).astype(np.int64), masks
