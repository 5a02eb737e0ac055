"""Wu-Manber (1994) multi-pattern search over word ids instead of characters."""

from __future__ import annotations

import numpy as np

from delaylab.llm.arrays import mix64

_BLOCK_WORDS = 3
_LANE_WORDS = 256
_MAX_TABLE_BITS = 24


class PatternTable:
    """Finds all occurrences of distinct, equal-length patterns, given as rows of symbols."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        n_patterns, self.length = patterns.shape
        self._block = min(_BLOCK_WORDS, (self.length + 1) // 2)
        self._bits = min((8 * patterns.size).bit_length(), _MAX_TABLE_BITS)
        symbols = patterns.ravel()
        starts = np.arange(n_patterns) * self.length
        # A block's shift aligns it with its rightmost occurrence in any pattern.
        max_shift = self.length - self._block + 1
        self._shifts = np.full(
            1 << self._bits, max_shift, np.min_scalar_type(max_shift)
        )
        for end in range(self._block, self.length + 1):
            self._shifts[self._block_hashes(symbols, starts + end)] = self.length - end
        keys = self._bucket_keys(symbols, starts)
        self._bucketed = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._bucketed]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and pattern index of every match, including overlapping ones."""
        starts = self.candidates(symbols)
        keys = self._bucket_keys(symbols, starts)
        cursors, ends = (
            np.searchsorted(self._keys, keys, side) for side in ("left", "right")
        )
        matched_ids = np.full(len(starts), -1)
        pending = np.flatnonzero(cursors < ends)
        while len(pending):
            pattern_ids = self._bucketed[cursors[pending]]
            windows = symbols[starts[pending, None] + np.arange(self.length)]
            is_match = (windows == self.patterns[pattern_ids]).all(axis=1)
            matched_ids[pending[is_match]] = pattern_ids[is_match]
            cursors[pending] += 1
            pending = pending[~is_match & (cursors[pending] < ends[pending])]
        return starts[matched_ids >= 0], matched_ids[matched_ids >= 0]

    def candidates(self, symbols: np.ndarray) -> np.ndarray:
        """Return the start offsets that the shift table cannot rule out.

        The scan is vectorized: the text is split into lanes whose cursors all advance together.
        """
        cursors = np.arange(self.length, len(symbols) + 1, _LANE_WORDS)
        lane_ends = np.minimum(cursors + _LANE_WORDS, len(symbols) + 1)
        candidate_ends = [cursors[:0]]
        while len(cursors):
            shifts = self._shifts[self._block_hashes(symbols, cursors)]
            candidate_ends.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            in_bounds = cursors < lane_ends
            cursors = cursors[in_bounds]
            lane_ends = lane_ends[in_bounds]
        return np.concatenate(candidate_ends) - self.length

    def _block_hashes(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self._block, 0, -1):
            hashes = mix64(hashes + symbols[ends - offset].astype(np.uint64) + 1)
        return (hashes >> (64 - self._bits)).astype(np.int64)

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Build keys where the suffix hash selects a bucket and the prefix hash filters it."""
        suffix_hashes = self._block_hashes(symbols, starts + self.length)
        return (suffix_hashes << self._bits) | self._block_hashes(
            symbols, starts + self._block
        )
