"""Wu-Manber multi-pattern search for equal-length word sequences."""

import numpy as np

from tramlake.llm.arrays import ranges
from tramlake.llm.words import hash_rows, windows

# The text is split into lanes of this many positions. All lane cursors advance in one vectorized operation.
_LANE = 256


class WuManber:
    """Shift table and suffix buckets for ``patterns``, a matrix with one row of word ids per pattern."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(3, (self.length + 1) // 2)
        self.table_bits = max(16, patterns.size.bit_length() + 1)

        # The safe shift for a block is its minimum distance from the end of any pattern.
        max_shift = self.length - self.block + 1
        self.shifts = np.full(
            1 << self.table_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for start in range(max_shift):
            self.shifts[self._slots(patterns[:, start : start + self.block])] = (
                max_shift - 1 - start
            )

        keys = self._keys(patterns)
        self.by_key = np.argsort(keys)
        self.keys = keys[self.by_key]

    def _slots(self, blocks: np.ndarray) -> np.ndarray:
        return hash_rows(blocks) >> (64 - self.table_bits)

    def _keys(self, rows: np.ndarray) -> np.ndarray:
        """Combine each row's suffix bucket with a prefix hash, which narrows down the candidates in large buckets."""
        return (
            self._slots(rows[:, -self.block :]) << 32
            | hash_rows(rows[:, : -self.block]) >> 32
        )

    def stops(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate start positions that the shift table cannot rule out."""
        suffixes = windows(text, self.length)[:, -self.block :]
        cursors = np.arange(0, len(suffixes), _LANE)
        lane_ends = np.minimum(cursors + _LANE, len(suffixes))
        candidates = [cursors[:0]]
        while len(cursors):
            shifts = self.shifts[self._slots(suffixes[cursors])]
            candidates.append(cursors[shifts == 0])
            cursors = cursors + np.maximum(shifts, 1)
            is_active = cursors < lane_ends
            cursors = cursors[is_active]
            lane_ends = lane_ends[is_active]
        return np.concatenate(candidates)

    def search(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        starts = self.stops(text)
        candidates = windows(text, self.length)[starts]
        keys = self._keys(candidates)
        bucket_starts = np.searchsorted(self.keys, keys)
        candidate_ids, entry_ids = ranges(
            bucket_starts, np.searchsorted(self.keys, keys, "right") - bucket_starts
        )
        pattern_ids = self.by_key[entry_ids]
        is_match = (candidates[candidate_ids] == self.patterns[pattern_ids]).all(axis=1)
        return starts[candidate_ids[is_match]], pattern_ids[is_match]
