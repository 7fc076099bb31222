"""Banded sequence alignment, with a band that grows only as wide as the edit distance requires."""

import numpy as np

_UNREACHED = -(1 << 40)
_COMPARISON_BATCH_SIZE = 1 << 18


def _extend_diagonals(
    left: np.ndarray, right: np.ndarray, offsets: np.ndarray, diagonals: np.ndarray
) -> None:
    """Advance ``offsets`` in place along each diagonal while the sequences match. Each must end in a unique sentinel."""
    active = np.flatnonzero(left[offsets] == right[offsets + diagonals])
    stride = 64
    while len(active):
        stride = max(1, min(stride, _COMPARISON_BATCH_SIZE // len(active)))
        indices = offsets[active, None] + np.arange(stride)
        mismatches = left.take(indices, mode="clip") != right.take(
            indices + diagonals[active, None], mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        offsets[active] += np.where(has_mismatch, mismatches.argmax(axis=1), stride)
        active, stride = active[~has_mismatch], 8 * stride


def within_edit_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> bool:
    """Check whether the Levenshtein distance between two unsigned integer sequences is at most ``max_edits``.

    Uses Ukkonen's diagonal algorithm. For each edit count, it tracks the furthest reachable offset in ``left`` on
    every diagonal that can still reach the end of both sequences within ``max_edits``. Takes O(n) memory and
    O(n + d^2) time, where n is the sequence length and d is the number of edits actually needed.
    """
    rows, columns = len(left), len(right)
    target = columns - rows
    if abs(target) > max_edits:
        return False
    left = np.append(left.astype(np.int64), -1)
    right = np.append(right.astype(np.int64), -2)
    centre = max_edits + 1
    furthest = np.full(2 * centre + 1, _UNREACHED)
    furthest[centre] = -1
    for edits in range(max_edits + 1):
        remaining = max_edits - edits
        low = centre + max(-edits, target - remaining, -rows)
        high = centre + min(edits, target + remaining, columns) + 1
        diagonals = np.arange(low - centre, high - centre)
        sub_or_del = np.maximum(furthest[low:high], furthest[low + 1 : high + 1]) + 1
        offsets = np.minimum(
            np.maximum(sub_or_del, furthest[low - 1 : high - 1]),
            np.minimum(rows, columns - diagonals),
        )
        _extend_diagonals(left, right, offsets, diagonals)
        furthest[low:high] = offsets
        if furthest[centre + target] == rows:
            return True
    return False
