"""NumPy and Arrow helpers for ragged arrays: variable-length rows stored in one flat array."""

from bisect import bisect_left
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

SPANS_TYPE = "array<struct<start:int,end:int>>"


def ranges(starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into flat ``(range_ids, positions)`` arrays, with one entry per position in each range."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts - (np.cumsum(counts) - counts))[range_ids],
    )


def run_starts(is_first: np.ndarray) -> np.ndarray:
    """Return the start index of the run containing each position."""
    return np.maximum.accumulate(np.where(is_first, np.arange(len(is_first)), 0))


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of values that differ from the previous value. The first element is always true."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate and sort pairs of integers in the range 0 to 2**31."""
    packed = np.sort(first.astype(np.int64) << 32 | second)
    packed = packed[change_mask(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def lists_by_row(row_ids: np.ndarray, values: pa.Array, num_rows: int) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists, one per row. The input must be sorted by ``row_ids``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_ids, np.arange(num_rows + 1)).astype(np.int32), values
    )


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent half-open spans."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def overlaps(merged: list[tuple[int, int]], start: int, end: int) -> bool:
    """Check whether a span overlaps any span in ``merged``, which must come from ``merge_spans``."""
    index = bisect_left(merged, (end,))
    return index > 0 and merged[index - 1][1] > start


def gap_slices(spans: list[tuple[int, int]], length: int) -> list[slice]:
    """Return slices for the gaps before, between and after sorted, non-overlapping spans."""
    boundaries = [0, *(boundary for span in spans for boundary in span), length]
    return list(map(slice, boundaries[::2], boundaries[1::2]))
