"""NumPy helpers for ragged arrays, stored as flat values plus segment offsets (`bounds`)."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum each segment, wrapping on 64-bit overflow. Empty segments sum to 0."""
    is_non_empty = np.diff(bounds) > 0
    totals = np.zeros(len(is_non_empty), np.int64)
    totals[is_non_empty] = np.add.reduceat(
        values, bounds[:-1][is_non_empty], dtype=np.int64
    )
    return totals


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the total length."""
    return np.append(find_run_starts(*columns), len(columns[0]))


def rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values with `combine`, in O(log `width`) passes."""
    if width == 1:
        return values
    half_width = width // 2
    half_windows = rolling_reduce(values, half_width, combine)
    combined = combine(half_windows[:-half_width], half_windows[half_width:])
    return combine(combined[:-1], values[width - 1 :]) if width % 2 else combined


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into an order-dependent hash."""
    return mix64(first * GOLDEN_RATIO + second)
