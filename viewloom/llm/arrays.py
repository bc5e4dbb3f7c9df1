"""NumPy helpers for run-length encoding, ragged ranges, interval merging and hashing."""

import numpy as np


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def runs(is_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each run's start index and length, given a mask like that of ``is_run_start``."""
    run_starts = np.flatnonzero(is_start)
    return run_starts, np.diff(run_starts, append=len(is_start))


def ragged_range(lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(n)`` for each n in ``lengths``."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open intervals and return them sorted by start."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit values."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    return mixed
