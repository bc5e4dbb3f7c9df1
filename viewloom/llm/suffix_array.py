"""Enhanced suffix array over a few byte strings, with bottom-up LCP interval tree traversal.

See Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays" (2004).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from viewloom.llm.arrays import is_run_start

_MAX_COMPARISON_WIDTH = 1024
_COMPARISON_BATCH_SYMBOLS = 1 << 18


@dataclass(slots=True)
class LcpInterval:
    """Suffix array range ``[low, high)`` whose suffixes share a prefix of ``length`` symbols.

    ``first`` is the smallest suffix position in the range. ``later`` holds the smallest position
    of each child except the one containing ``first``, so no position is listed twice in the tree.
    ``left`` is the symbol preceding every suffix, or None if the preceding symbols differ.
    """

    length: int
    low: int
    high: int
    first: int
    left: int | None
    later: list[int]


class EnhancedSuffixArray:
    """Suffix array (``suffixes``) with its LCP array (``common``) and preceding symbols (``left``).

    Positions index the concatenation of ``texts``, each followed by a unique terminator.
    A text flagged in ``has_duplicates`` also represents identical texts omitted from the input.
    Those duplicates share one extra suffix, at the text's start position plus ``size``.
    """

    def __init__(self, texts: Sequence[bytes], has_duplicates: Sequence[bool]):
        lengths = np.array([len(text) for text in texts])
        ends = np.cumsum(lengths + 1) - 1
        symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(
            np.int32
        ) + len(texts)
        symbols[ends] = np.arange(len(texts))
        self.starts = ends - lengths
        self.size = len(symbols)
        self.copied = np.array(has_duplicates)

        suffixes, ranks = _build_suffix_array(symbols)
        left_symbols = symbols[suffixes - 1]
        lcp = _build_lcp_array(symbols, suffixes, left_symbols)
        duplicated_ids = np.flatnonzero(has_duplicates)
        insert_at = ranks[self.starts[duplicated_ids]] + 1
        self.suffixes = np.insert(
            suffixes, insert_at, self.starts[duplicated_ids] + self.size
        )
        self.common = np.insert(lcp, insert_at, lengths[duplicated_ids])
        self.left = np.insert(left_symbols, insert_at, -1)

    def locate(
        self, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each position's text index, offset, and whether it represents duplicates."""
        base_positions = positions % self.size
        text_ids = np.searchsorted(self.starts, base_positions, side="right") - 1
        return text_ids, base_positions - self.starts[text_ids], positions >= self.size

    def maximal_repeats(self, min_length: int) -> Iterator[LcpInterval]:
        """Yield the maximal repeats of at least ``min_length`` symbols in bottom-up order.

        Every LCP interval is right-maximal. It is also left-maximal if its suffixes are not all
        preceded by the same symbol. Subtrees with a single preceding symbol are pruned up front.
        """
        depths = np.where(self.common >= min_length, self.common, 0)
        subtree_ids = np.cumsum(depths == 0)
        is_left_diverse = np.zeros(subtree_ids[-1] + 1, bool)
        is_left_diverse[subtree_ids[(depths > 0) & is_run_start(self.left)]] = True
        rows = np.flatnonzero(is_left_diverse[subtree_ids])
        leaves = (
            rows,
            self.suffixes[rows],
            self.left[rows],
            np.append(depths, 0)[rows + 1],
        )

        stack: list[LcpInterval] = []
        for row, first, left, depth in zip(*map(memoryview, leaves), strict=True):
            low = row
            while stack and stack[-1].length >= depth:
                parent = stack[-1]
                parent.later.append(max(parent.first, first))
                parent.first = min(parent.first, first)
                if parent.left != left:
                    parent.left = None
                if parent.length == depth:
                    break
                stack.pop().high = row + 1
                low = parent.low
                first = parent.first
                left = parent.left
                if left is None:
                    yield parent
            if depth and (not stack or stack[-1].length < depth):
                stack.append(LcpInterval(depth, low, row + 1, first, left, []))


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling, re-sorting only tied suffixes."""
    size = len(symbols)
    symbol_bits = int(symbols.max()).bit_length() or 1
    prefix_length = 63 // symbol_bits
    keys = np.zeros(size, np.int64)
    padded = np.pad(symbols, (0, prefix_length))
    for offset in range(prefix_length):
        keys = keys << symbol_bits | padded[offset : offset + size]

    tied = np.arange(size)
    slots = np.arange(size)
    ranks = np.empty(size, np.int64)
    while len(tied):
        order = np.argsort(keys, kind="stable")
        tied = tied[order]
        is_group_start = is_run_start(keys[order])
        group_ranks = np.maximum.accumulate(slots * is_group_start)
        ranks[tied] = group_ranks
        still_tied = np.flatnonzero(~(is_group_start & np.roll(is_group_start, -1)))
        tied, slots = tied[still_tied], slots[still_tied]
        keys = group_ranks[still_tied] * size + ranks[tied + prefix_length]
        prefix_length *= 2
    suffixes = np.empty(size, np.int64)
    suffixes[ranks] = np.arange(size)
    return suffixes, ranks


def _build_lcp_array(
    symbols: np.ndarray, suffixes: np.ndarray, left_symbols: np.ndarray
) -> np.ndarray:
    """Compute the longest common prefix (LCP) length of each suffix and its sorted predecessor.

    If both have the same preceding symbol, the match ends where the previous text position's match
    ends. Only the remaining pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    rows = np.flatnonzero(is_run_start(left_symbols))[1:]
    current = suffixes[rows]
    previous = suffixes[rows - 1]
    offset = 0
    padded = np.pad(symbols, (0, _MAX_COMPARISON_WIDTH))
    match_end = np.arange(len(symbols))
    while len(current):
        width = min(
            max(_COMPARISON_BATCH_SYMBOLS // len(current), 8), _MAX_COMPARISON_WIDTH
        )
        windows = sliding_window_view(padded, width)
        mismatches = windows[current + offset] != windows[previous + offset]
        has_mismatch = mismatches.any(axis=1)
        match_end[current[has_mismatch]] += offset + mismatches[has_mismatch].argmax(
            axis=1
        )
        current = current[~has_mismatch]
        previous = previous[~has_mismatch]
        offset = offset + width
    return np.maximum.accumulate(match_end)[suffixes] - suffixes
