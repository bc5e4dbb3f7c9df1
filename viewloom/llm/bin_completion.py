"""Bin packing by bin completion: Korf, "A new algorithm for optimal bin packing" (2002).

Items are passed as ``item_counts``, a histogram indexed by size from 0 to the bin capacity. Sets of
subset sums are stored as integer bitsets.
"""

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice

import numpy as np

Bin = tuple[int, ...]
DOMINATED_BIN: Bin = ()


def pack_bins(item_counts: np.ndarray, spare_steps: int) -> list[Bin]:
    """Pack items by branch and bound, never using more bins than best-fit decreasing.

    Each node completes a bin containing the largest remaining item, trying undominated fillings
    fullest first. A branch is pruned once its waste rules out beating the incumbent. Best-fit
    decreasing provides the initial incumbent, and completes the current branch into a candidate
    solution each time the remaining load halves. The search stops at the lower bound, when the
    tree is exhausted, or ``spare_steps`` nodes beyond one full descent. In the first two cases the
    result is optimal.
    """
    item_counts, capacity = item_counts.copy(), len(item_counts) - 1
    best, min_bins = best_fit_decreasing(item_counts), lower_bound(item_counts)
    load = int(item_counts @ np.arange(len(item_counts)))
    best_fit_threshold = load // 2
    path: list[Bin] = []

    def get_max_waste() -> int:
        return (len(best) - 1 - len(path)) * capacity - load

    branches = [completions(item_counts, get_max_waste())]
    for _ in range(len(best) + spare_steps):
        if len(best) <= min_bins or not branches:
            break
        if len(path) == len(branches):
            load += _update_item_counts(item_counts, path.pop(), 1)
        next_bin = next(branches[-1], None)
        if next_bin == DOMINATED_BIN:
            continue
        if next_bin is None or capacity - sum(next_bin) > get_max_waste():
            branches.pop()
            continue
        path.append(next_bin)
        load += _update_item_counts(item_counts, next_bin, -1)
        if load <= best_fit_threshold:
            best, best_fit_threshold = (
                min(best, path + best_fit_decreasing(item_counts), key=len),
                load // 2,
            )
        if load and (
            sum(next_bin) == capacity
            or len(path) + lower_bound(item_counts) < len(best)
        ):
            branches.append(completions(item_counts, get_max_waste()))
    return best


def best_fit_decreasing(item_counts: np.ndarray) -> list[Bin]:
    """Place each item, largest first, in the fullest bin that can hold it."""
    capacity = len(item_counts) - 1
    bins_by_residual: dict[int, list[list[int]]] = defaultdict(list)
    residuals: list[int] = []
    for size in np.repeat(np.arange(len(item_counts)), item_counts)[::-1].tolist():
        idx = bisect_left(residuals, size)
        residual, items = capacity, []
        if idx < len(residuals):
            residual, items = residuals[idx], bins_by_residual[residuals[idx]].pop()
            if not bins_by_residual[residual]:
                del residuals[idx]
        items.append(size)
        if not bins_by_residual[residual - size]:
            insort(residuals, residual - size)
        bins_by_residual[residual - size].append(items)
    return [tuple(items) for bins in bins_by_residual.values() for items in bins]


def lower_bound(item_counts: np.ndarray) -> int:
    """Return a lower bound on the bin count from the load plus the waste that large items force."""
    capacity = len(item_counts) - 1
    sizes = np.arange(len(item_counts))
    small_sizes = sizes[: (capacity + 1) // 2]
    waste = np.cumsum(
        (item_counts[capacity - small_sizes] - item_counts[small_sizes]) * small_sizes
    ).max()
    return -(-int(item_counts @ sizes + waste) // capacity)


def completions(item_counts: np.ndarray, max_waste: int) -> Iterator[Bin]:
    """Yield undominated bins containing the largest item, fullest first, within ``max_waste``.

    A filling dominated by an earlier one yields ``DOMINATED_BIN`` so the caller can count it as a
    search step. ``item_counts`` must be restored before the iterator is advanced. Most nodes only
    need one bin, so enumeration state is retained only from the second bin onwards.
    """
    for first_bin in list(islice(_completions(item_counts, max_waste), 1)):
        yield first_bin
        yield from islice(_completions(item_counts, max_waste), 1, None)


def _completions(item_counts: np.ndarray, max_waste: int) -> Iterator[Bin]:
    largest = int(item_counts.nonzero()[0][-1])
    residual = len(item_counts) - 1 - largest
    if residual and item_counts[residual] > (residual == largest):
        yield largest, residual
        return
    remaining_counts = item_counts[: residual + 1].copy()
    if largest <= residual:
        remaining_counts[largest] -= 1
    seen = set()
    for filling in _enumerate_fillings(remaining_counts, max_waste):
        undominated = _find_dominating_filling(filling, remaining_counts)
        yield DOMINATED_BIN if undominated in seen else (largest, *undominated)
        seen.add(undominated)


def _enumerate_fillings(item_counts: np.ndarray, max_waste: int) -> Iterator[list[int]]:
    """Yield all subsets that fill ``len(item_counts) - 1`` to within ``max_waste``, fullest first.

    Sizes with the highest total load are tried first, saving scarce small items for the last bins.
    ``reachable[n]`` holds the subset sums of the first n sizes, used to prune infeasible branches.
    """
    capacity = len(item_counts) - 1
    sizes = item_counts.nonzero()[0]
    sizes = sizes[np.argsort(-item_counts[sizes] * sizes, kind="stable")]
    sizes, counts = (
        sizes.tolist(),
        np.minimum(item_counts[sizes], capacity // sizes).tolist(),
    )
    reachable = [1]
    capacity_mask = (2 << capacity) - 1

    def find_first_feasible(target: int, low: int, high: int) -> int:
        """Return the first index from ``low`` whose size, with earlier ones, can sum to ``target``."""
        while (idx := len(reachable) - 1) < high and (
            idx <= low or not reachable[idx] >> target & 1
        ):
            sums = reachable[idx]
            for _ in range(counts[idx]):
                sums |= sums << sizes[idx]
            reachable.append(sums & capacity_mask)
        stop = min(high + 1, len(reachable))
        return (
            bisect_left(
                reachable, 1, low + 1, stop, key=lambda sums: sums >> target & 1
            )
            - 1
        )

    for waste in range(min(max_waste, capacity) + 1):
        stack = [(capacity - waste, 0, len(sizes), [])]
        while stack:
            target, low, high, selected = stack.pop()
            if not target:
                yield selected
            elif (idx := find_first_feasible(target, low, high)) < high:
                stack.append((target, idx + 1, high, selected))
                for count in range(1, min(counts[idx], target // sizes[idx]) + 1):
                    if reachable[idx] >> (remainder := target - count * sizes[idx]) & 1:
                        stack.append(
                            (remainder, 0, idx, selected + [sizes[idx]] * count)
                        )


def _find_dominating_filling(filling: list[int], item_counts: np.ndarray) -> Bin:
    """Replace subsets of a filling with single unused items at least as large, until none fits."""
    capacity = len(item_counts) - 1
    available_mask = int.from_bytes(
        np.packbits(item_counts > 0, bitorder="little").tobytes(), "little"
    )
    while True:
        slack = capacity - sum(filling)
        unused_mask = available_mask - sum(
            1 << s for s in set(filling) if filling.count(s) == item_counts[s]
        )
        subsets: dict[int, list[int]] = {0: []}
        for size in filling:
            for total, subset in list(subsets.items()):
                if len(subsets.get(total + size, ())) <= len(subset):
                    subsets[total + size] = [*subset, size]
        for total, subset in subsets.items():
            min_size = total + (len(subset) < 2)
            if (
                candidates := unused_mask >> min_size
                & (1 << total + slack + 1 - min_size) - 1
            ):
                filling = [*filling, min_size + candidates.bit_length() - 1]
                for size in subset:
                    filling.remove(size)
                break
        else:
            return tuple(sorted(filling, reverse=True))


def _update_item_counts(item_counts: np.ndarray, items: Bin, delta: int) -> int:
    """Add or remove a bin's items in place, and return the change in load."""
    for size in items:
        item_counts[size] += delta
    return delta * sum(items)
