"""Bin packing by bin completion (Korf, 2002), for the bounded number of items in one task.

Best-fit decreasing provides the initial solution. The search then fills one bin at a time, starting
with the largest remaining item and trying its undominated completions, fullest first. A branch is
pruned when its waste so far plus a lower bound on the remaining waste rules out saving a bin.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def pack_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack items into as few bins as possible, trying at most ``max_steps`` fillings.

    Each size must be between 1 and ``capacity``. The result never uses more bins than best-fit
    decreasing, and is optimal unless the step budget is exhausted.
    """
    best = best_fit_decreasing(sizes, capacity)
    step_budget = iter(range(max_steps))
    while best and (
        improved := _search_packing(sizes, capacity, len(best) - 1, step_budget)
    ):
        best = improved
    return best


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[Bin]:
    """Place each item, largest first, in the fullest bin that can hold it."""
    bins_by_free_space: dict[int, list[list[int]]] = defaultdict(list)
    free_space_bits = 0
    for size in sorted(sizes, reverse=True):
        if candidate_bits := free_space_bits >> size:
            free_space = size + (candidate_bits & -candidate_bits).bit_length() - 1
            items = bins_by_free_space[free_space].pop()
            free_space_bits ^= (not bins_by_free_space[free_space]) << free_space
        else:
            free_space, items = capacity, []
        items.append(size)
        bins_by_free_space[free_space - size].append(items)
        free_space_bits |= 1 << free_space - size
    return [tuple(items) for bins in bins_by_free_space.values() for items in bins]


def waste_lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on wasted space, given the item count for each size up to the capacity.

    Items larger than half a bin cannot share one, so only smaller items can fill the gaps left.
    """
    gaps = np.arange(len(counts) // 2)
    return int(
        ((counts[::-1][: len(gaps)] - counts[: len(gaps)]) * gaps).cumsum().max()
    )


def _search_packing(
    sizes: Sequence[int], capacity: int, max_bins: int, step_budget: Iterator
) -> list[Bin] | None:
    """Search depth-first for a packing into at most ``max_bins`` bins. Return None on failure."""
    counts = np.bincount(sizes, minlength=capacity + 1)
    slack = max_bins * capacity - sum(sizes)
    packing: list[Bin] = []
    stack = (
        [_iter_completions(counts, slack, step_budget)]
        if waste_lower_bound(counts) <= slack
        else []
    )
    while stack:
        del packing[len(stack) - 1 :]
        if (completion := next(stack[-1], None)) is None:
            stack.pop()
            continue
        items, slack = completion
        packing.append(items)
        if not counts.any():
            return packing
        stack.append(_iter_completions(counts, slack, step_budget))
    return None


def _iter_completions(
    counts: np.ndarray, slack: int, step_budget: Iterator
) -> Iterator[tuple[Bin, int]]:
    """Yield each candidate bin containing the largest item, with the slack (allowed waste) left.

    Mutates ``counts``: a yielded bin's items stay subtracted until the generator resumes.
    """
    free_space = int((counts[::-1] > 0).argmax())
    largest = len(counts) - 1 - free_space
    counts[largest] -= 1
    for _, filling in zip(step_budget, _iter_fillings(counts, free_space, slack)):
        waste = free_space - sum(filling)
        for size in filling:
            counts[size] -= 1
        if (
            not _is_dominated(filling, counts, free_space)
            and waste + waste_lower_bound(counts) <= slack
        ):
            yield (largest, *filling), slack - waste
        for size in filling:
            counts[size] += 1
    counts[largest] += 1


def _iter_fillings(counts: np.ndarray, free_space: int, slack: int) -> Iterator[Bin]:
    """Yield item combinations that fill ``free_space`` to within ``slack``.

    The fullest come first, with ties broken in favor of larger items.
    """
    if free_space and counts[free_space]:
        yield (free_space,)
        return
    sizes = np.flatnonzero(counts[: free_space + 1] > 0).astype(np.int32)
    # Subset-sum bitsets: bit s of reachable[i] is set if items of the i smallest sizes can sum to s.
    # Stop early once larger sizes would add no new sums.
    reachable = [1]
    capacity_mask = (2 << free_space) - 1
    for size in map(int, sizes):
        sums = reachable[-1]
        if sums >> size == capacity_mask >> size:
            break
        for _ in range(min(counts[size], free_space // size)):
            sums |= sums << size
        reachable.append(sums & capacity_mask)

    def is_reachable(total: int, num_sizes: int) -> int:
        return reachable[min(num_sizes, len(reachable) - 1)] >> total & 1

    def iter_subsets(total: int, num_sizes: int) -> Iterator[Bin]:
        if not total:
            yield ()
        num_sizes = min(num_sizes, int(sizes.searchsorted(total, "right")))
        while num_sizes and is_reachable(total, num_sizes):
            num_sizes -= 1
            size = int(sizes[num_sizes])
            for copies in range(min(counts[size], total // size), 0, -1):
                if is_reachable(remainder := total - copies * size, num_sizes):
                    yield from (
                        (size,) * copies + tail
                        for tail in iter_subsets(remainder, num_sizes)
                    )

    for total in range(
        reachable[-1].bit_length() - 1, max(free_space - slack, 0) - 1, -1
    ):
        if is_reachable(total, len(sizes)):
            yield from iter_subsets(total, len(sizes))


def _is_dominated(filling: Bin, remaining_counts: np.ndarray, free_space: int) -> bool:
    """Return whether a remaining item could be added, or replace items of no greater total size."""
    single_item_sums = multi_item_sums = 0
    for size in filling:
        multi_item_sums |= (single_item_sums | multi_item_sums) << size
        single_item_sums |= 1 << size
    available = np.packbits(remaining_counts[: free_space + 1] > 0, bitorder="little")
    available_bits = int.from_bytes(available.tobytes(), "little")
    waste = free_space - sum(filling)
    sums = 1 | single_item_sums | multi_item_sums
    return bool(multi_item_sums & available_bits) or any(
        sums << extra & available_bits for extra in range(1, waste + 1)
    )
