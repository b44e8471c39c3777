"""Bin packing by bin completion (Korf 2003), for the bounded set of items within one task.

The branch-and-bound search fills one bin at a time, starting with the largest remaining item. It
branches on that bin's undominated completions, least waste first, and prunes when the accumulated
waste rules out improving on the incumbent, which is initialized with best-fit decreasing.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

import numpy as np

Bins = list[list[int]]


def pack_bin_completion(lengths: Sequence[int], capacity: int, max_steps: int) -> Bins:
    """Pack items of length 1 to ``capacity``, using no more bins than best-fit decreasing.

    The result is optimal unless the search exhausts ``max_steps``. The budget is a step count
    rather than a timeout, so that a retried task produces the same packing.
    """
    incumbent = pack_best_fit(lengths, capacity)
    lower_bound = bin_count_lower_bound(lengths, capacity)
    search = _BinCompletionSearch(lengths, capacity, max_steps)
    bins: Bins = []
    branches = [search.fillings(0)]
    while branches and len(incumbent) > lower_bound:
        search.target = len(incumbent) - 1
        del bins[len(branches) - 1 :]
        completion = next(branches[-1], None)
        if search.steps_left <= 0:
            remaining = Counter(lengths) - Counter(
                length for items in bins for length in items
            )
            return min(
                incumbent, bins + pack_best_fit(remaining.elements(), capacity), key=len
            )
        if completion is None:
            branches.pop()
            continue
        bins.append(completion)
        if search.unpacked:
            branches.append(search.fillings(len(bins)))
        else:
            incumbent = min(incumbent, list(bins), key=len)
    return incumbent


def pack_best_fit(lengths: Iterable[int], capacity: int) -> Bins:
    """Pack by best-fit decreasing: put each item, longest first, in the fullest bin it fits."""
    bins: Bins = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def bin_count_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count, from total length plus unavoidable wasted space."""
    counts = np.bincount(np.asarray(lengths, np.int64), minlength=capacity + 1)
    gap_sizes = np.arange((capacity + 1) // 2)
    waste = np.cumsum(
        gap_sizes * (counts[capacity - gap_sizes] - counts[gap_sizes])
    ).max()
    return -(-(sum(lengths) + int(waste)) // capacity)


class _BinCompletionSearch:
    """Tracks unpacked items. A completion's items stay reserved until the next one is requested."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int):
        self.capacity = capacity
        self.steps_left = max_steps
        self.target = len(lengths)
        self.unpacked = sum(lengths)
        self._counts = Counter(lengths)
        # Bitset of available lengths: bit n is set while an item of length n remains.
        self._stock = sum(1 << length for length in self._counts)

    def fillings(self, bins_used: int) -> Iterator[list[int]]:
        """Yield undominated completions for the largest item that keep ``target`` bins feasible."""
        largest = self._longest(self.capacity)
        self._take(largest)
        free_space = self.capacity - largest
        remaining_length = self.unpacked
        for load in range(min(free_space, remaining_length), -1, -1):
            if remaining_length - load > (self.target - bins_used - 1) * self.capacity:
                break
            for items in self._subsets(load, largest):
                if not self._dominated(items, free_space - load):
                    yield [largest, *items]
        self._put_back(largest)

    def _subsets(self, load: int, max_length: int) -> Iterator[list[int]]:
        """Yield each distinct subset of items up to ``max_length`` that sums to exactly ``load``."""
        self.steps_left -= 1
        if not load:
            yield []
            return
        items: list[int] = []
        candidate_stack = [self._next_items(load, max_length)]
        while candidate_stack and self.steps_left > 0:
            self.steps_left -= 1
            if len(items) == len(candidate_stack):
                load += items[-1]
                self._put_back(items.pop())
            length = next(candidate_stack[-1], 0)
            if not length:
                candidate_stack.pop()
                continue
            self._take(length)
            items.append(length)
            load -= length
            if load:
                candidate_stack.append(self._next_items(load, length))
            else:
                yield items

    def _next_items(self, load: int, max_length: int) -> Iterator[int]:
        """Yield lengths that fit, first those that complete the bin alone or as a balanced pair.

        This order saves the short items for the last bins, which are the hardest to fill.
        """
        counts = self._counts
        max_length = self._longest(min(load, max_length))
        if max_length == load:
            yield load
        for length in range((load + 1) // 2, max_length + 1):
            if counts.get(length) and counts.get(load - length):
                yield length
        length = max_length
        while length:
            if length < load and (2 * length < load or not counts.get(load - length)):
                yield length
            length = self._longest(length - 1)

    def _dominated(self, items: list[int], waste: int) -> bool:
        """Check whether an unpacked item could be added, or replace several items or a shorter one."""
        subset_sums, multi_item_sums = 1, 0
        for length in items:
            multi_item_sums |= (subset_sums - 1) << length
            subset_sums |= subset_sums << length
        improvements = (
            self._stock & subset_sums << gain for gain in range(1, waste + 1)
        )
        return bool(self._stock & multi_item_sums) or any(improvements)

    def _longest(self, max_length: int) -> int:
        return max((self._stock & (2 << max_length) - 1).bit_length() - 1, 0)

    def _take(self, length: int) -> None:
        self.unpacked -= length
        self._counts[length] -= 1
        if not self._counts[length]:
            self._stock ^= 1 << length

    def _put_back(self, length: int) -> None:
        self.unpacked += length
        self._counts[length] += 1
        self._stock |= 1 << length
