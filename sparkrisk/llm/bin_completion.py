"""Bin packing of the items within a single task, using bin completion (Korf, 2002).

Best-fit decreasing provides the initial incumbent. The search then fills one bin at a time, starting from the largest
remaining item and branching over its undominated completions, fullest first. Improving on the incumbent puts an upper
bound on the total wasted space, and branches that exceed it are pruned.

Lengths are small integers, so sets of lengths and of subset sums are stored as integer bitsets.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np

Bin = tuple[int, ...]


def pack_lengths(lengths: Sequence[int], capacity: int, max_steps: int) -> list[Bin]:
    """Pack all lengths, each between 1 and ``capacity``, into bins.

    The packing is optimal if the search finishes within ``max_steps``. Otherwise it is the best one found, and never
    worse than best-fit decreasing.
    """
    incumbent, min_bins = best_fit_decreasing(lengths, capacity), lower_bound(
        lengths, capacity
    )
    remaining = _RemainingLengths(lengths, capacity, max_steps)
    total = sum(lengths)

    def generate_candidate_bins(wasted: int) -> Iterator[tuple[Bin, int]]:
        largest = remaining.present.bit_length() - 1
        remaining.change(largest, -1)
        for items, waste in remaining.completions(
            capacity - largest, (len(incumbent) - 1) * capacity - total - wasted
        ):
            yield (largest, *items), wasted + waste
        remaining.change(largest, +1)

    path, branches = [], [generate_candidate_bins(0)]
    while branches and len(incumbent) > min_bins and remaining.steps_left > 0:
        del path[len(branches) - 1 :]
        candidate_bin, wasted = next(branches[-1], (None, 0))
        if candidate_bin is None:
            branches.pop()
        elif remaining.present:
            path.append(candidate_bin)
            branches.append(generate_candidate_bins(wasted))
        elif len(path) + 1 < len(incumbent):
            incumbent = [*path, candidate_bin]
    return incumbent


def best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each length, in descending order, to the fullest bin that can hold it."""
    bins = []
    bins_by_residual = defaultdict(list)
    residual_mask = 0
    for length in sorted(lengths, reverse=True):
        if feasible_mask := residual_mask >> length:
            residual = length + (feasible_mask & -feasible_mask).bit_length() - 1
            target_bin = bins_by_residual[residual].pop()
            if not bins_by_residual[residual]:
                residual_mask ^= 1 << residual
        else:
            residual, target_bin = capacity, []
            bins.append(target_bin)
        target_bin.append(length)
        bins_by_residual[residual - length].append(target_bin)
        residual_mask |= 1 << residual - length
    return list(map(tuple, bins))


def lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the number of bins.

    The bound counts the residual capacity next to items larger than half a bin that smaller items cannot fill.
    """
    counts = np.bincount(np.asarray(lengths, np.int64), minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    residuals = sizes[: (capacity + 1) // 2]
    min_waste = np.cumsum(
        residuals * (counts[capacity - residuals] - counts[residuals])
    ).max()
    return int(-(-(counts @ sizes + min_waste) // capacity))


class _RemainingLengths:
    """Multiset of unpacked lengths. A completion's lengths are temporarily removed while it is being yielded."""

    def __init__(self, lengths: Sequence[int], capacity: int, max_steps: int):
        self._counts = [0] * (capacity + 1)
        self.present = 0
        self.steps_left = max_steps
        for length in lengths:
            self.change(length, +1)

    def change(self, length: int, delta: int) -> None:
        was_present = self._counts[length] > 0
        self._counts[length] += delta
        if was_present != (self._counts[length] > 0):
            self.present ^= 1 << length

    def completions(self, residual: int, max_waste: int) -> Iterator[tuple[Bin, int]]:
        """Yield each undominated completion of the residual capacity with its waste, up to ``max_waste``."""
        self.steps_left -= 1
        if max_waste < 0:
            return
        if self._counts[residual]:
            # A single item that fits exactly dominates every other completion.
            self.change(residual, -1)
            yield (residual,), 0
            self.change(residual, +1)
            return
        lengths, sums = self._subset_sums(residual)
        for waste in range(min(residual, max_waste) + 1):
            if sums[-1] >> residual - waste & 1:
                for completion in self._fillings(
                    residual - waste, lengths, sums, len(lengths)
                ):
                    if not self._is_dominated(completion, waste):
                        yield completion, waste

    def _subset_sums(self, residual: int) -> tuple[list[int], list[int]]:
        """Return the lengths that fit, in ascending order, and a bitset of reachable sums for each prefix of them."""
        lengths = [length for length in range(1, residual + 1) if self._counts[length]]
        sums, capacity_mask = [1], (2 << residual) - 1
        for length in lengths:
            reachable = sums[-1]
            for _ in range(min(self._counts[length], residual // length)):
                reachable |= reachable << length
            sums.append(reachable & capacity_mask)
        self.steps_left -= len(lengths)
        return lengths, sums

    def _fillings(
        self, target: int, lengths: list[int], sums: list[int], n_usable: int
    ) -> Iterator[Bin]:
        """Yield combinations of the first ``n_usable`` lengths that sum to ``target``, longest items first."""
        if target == 0:
            yield ()
            return
        for index in reversed(range(bisect_right(lengths, target, hi=n_usable))):
            self.steps_left -= 1
            if self.steps_left <= 0 or not sums[index + 1] >> target & 1:
                return
            length = lengths[index]
            for copies in range(min(self._counts[length], target // length), 0, -1):
                if sums[index] >> target - copies * length & 1:
                    self.change(length, -copies)
                    for rest in self._fillings(
                        target - copies * length, lengths, sums, index
                    ):
                        yield (length,) * copies + rest
                    self.change(length, +copies)

    def _is_dominated(self, completion: Bin, waste: int) -> bool:
        """Return whether an unpacked item fits alongside the completion, or in place of a subset of no greater sum."""
        subset_sums = multi_item_sums = 0
        for length in completion:
            multi_item_sums |= subset_sums << length
            subset_sums |= (subset_sums | 1) << length
        equal_mask = multi_item_sums
        larger_mask = (subset_sums | 1) << 1
        covered = 1
        while covered < waste:
            larger_mask |= larger_mask << min(covered, waste - covered)
            covered *= 2
        return bool(self.present & (equal_mask | larger_mask if waste else equal_mask))
