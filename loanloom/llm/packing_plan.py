"""Bin packing over a length histogram, using large-item matching and best-fit decreasing.

Equal-length items are interchangeable, so identically filled bins are handled as a single range.
Running time and plan size depend on the capacity, not on the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Bin assignment for items of one length with zero-based ranks in [first_rank, end_rank).

    Items fill consecutive bins from ``first_bin``, ``per_bin`` each, starting at ``first_offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_bin: int
    per_bin: int
    first_offset: int


class _BinRange(NamedTuple):
    """Consecutive bins that all have the same free space."""

    gap: int
    first: int
    number: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign ``histogram[length]`` items of each length to bins numbered consecutively from 0.

    A bin holds at most two items larger than a third of the capacity, so the largest remaining
    one is paired with the largest that still fits. Smaller items are then placed by best-fit
    decreasing.
    """
    packer = _Packer(histogram, capacity)
    lengths = sorted(histogram, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]
    for length in large_lengths:
        packer.match(
            length, [other for other in large_lengths if length + other <= capacity]
        )
    for length in lengths[len(large_lengths) :]:
        packer.best_fit(length)
    return packer.placements


class _Packer:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._capacity = capacity
        self._unplaced = Counter(histogram)
        self._open: list[_BinRange] = []
        self._bins_used = 0

    def match(self, length: int, candidate_lengths: list[int]) -> None:
        for other in candidate_lengths:
            min_count = min(self._unplaced[length], self._unplaced[other])
            if num_pairs := min_count // 2 if other == length else min_count:
                insort(
                    self._open,
                    self._fill(self._fill(self._new_bins(num_pairs), length), other),
                )
        if num_unpaired := self._unplaced[length]:
            insort(self._open, self._fill(self._new_bins(num_unpaired), length))

    def best_fit(self, length: int) -> None:
        while unplaced := self._unplaced[length]:
            best_index = bisect_left(self._open, (length,))
            fits = best_index < len(self._open)
            free_space = self._open[best_index].gap if fits else self._capacity
            # The chosen bin remains the best fit for this length until it runs out of space.
            per_bin = min(unplaced, free_space // length)
            num_bins = unplaced // per_bin
            bins = (
                self._take_open(best_index, num_bins)
                if fits
                else self._new_bins(num_bins)
            )
            insort(self._open, self._fill(bins, length, per_bin))

    def _new_bins(self, num_bins: int) -> _BinRange:
        self._bins_used += num_bins
        return _BinRange(self._capacity, self._bins_used - num_bins, num_bins)

    def _take_open(self, index: int, max_bins: int) -> _BinRange:
        free_space, first_bin, num_bins = self._open.pop(index)
        if num_bins > max_bins:
            insort(
                self._open,
                _BinRange(free_space, first_bin + max_bins, num_bins - max_bins),
            )
        return _BinRange(free_space, first_bin, min(num_bins, max_bins))

    def _fill(self, bins: _BinRange, length: int, per_bin: int = 1) -> _BinRange:
        rank = self._histogram[length] - self._unplaced[length]
        count = bins.number * per_bin
        offset = self._capacity - bins.gap
        self.placements.append(
            Placement(length, rank, rank + count, bins.first, per_bin, offset)
        )
        self._unplaced[length] -= count
        return bins._replace(gap=bins.gap - per_bin * length)
