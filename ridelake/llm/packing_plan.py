"""Plan bin packing from a histogram of item lengths: pair the large items, then apply best-fit decreasing.

Bins with identical contents are handled as one range, so plan size and planning time depend only on the
capacity. The result is the same as applying these rules item by item to the whole corpus.
"""

from bisect import bisect_left, bisect_right, insort
from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assigns ``items`` items of one length, starting at ``first_rank``, to consecutive bins, ``per_bin`` in each."""

    length: int
    first_rank: int
    items: int
    first_bin: int
    per_bin: int
    first_offset: int


class _BinRange(NamedTuple):
    gap: int
    first_bin: int
    bins: int


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Assign every item to a bin, given the item count per length. Bins are numbered contiguously from 0.

    A bin holds at most two items longer than a third of the capacity. In descending length order, each of
    these is paired with the longest other such item that fits. Smaller items, longest first, go into the bin
    with the least free space that fits them, or into a new bin if there is none.
    """
    if not all(0 < length <= capacity for length in histogram):
        raise ValueError(f"item lengths must be from 1 to {capacity}")
    packer = _BinPacker(histogram, capacity)
    packer.match_large(
        [
            length
            for length in sorted(histogram)
            if 3 * length > capacity and histogram[length]
        ]
    )
    for length in sorted(histogram, reverse=True):
        packer.best_fit(length)
    return packer.placements


class _BinPacker:
    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.histogram = histogram
        self.capacity = capacity
        self.waiting = dict(histogram)
        self.runs: list[_BinRange] = []
        self.placements: list[Placement] = []
        self.n_bins = 0

    def match_large(self, lengths: list[int]) -> None:
        while lengths:
            longest = lengths[-1]
            n_candidates = len(lengths) - (self.waiting[longest] == 1)
            n_fitting = bisect_right(lengths, self.capacity - longest, hi=n_candidates)
            contents = [longest, lengths[n_fitting - 1]] if n_fitting else [longest]
            bin_range = self._open(
                min(
                    self.waiting[length] // contents.count(length)
                    for length in contents
                )
            )
            for length in contents:
                bin_range = self._put(bin_range, length, per_bin=1)
                if not self.waiting[length]:
                    lengths.remove(length)
            insort(self.runs, bin_range)

    def best_fit(self, length: int) -> None:
        while n_remaining := self.waiting[length]:
            index = bisect_left(self.runs, length, key=lambda bin_range: bin_range.gap)
            best_range = self.runs.pop(index) if index < len(self.runs) else None
            # Once a bin receives an item, it remains the best fit until no more items of this length fit.
            per_bin = min(
                (best_range.gap if best_range else self.capacity) // length, n_remaining
            )
            bins_needed = n_remaining // per_bin
            bin_range = best_range or self._open(bins_needed)
            if bin_range.bins > bins_needed:
                insort(
                    self.runs,
                    _BinRange(
                        bin_range.gap,
                        bin_range.first_bin + bins_needed,
                        bin_range.bins - bins_needed,
                    ),
                )
                bin_range = bin_range._replace(bins=bins_needed)
            insort(self.runs, self._put(bin_range, length, per_bin))

    def _open(self, n_new_bins: int) -> _BinRange:
        self.n_bins += n_new_bins
        return _BinRange(self.capacity, self.n_bins - n_new_bins, n_new_bins)

    def _put(self, bin_range: _BinRange, length: int, per_bin: int) -> _BinRange:
        first_rank = self.histogram[length] - self.waiting[length]
        n_items = bin_range.bins * per_bin
        self.placements.append(
            Placement(
                length,
                first_rank,
                n_items,
                bin_range.first_bin,
                per_bin,
                self.capacity - bin_range.gap,
            )
        )
        self.waiting[length] -= n_items
        return bin_range._replace(gap=bin_range.gap - length * per_bin)
