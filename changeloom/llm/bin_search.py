"""Bin packing for one shard of items: best-fit decreasing, then swap-based local search.

A swap between two bins is accepted if it increases the sum of their squared loads. This
objective fills up heavier bins and drains lighter ones, which are dropped once empty.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, insort
from itertools import combinations

import numpy as np


def best_fit_decreasing(sizes: list[int], capacity: int) -> list[list[int]]:
    """Return bins of item indices, placing each item, largest first, in the tightest-fitting bin."""
    bins: list[list[int]] = []
    free_space: list[tuple[int, int]] = []
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        pos = bisect_left(free_space, (sizes[item], 0))
        remaining, bin_id = (
            free_space.pop(pos) if pos < len(free_space) else (capacity, len(bins))
        )
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)
        insort(free_space, (remaining - sizes[item], bin_id))
    return bins


class SwapSearch:
    """Local search that runs until no swap improves the packing or the bin count is at its minimum.

    The swap candidates (offers) of an underfull bin are its subsets of zero, one or two items.
    Bins are processed lightest first, and each picks the swap that improves the objective most:
    a move, a one-for-one swap, or a two-for-one swap in either direction.
    """

    def __init__(self, sizes: list[int], capacity: int, bins: list[list[int]]):
        self._sizes, self._capacity = sizes, capacity
        self._bins = [list(items) for items in bins]
        self._fills = np.array(
            [sum(sizes[item] for item in items) for items in bins], np.int64
        )
        self._offers = np.empty((3, 0), np.int64)

    def improved(self) -> list[list[int]]:
        num_large_items = sum(2 * size > self._capacity for size in self._sizes)
        min_bins = max(-(-sum(self._sizes) // self._capacity), num_large_items)
        while np.count_nonzero(self._fills) > min_bins and self._sweep(min_bins):
            pass
        return [items for items in self._bins if items]

    def _sweep(self, min_bins: int) -> bool:
        """Try to reduce the load of each underfull bin, and return whether any swap was made."""
        underfull = [
            bin_id for bin_id in range(len(self._bins)) if self._is_underfull(bin_id)
        ]
        self._offers = self._offers_of(underfull)
        queue = sorted((self._fills[bin_id], bin_id) for bin_id in underfull)
        changed = False
        while queue and np.count_nonzero(self._fills) > min_bins:
            load, source = heapq.heappop(queue)
            if (
                load == self._fills[source]
                and (target := self._exchange(source)) is not None
            ):
                changed = True
                open_bins = list(filter(self._is_underfull, (source, target)))
                others = self._offers[
                    :, (self._offers[0] != source) & (self._offers[0] != target)
                ]
                self._offers = np.concatenate(
                    [others, self._offers_of(open_bins)], axis=1
                )
                for bin_id in open_bins:
                    heapq.heappush(queue, (self._fills[bin_id], bin_id))
        return changed

    def _exchange(self, source: int) -> int | None:
        """Apply the best swap that reduces the load of ``source``; return the target bin or None."""
        subsets = self._bundles(source)
        # Largest subset size within each size limit: row 0 allows up to two items, row 1 only one.
        max_subset_size = np.zeros((2, self._capacity + 1), np.int64)
        for size, items in subsets.items():
            max_subset_size[: 3 - len(items), size] = size
        np.maximum.accumulate(max_subset_size, axis=1, out=max_subset_size)

        targets, in_sizes, is_pair = self._offers
        loads = self._fills[targets]
        out_sizes = max_subset_size[is_pair, in_sizes + self._capacity - loads]
        deltas = np.maximum(out_sizes - in_sizes, 0) * (targets != source)
        gains = deltas * (loads + deltas - self._fills[source])
        if gains[best := gains.argmax()] <= 0:
            return None
        target = int(targets[best])
        outgoing = subsets[out_sizes[best]]
        incoming = self._bundles(target)[in_sizes[best]]
        for bin_id, removed, added in (
            (source, outgoing, incoming),
            (target, incoming, outgoing),
        ):
            self._bins[bin_id] = [
                item for item in self._bins[bin_id] if item not in removed
            ]
            self._bins[bin_id] += added
        self._fills[[source, target]] += [-deltas[best], deltas[best]]
        return target

    def _is_underfull(self, bin_id: int) -> bool:
        return 0 < self._fills[bin_id] < self._capacity

    def _bundles(self, bin_id: int) -> dict[int, tuple[int, ...]]:
        """Map each total size of up to two items in a bin to the smallest subset with that total."""
        by_size: dict[int, list[int]] = {}
        for item in self._bins[bin_id]:
            by_size.setdefault(self._sizes[item], []).append(item)
        items = [
            item for same_size_items in by_size.values() for item in same_size_items[:2]
        ]
        return {
            sum(self._sizes[item] for item in subset): subset
            for count in (2, 1, 0)
            for subset in combinations(items, count)
        }

    def _offers_of(self, bin_ids: list[int]) -> np.ndarray:
        """Return swap candidates as a 3 x N array of bin index, subset size and is-pair flag."""
        candidates = [
            (bin_id, size, len(items) == 2)
            for bin_id in bin_ids
            for size, items in self._bundles(bin_id).items()
        ]
        return np.array(candidates, np.int64).reshape(-1, 3).T.copy()
