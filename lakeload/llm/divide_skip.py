"""T-occurrence search: find the sets that share at least T elements with a query set.

Implements DivideSkip from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String
Searches" (2008).
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from heapq import heapify, heappop, heappush
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from lakeload.llm.arrays import offsets_to_parent_indices, run_offsets, run_start_mask

# The paper's estimated cost of a probe relative to a merge step. Controls how many lists are treated as long.
_PROBE_COST = 0.0085


class InvertedList(NamedTuple):
    """Sorted indices of the sets containing an element. ``weight`` is the number of elements sharing this list."""

    holders: list[int]
    weight: int

    def has(self, set_idx: int) -> bool:
        pos = bisect_left(self.holders, set_idx)
        return pos < len(self.holders) and self.holders[pos] == set_idx


def build_inverted_lists(
    elements: np.ndarray, offsets: np.ndarray
) -> list[list[InvertedList]]:
    """Build each set's inverted lists, longest first, for the elements it shares with other sets.

    Identical lists are deduplicated and weighted, so a passage shared by near-duplicates needs one list, not hundreds.
    """
    order = np.argsort(elements, kind="stable")
    postings = offsets_to_parent_indices(offsets).astype(np.int32)[order]
    buffer = postings.tobytes()
    bounds = run_offsets(run_start_mask(elements[order])) * postings.itemsize
    weights = Counter(
        buffer[start:end]
        for start, end in pairwise(bounds.tolist())
        if end - start > postings.itemsize
    )

    lists: list[list[InvertedList]] = [[] for _ in offsets[1:]]
    for packed in sorted(weights, key=len, reverse=True):
        inverted_list = InvertedList(
            np.frombuffer(packed, np.int32).tolist(), weights[packed]
        )
        for set_idx in inverted_list.holders:
            lists[set_idx].append(inverted_list)
    return lists


def divide_skip(
    lists: Sequence[InvertedList], threshold: int, candidate_mask: bytearray
) -> Iterator[tuple[int, int]]:
    """Yield (set index, total list weight) for each candidate that reaches ``threshold``, in index order.

    ``lists`` must be sorted longest first. Short lists are merged, and long lists are probed only for the sets
    found by the merge. The caller may clear entries of ``candidate_mask`` between results.
    """
    if not lists:
        return
    max_long_weight = min(
        threshold - 1, threshold / (_PROBE_COST * math.log2(len(lists[0].holders)) + 1)
    )
    long_count = long_weight = 0
    while (
        long_count < len(lists)
        and long_weight + lists[long_count].weight <= max_long_weight
    ):
        long_weight += lists[long_count].weight
        long_count += 1
    for set_idx, weight in _merge_skip(
        lists[long_count:], threshold - long_weight, candidate_mask
    ):
        weight += sum(
            inverted_list.weight
            for inverted_list in lists[:long_count]
            if inverted_list.has(set_idx)
        )
        if weight >= threshold:
            yield set_idx, weight


def _merge_skip(
    lists: Sequence[InvertedList], threshold: int, candidate_mask: bytearray
) -> Iterator[tuple[int, int]]:
    """Heap-merge the lists, skipping sets that cannot reach ``threshold`` or are not candidates."""
    heap = [
        (inverted_list.holders[0], list_idx)
        for list_idx, inverted_list in enumerate(lists)
    ]
    heapify(heap)
    while heap:
        min_set_idx = pivot = heap[0][0]
        popped, weight = [], 0
        while heap and (weight < threshold or heap[0][0] == pivot):
            pivot, list_idx = heappop(heap)
            popped.append(list_idx)
            weight += lists[list_idx].weight
        if weight < threshold:
            return
        if min_set_idx == pivot:
            if candidate_mask[pivot]:
                yield pivot, weight
            pivot += 1
        if (next_candidate := candidate_mask.find(1, pivot)) < 0:
            return
        for list_idx in popped:
            postings = lists[list_idx].holders
            if (pos := bisect_left(postings, next_candidate)) < len(postings):
                heappush(heap, (postings[pos], list_idx))
