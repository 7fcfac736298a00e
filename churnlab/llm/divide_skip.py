"""T-occurrence search over inverted lists using DivideSkip (Li, Lu and Lu, 2008)."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from churnlab.llm.hashing import is_run_start

# The paper's coefficient for the cost of probing a list relative to merging it.
PROBE_COST = 0.0085


class InvertedList(NamedTuple):
    """Sorted IDs of the sets containing a token, weighted by how many tokens share this list."""

    members: list[int]
    weight: int


def inverted_lists(
    tokens: np.ndarray, set_sizes: np.ndarray
) -> list[list[InvertedList]]:
    """Return each set's inverted lists for the tokens it shares with other sets, longest first.

    ``tokens`` is the concatenation of all sets. Near-duplicates produce many identical inverted
    lists, so the lists are deduplicated and weighted by their count.
    """
    order = np.argsort(tokens, kind="stable")
    set_ids = np.repeat(np.arange(len(set_sizes)), set_sizes)[order]
    starts = np.flatnonzero(is_run_start(tokens[order]))
    ends = np.append(starts[1:], len(tokens))
    shared_idx = np.flatnonzero(ends - starts > 1)

    set_hashes = np.random.default_rng(0).integers(
        2**64, size=len(set_sizes), dtype=np.uint64
    )
    fingerprints = np.add.reduceat(set_hashes[set_ids], starts)[shared_idx]
    _, unique_idx, weights = np.unique(
        fingerprints, return_index=True, return_counts=True
    )

    unique_lists = [
        InvertedList(set_ids[starts[token_idx] : ends[token_idx]].tolist(), weight)
        for token_idx, weight in zip(shared_idx[unique_idx], weights.tolist())
    ]
    lists_by_set: list[list[InvertedList]] = [[] for _ in set_sizes]
    for entry in sorted(unique_lists, key=lambda entry: -len(entry.members)):
        for set_id in entry.members:
            lists_by_set[set_id].append(entry)
    return lists_by_set


def divide_skip(
    lists: Sequence[InvertedList], threshold: int, eligible_ids: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield ``(set_id, count)`` for each eligible set that occurs at least ``threshold`` times.

    ``eligible_ids`` must be ascending and ``lists`` sorted longest first. The longest lists, whose
    total weight stays below the threshold, are excluded from the merge. The remaining lists are
    merged to generate candidates, and only those are looked up in the long lists.
    """
    if not lists:
        return
    max_long_weight = min(
        threshold - 1, threshold / (PROBE_COST * math.log2(len(lists[0].members)) + 1)
    )
    num_long = long_weight = 0
    while (
        num_long < len(lists)
        and long_weight + lists[num_long].weight <= max_long_weight
    ):
        long_weight += lists[num_long].weight
        num_long += 1

    # Probe shorter lists first, since they are more likely to prune a candidate.
    probe_lists = lists[:num_long][::-1]
    for candidate, count in _merge_skip(
        lists[num_long:], threshold - long_weight, eligible_ids
    ):
        upper_bound = count + long_weight
        for members, weight in probe_lists:
            pos = bisect_left(members, candidate)
            if pos == len(members) or members[pos] != candidate:
                upper_bound -= weight
                if upper_bound < threshold:
                    break
        else:
            yield candidate, upper_bound


def _merge_skip(
    lists: Sequence[InvertedList], threshold: int, eligible_ids: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Merge the lists with a min-heap, skipping sets that cannot reach the threshold."""
    heap = [(members[0], list_idx) for list_idx, (members, _) in enumerate(lists)]
    heapq.heapify(heap)
    while heap:
        # IDs below ``pivot_id`` can be skipped: the total weight of the lists that could contain
        # them is below the threshold.
        popped, weight, min_id = [], 0, heap[0][0]
        while heap and (weight < threshold or heap[0][0] == min_id):
            pivot_id, list_idx = heapq.heappop(heap)
            popped.append((pivot_id, list_idx))
            weight += lists[list_idx].weight
        pos = bisect_left(eligible_ids, pivot_id)
        if weight < threshold or pos == len(eligible_ids):
            return
        target_id = eligible_ids[pos]
        if target_id == min_id:
            yield target_id, weight
            target_id += 1
        for current_id, list_idx in popped:
            members = lists[list_idx].members
            pos = bisect_left(members, max(current_id, target_id))
            if pos < len(members):
                heapq.heappush(heap, (members[pos], list_idx))
