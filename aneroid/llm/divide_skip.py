"""DivideSkip T-occurrence search (Li, Lu and Lu, ICDE 2008): find the sets in at least T of a query's posting lists.

The longest posting lists are excluded from the merge. The rest are merged with a heap, skipping IDs that cannot reach
the threshold, and each remaining candidate is looked up in the long lists by binary search.
"""

import heapq
import math
from bisect import bisect_left
from itertools import pairwise

import numpy as np

from aneroid.llm.arrays import (
    find,
    group_hashes,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)

# The paper's coefficient for probe cost relative to merge cost. Determines how many lists are treated as long.
_PROBE_COST = 0.0085
_PROBE_BATCH_SIZE = 1 << 20


class InvertedIndex:
    """Maps each hash to the sorted IDs of the sets that contain it. Set n is `hashes[offsets[n]:offsets[n + 1]]`."""

    def __init__(self, hashes: np.ndarray, offsets: np.ndarray) -> None:
        terms = group_hashes(hashes)
        self._terms = terms.keys
        self._sets = len(offsets) - 1
        # Tag each entry with its posting list, so one sorted array stores all lists and probes can be vectorized.
        self._entries = (
            offsets_to_segment_ids(terms.offsets) * self._sets
            + offsets_to_segment_ids(offsets)[terms.order]
        )

    def search(
        self, query: np.ndarray, min_occurrences: int, id_range: range
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and match counts of sets in `id_range` containing at least `min_occurrences` query hashes."""
        tags = self._tags(np.sort(query))
        starts, ends = (
            np.searchsorted(self._entries, tags + bound)
            for bound in (id_range.start, id_range.stop)
        )
        lengths = ends - starts
        by_length = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        if len(by_length) < min_occurrences:
            return np.empty(0, np.int64), np.empty(0, np.int64)

        num_long = min(
            int(min_occurrences / (_PROBE_COST * math.log2(lengths.max()) + 1)),
            min_occurrences - 1,
        )
        long_indices = np.sort(by_length[:num_long])
        short_indices = by_length[num_long:]
        set_ids = (
            self._entries[concat_ranges(starts[short_indices], lengths[short_indices])]
            % self._sets
        ).tolist()
        short_lists = [
            set_ids[start:end]
            for start, end in pairwise(
                lengths_to_offsets(lengths[short_indices]).tolist()
            )
        ]
        candidates, counts = (
            np.array(merge_skip(short_lists, min_occurrences - num_long), np.int64)
            .reshape(-1, 2)
            .T
        )

        for tag_batch in np.array_split(
            tags[long_indices],
            len(long_indices) * len(candidates) // _PROBE_BATCH_SIZE + 1,
        ):
            counts += self._probe(tag_batch, candidates).sum(axis=0)
        return candidates[counts >= min_occurrences], counts[counts >= min_occurrences]

    def first_held(self, hashes: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Return the index in `hashes` of the first hash each set contains. Each set must contain at least one."""
        return self._probe(self._tags(hashes), set_ids).argmax(axis=0)

    def _tags(self, hashes: np.ndarray) -> np.ndarray:
        """Return the posting list tag for each hash. Unknown hashes get a negative tag that matches no entries."""
        return find(self._terms, hashes) * self._sets

    def _probe(self, tags: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        return find(self._entries, tags[:, None] + set_ids) >= 0


def merge_skip(
    posting_lists: list[list[int]], min_occurrences: int
) -> list[tuple[int, int]]:
    """Return (ID, count) for each ID that appears in at least `min_occurrences` of the ascending posting lists."""
    heap = [
        (postings[0], list_idx)
        for list_idx, postings in enumerate(posting_lists)
        if postings
    ]
    heapq.heapify(heap)
    matches = []
    while len(heap) >= min_occurrences:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heapq.heappop(heap)[1])
        if len(popped) >= min_occurrences:
            matches.append((min_id, len(popped)))
            skip_to = min_id + 1
        else:
            # Pop T - 1 lists in total. IDs below the next heap minimum occur only in those, so they cannot reach T.
            popped += [
                heapq.heappop(heap)[1] for _ in range(min_occurrences - 1 - len(popped))
            ]
            skip_to = heap[0][0]
        for list_idx in popped:
            postings = posting_lists[list_idx]
            if postings[-1] >= skip_to:
                heapq.heappush(
                    heap, (postings[bisect_left(postings, skip_to)], list_idx)
                )
    return matches
