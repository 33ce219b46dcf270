"""T-occurrence search over a task-local inverted index, using DivideSkip (Li, Lu and Lu, ICDE 2008)."""

import math
from bisect import bisect_left
from collections.abc import Sequence
from heapq import heapify, heappop, heappush

import numpy as np

# The paper's coefficient for the cost of a binary search probe relative to a merge step.
_PROBE_COST = 0.0085

# The heap merge advances through posting lists in pages of this many set IDs, counting each page in bulk.
_PAGE_SIZE = 64

# Batch sizes for probing long lists. Candidates that can no longer reach their overlap are pruned between batches.
_LIST_BATCH_SIZE = 32
_PROBE_BATCH_SIZE = 1 << 12


class InvertedIndex:
    """Maps each shingle in ``sets`` to a sorted posting list of set IDs. The lists are stored contiguously."""

    def __init__(self, sets: Sequence[np.ndarray]):
        self._size = len(sets)
        self._shingles, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._entries = np.sort(
            list_ids * self._size
            + np.repeat(np.arange(self._size), [len(shingles) for shingles in sets])
        )
        self._starts = np.searchsorted(
            self._entries, np.arange(len(self._shingles) + 1) * self._size
        )
        self._lengths = np.diff(self._starts)
        self._holders = self._entries % self._size

    def reaching(self, query: np.ndarray, min_overlaps: np.ndarray) -> np.ndarray:
        """Return each set ID ``i`` sharing at least ``min_overlaps[i]`` shingles (must be >= 1) with ``query``."""
        positions = np.searchsorted(self._shingles, query)
        list_ids = positions[self._shingles.take(positions, mode="clip") == query]
        threshold = int(min_overlaps.min())
        if len(list_ids) < threshold:
            return list_ids[:0]
        list_ids = list_ids[np.argsort(self._lengths[list_ids])]
        num_long = min(
            int(threshold / (_PROBE_COST * math.log2(self._lengths[list_ids[-1]]) + 1)),
            threshold - 1,
        )
        short_lists, long_lists = np.split(list_ids, [len(list_ids) - num_long])
        return self._probe(
            long_lists,
            *self._merge_skip(short_lists, threshold - num_long),
            min_overlaps
        )

    def _merge_skip(
        self, list_ids: np.ndarray, threshold: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the set IDs that occur in at least ``threshold`` of the given posting lists, with their counts."""
        postings = memoryview(self._holders)
        counts = np.zeros(self._size, np.int64)
        ranges = zip(
            self._starts[list_ids].tolist(), self._starts[list_ids + 1].tolist()
        )
        heap = [(postings[cursor] // _PAGE_SIZE, cursor, end) for cursor, end in ranges]
        heapify(heap)
        while len(heap) >= threshold:
            popped = [heappop(heap) for _ in range(threshold)]
            page = popped[-1][0]
            # Earlier pages occur in too few lists to meet the threshold, so lagging lists skip ahead to this page.
            should_skip = popped[0][0] < page
            while not should_skip and heap and heap[0][0] == page:
                popped.append(heappop(heap))
            consumed = []
            for _, cursor, end in popped:
                next_cursor = bisect_left(
                    postings,
                    (page if should_skip else page + 1) * _PAGE_SIZE,
                    cursor,
                    end,
                )
                consumed.append(postings[cursor:next_cursor])
                if next_cursor < end:
                    heappush(
                        heap, (postings[next_cursor] // _PAGE_SIZE, next_cursor, end)
                    )
            if not should_skip:
                np.add.at(counts, np.frombuffer(b"".join(consumed), np.int64), 1)
        candidates = np.flatnonzero(counts >= threshold)
        return candidates, counts[candidates]

    def _probe(
        self,
        list_ids: np.ndarray,
        candidates: np.ndarray,
        counts: np.ndarray,
        min_overlaps: np.ndarray,
    ) -> np.ndarray:
        """Binary search the given posting lists and return the candidates whose total count meets their minimum."""
        while True:
            is_viable = counts + len(list_ids) >= min_overlaps[candidates]
            candidates = candidates[is_viable]
            counts = counts[is_viable]
            if not len(list_ids) or not len(candidates):
                return candidates
            batch, list_ids = np.split(
                list_ids, [max(_LIST_BATCH_SIZE, _PROBE_BATCH_SIZE // len(candidates))]
            )
            keys = batch[:, None] * self._size + candidates
            counts += (
                self._entries.take(np.searchsorted(self._entries, keys), mode="clip")
                == keys
            ).sum(axis=0)
