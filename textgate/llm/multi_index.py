"""Exact inner product search with an inverted multi-index (Babenko and Lempitsky, CVPR 2012).

Vectors are split into two subvectors, each with its own codebook, and assigned to the *cell* given by their nearest
codeword in each. A codeword's radius is the distance to its farthest assigned subvector, so a query subvector scores
at most ``dot(query, codeword) + norm(query) * radius`` against any of them. The multi-sequence algorithm yields cells
in descending order of the sum of the two upper bounds. A query terminates early once that sum proves that no unseen
row could enter the top k of any of its score windows.
"""

from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np

from textgate.llm.blocks import counts_to_offsets, run_start_mask

# Sentinel limits for a score window that is unbounded below or above.
LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

_LLOYD_STEPS = 8

# Pad upper bounds by this fraction of the maximum possible score so that floating-point error cannot invalidate them.
_ROUNDING = 1e-9

# Batch sizes: queries searched together, rows scored at a time, and hits buffered between top-k updates.
_QUERIES_AT_ONCE = 1024
_ROWS_AT_ONCE = 256
_HITS_AT_ONCE = 1 << 16


class Rows(NamedTuple):
    """Integer vectors, one per row, with their ids and integer-encoded labels."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray

    def take(self, places: np.ndarray | slice) -> "Rows":
        """Return the rows at the given indices."""
        return Rows(*(column[places] for column in self))


class Codebooks:
    """One codebook of at most ``size`` codewords for each half of the dimensions, fitted to a sample with k-means."""

    def __init__(self, sample: np.ndarray, size: int):
        self.halves = [
            _k_means(subvectors, size) for subvectors in _split_subvectors(sample)
        ]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cell id of each vector."""
        first_codes, second_codes = map(
            _nearest_codeword, _split_subvectors(vectors), self.halves
        )
        return first_codes * len(self.halves[1]) + second_codes


class MultiIndex:
    """An index that stores rows sorted by cell, along with each codeword's radius over those rows."""

    def __init__(self, codebooks: Codebooks, rows: Rows, cells: np.ndarray):
        self._codebooks = codebooks.halves
        self._rows = rows.take(np.lexsort((rows.ids, cells)))
        self._bounds = counts_to_offsets(
            np.bincount(
                cells, minlength=len(self._codebooks[0]) * len(self._codebooks[1])
            )
        )
        self._longest = np.linalg.norm(rows.vectors, axis=1).max(initial=0)
        self._radii = [np.zeros(len(codebook)) for codebook in self._codebooks]
        all_codes = np.divmod(cells, len(self._codebooks[1]))
        for radii, codebook, codes, subvectors in zip(
            self._radii, self._codebooks, all_codes, _split_subvectors(rows.vectors)
        ):
            np.maximum.at(
                radii, codes, np.linalg.norm(subvectors - codebook[codes], axis=1)
            )
        self.rows_scored = 0

    def search(
        self,
        queries: Rows,
        lows: np.ndarray,
        highs: np.ndarray,
        k: int,
        same_label: bool,
    ) -> np.ndarray:
        """Return the top ``k`` hits per score window as three array rows: window, id and score.

        ``lows`` and ``highs`` are the inclusive score limits of each window of each query, and windows are numbered in
        row-major order. Ties go to the smaller id. A query matches rows with its own label if ``same_label`` is set,
        and rows with any other label otherwise. It never matches its own id.
        """
        results = [np.zeros((3, 0), np.int64)]
        for start in range(0, len(lows), _QUERIES_AT_ONCE):
            batch = slice(start, start + _QUERIES_AT_ONCE)
            top_k = _Best(lows[batch], highs[batch], k)
            self._fill(top_k, queries.take(batch), same_label)
            results.append(top_k.hits + [[start * lows.shape[1]], [0], [0]])
        return np.concatenate(results, axis=1)

    def _fill(self, top_k: "_Best", queries: Rows, same_label: bool) -> None:
        """Probe each query's cells in rounds of doubling size, scoring queries that probe the same cell together."""
        cell_iters = {
            query: multi_sequence(*bounds)
            for query, bounds in enumerate(zip(*self._half_bounds(queries)))
        }
        n_probes = 4
        while cell_iters:
            thresholds, query_indices, cells = top_k.floors().tolist(), [], []
            for query, cell_iter in list(cell_iters.items()):
                candidate_cells = [
                    cell
                    for bound, cell in islice(cell_iter, n_probes)
                    if bound >= thresholds[query]
                ]
                query_indices += [query] * len(candidate_cells)
                cells += candidate_cells
                if len(candidate_cells) < n_probes:
                    del cell_iters[query]
            order = np.argsort(cells, kind="stable")
            query_indices = np.array(query_indices, int)[order]
            cells = np.array(cells, int)[order]
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(cells)), len(cells)]
            ):
                self._visit(
                    cells[start], query_indices[start:end], queries, top_k, same_label
                )
            top_k.rank()
            n_probes *= 2

    def _half_bounds(self, queries: Rows) -> Iterator[np.ndarray]:
        for subvectors, codebook, radii in zip(
            _split_subvectors(queries.vectors), self._codebooks, self._radii
        ):
            padded_radii = radii + _ROUNDING * (
                radii + np.linalg.norm(codebook, axis=1)
            )
            yield subvectors @ codebook.T + np.outer(
                np.linalg.norm(subvectors, axis=1), padded_radii
            )

    def _visit(
        self,
        cell: int,
        query_indices: np.ndarray,
        queries: Rows,
        top_k: "_Best",
        same_label: bool,
    ) -> None:
        probes = queries.take(query_indices)
        # Floating-point arithmetic is much faster, and is exact as long as no sum can reach 2 ** 53.
        exact_dtype = (
            float
            if np.linalg.norm(probes.vectors) * self._longest < 2**52
            else np.int64
        )
        for start in range(self._bounds[cell], self._bounds[cell + 1], _ROWS_AT_ONCE):
            rows = self._rows.take(
                slice(start, min(start + _ROWS_AT_ONCE, self._bounds[cell + 1]))
            )
            scores = (
                probes.vectors.astype(exact_dtype) @ rows.vectors.astype(exact_dtype).T
            ).astype(np.int64)
            self.rows_scored += scores.size
            probe_idx, row_idx = np.nonzero(
                scores >= top_k.floors()[query_indices, None]
            )
            is_eligible = (
                (probes.labels[probe_idx] == rows.labels[row_idx]) == same_label
            ) & (probes.ids[probe_idx] != rows.ids[row_idx])
            probe_idx = probe_idx[is_eligible]
            row_idx = row_idx[is_eligible]
            top_k.offer(
                query_indices[probe_idx], rows.ids[row_idx], scores[probe_idx, row_idx]
            )


def multi_sequence(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[float, int]]:
    """Yield all pairwise sums of ``first`` and ``second`` in descending order, each with the pair's row-major index."""
    rows = np.argsort(-first)
    columns = np.argsort(-second)
    row_costs = (-first[rows]).tolist()
    column_costs = (-second[columns]).tolist()
    rows = (rows * len(second)).tolist()
    columns = columns.tolist()
    heap = [(row_costs[0] + column_costs[0], 0, 0)]
    while heap:
        cost, row, column = heappop(heap)
        yield -cost, rows[row] + columns[column]
        if column + 1 < len(columns):
            heappush(heap, (row_costs[row] + column_costs[column + 1], row, column + 1))
        if column == 0 and row + 1 < len(rows):
            heappush(heap, (row_costs[row + 1] + column_costs[0], row + 1, 0))


class _Best:
    """Tracks the top-k ``hits`` of each window, and the score and id that a new row must beat to be included."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, k: int):
        self.hits = np.zeros((3, 0), np.int64)
        self._offered = []
        self._held = 0
        self._highs, self._wanted = highs, k
        self._last_scores = lows.copy()
        self._last_ids = np.full(lows.shape, HIGHEST)
        self._floors = lows.min(axis=1)

    def floors(self) -> np.ndarray:
        """Return, for each query, the minimum score that could still enter one of its windows."""
        return self._floors

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Buffer each scored row as a candidate for every window of its query that it qualifies for."""
        cutoffs = self._last_scores[query_indices]
        score = scores[:, None]
        beats_cutoff = (score > cutoffs) | (score == cutoffs) & (
            ids[:, None] <= self._last_ids[query_indices]
        )
        accepted, windows = np.nonzero(
            beats_cutoff & (score <= self._highs[query_indices])
        )
        self._offered.append(
            np.array(
                [
                    query_indices[accepted] * cutoffs.shape[1] + windows,
                    ids[accepted],
                    scores[accepted],
                ]
            )
        )
        self._held += len(accepted)
        if self._held > _HITS_AT_ONCE:
            self.rank()

    def rank(self) -> None:
        """Merge the buffered candidates into the top k, and raise the cutoff of each full window."""
        windows, ids, scores = hits = np.concatenate(
            [self.hits, *self._offered], axis=1
        )
        hits = hits[:, np.lexsort((ids, -scores, windows))]
        ranks = np.arange(1, len(windows) + 1) - np.searchsorted(hits[0], hits[0])
        self.hits, self._offered, self._held = hits[:, ranks <= self._wanted], [], 0
        full_windows, last_ids, last_scores = hits[:, ranks == self._wanted]
        self._last_scores.flat[full_windows], self._last_ids.flat[full_windows] = (
            last_scores,
            last_ids,
        )
        self._floors = self._last_scores.min(axis=1)


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors.astype(float), 2, axis=1)


def _nearest_codeword(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return np.argmax(points @ codebook.T - (codebook**2).sum(axis=1) / 2, axis=1)


def _k_means(points: np.ndarray, size: int) -> np.ndarray:
    """Fit a codebook with Lloyd's algorithm, using farthest-point initialization to keep the radii small."""
    seeds = []
    distances = np.full(len(points), np.inf)
    while len(seeds) < size and distances.max() > 0:
        seeds.append(points[distances.argmax()])
        distances = np.minimum(distances, ((points - seeds[-1]) ** 2).sum(axis=1))
    codebook = np.array(seeds)
    for _ in range(_LLOYD_STEPS):
        assignments = (
            _nearest_codeword(points, codebook) == np.arange(len(codebook))[:, None]
        )
        assignments = assignments[assignments.any(axis=1)]
        codebook = assignments @ points / assignments.sum(axis=1, keepdims=True)
    return codebook
