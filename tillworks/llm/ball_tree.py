"""Exact batched maximum inner product search using branch and bound.

For a query ``q``, the score of any point within ``radius`` of ``centre`` is bounded above by
``q . centre + |q| * radius`` (Ram and Gray, "Maximum Inner-Product Search using Cone Trees", 2012).
"""

import heapq
from dataclasses import dataclass

import numpy as np

from tillworks.llm.arrays import TopKAccumulator

NO_SCORE = np.int64(np.iinfo(np.int64).min + 1)

_LEAF_SIZE = 128
_EXACT_IN_DOUBLES, _EXACT_IN_LONGS = 2**52, 2**62
# Bounds are computed in float64. This relative tolerance exceeds their rounding error.
_BOUND_TOLERANCE = 1e-9


@dataclass(frozen=True)
class _Ball:
    points: slice
    centre: np.ndarray
    radius: float
    halves: tuple["_Ball", ...]


class BallTree:
    """Ball tree over integer points. Each node is split along its direction of greatest spread."""

    def __init__(self, points: np.ndarray, leaf_points: int = _LEAF_SIZE) -> None:
        self._points = points.astype(np.float64)
        self._order = np.arange(len(points))
        self._leaf_points = leaf_points
        self._largest_norm = np.linalg.norm(self._points, axis=1).max()
        self._root = self._grow(0, len(points))
        self.products_computed = 0

    def search(
        self, queries: np.ndarray, k: int, floors: np.ndarray, own: np.ndarray
    ) -> TopKAccumulator:
        """Return the top ``k`` point indices for each query, breaking ties by lowest index.

        For each query, ``floors`` gives the minimum score to accept (the kth score from another
        search) and ``own`` gives a point index to exclude. Nodes are visited best-first by upper
        bound, and only for the queries whose results they can still improve.
        """
        queries = queries.astype(np.float64)
        norms = np.linalg.norm(queries, axis=1)
        fits_float64 = norms.max() * self._largest_norm < _EXACT_IN_DOUBLES
        top_k = TopKAccumulator(len(queries), k, NO_SCORE)
        heap = [
            (0.0, 0, self._root, np.arange(len(queries)), np.full(len(queries), np.inf))
        ]
        while heap:
            *_, node, query_ids, bounds = heapq.heappop(heap)
            query_ids = query_ids[
                bounds >= np.maximum(top_k.kth_scores[query_ids], floors[query_ids])
            ]
            if len(query_ids) == 0:
                continue
            vectors = queries[query_ids]
            for child in node.halves:
                bounds = vectors @ child.centre + norms[query_ids] * child.radius
                heapq.heappush(
                    heap, (-bounds.max(), child.points.start, child, query_ids, bounds)
                )
            if not node.halves:
                point_ids = self._order[node.points]
                points = self._points[point_ids]
                scores = (
                    vectors @ points.T
                    if fits_float64
                    else _exact_dot_products(vectors, points)
                )
                scores = scores.astype(np.int64)
                is_excluded = (point_ids == own[query_ids, None]) | (
                    scores < floors[query_ids, None]
                )
                scores[is_excluded] = NO_SCORE
                top_k.offer(query_ids, scores, point_ids)
                self.products_computed += scores.size
        return top_k

    def _grow(self, start: int, stop: int) -> _Ball:
        points = self._points[self._order[start:stop]]
        centre = points.mean(axis=0)
        distances = np.linalg.norm(points - centre, axis=1)
        children = ()
        if len(points) > self._leaf_points:
            pivot_a = points[distances.argmax()]
            pivot_b = points[np.linalg.norm(points - pivot_a, axis=1).argmax()]
            projection_order = np.argsort(points @ (pivot_a - pivot_b), kind="stable")
            self._order[start:stop] = self._order[start:stop][projection_order]
            middle = (start + stop) // 2
            children = self._grow(start, middle), self._grow(middle, stop)
        radius = distances.max() + _BOUND_TOLERANCE * self._largest_norm
        return _Ball(slice(start, stop), centre, radius, children)


def _exact_dot_products(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Compute exact dot products for integers of any size, with `NO_SCORE` on int64 overflow."""
    limit = _EXACT_IN_LONGS
    left, right = (
        matrix.clip(-limit, limit).astype(np.int64) for matrix in (queries, points)
    )
    scores = left @ right.T
    may_overflow = np.abs(queries) @ np.abs(points).T >= limit
    to_python_int = np.frompyfunc(int, 1, 1)
    rows, columns = (np.flatnonzero(may_overflow.any(axis=axis)) for axis in (1, 0))
    exact_scores = to_python_int(queries[rows]) @ to_python_int(points[columns]).T
    fits_int64 = (exact_scores > int(NO_SCORE)) & (exact_scores < 2**63)
    scores[np.ix_(rows, columns)] = np.where(fits_int64, exact_scores, NO_SCORE)
    return scores
