"""Group near-duplicate embeddings with an epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity at least ``t`` are within ``epsilon = sqrt(2 - 2t)`` of each
other, as are their projections onto the leading principal axes. Distinct vectors are sorted by
cell in a grid with cell width epsilon. Two intervals of the sorted sequence are joined by splitting
them recursively until their bounding boxes are more than epsilon apart or they are small enough
for a direct matrix multiplication. Spark runs the upper levels of the recursion, and a single task
runs the levels within each block pair.

The result is exact, but pruning depends on the data: if no axis has a spread greater than epsilon,
every block pair must be compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import to_list_array
from tillworks.llm.components import UnionFind, label_components
from tillworks.llm.vectors import as_matrix, is_finite
from tillworks.llm.workers import Batches, map_batches
from tillworks.operators.joins import splittable_join, union_by_name
from tillworks.operators.ordering import running_totals
from tillworks.storage.scratch import materialize

_FAN_OUT = 16
_LEAF_ROWS = 1024
# Allows for rounding error in the projections and in the float32 products that prefilter pairs.
_DISTANCE_TOLERANCE = 1e-3


def find_near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float = 0.9, axes: int = 8, block_rows: int = 8_192
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vectors``.

    Two rows match if their double-precision cosine similarity is at least ``min_cosine``.
    ``n_links`` counts a row's direct matches, ``component_id`` is the smallest id in its connected
    component, and ``kept`` flags the row with that id. The grid has ``axes`` dimensions.

    Null, empty and zero vectors never match, nor do vectors with null or non-finite elements.
    Shorter vectors are zero-padded. Duplicate rows match each other. Rows with a null id can match
    but are never kept. Empty input produces empty output.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError(f"The cosine must be above 0 and at most 1, not {min_cosine}.")
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    is_valid = is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    valid_rows = rows.filter(is_valid)
    nodes = valid_rows.groupBy("embedding").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    matches = materialize(_similarity_join(nodes, min_cosine, axes, block_rows))
    match_counts = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    edges = matches.filter(F.isnotnull("root")).select("node", "root")
    labels = label_components(nodes.select("node", "first_id"), edges)
    n_links = (F.coalesce("partners", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    results = nodes.join(labels, "node").join(match_counts, "node", "left")
    results = results.select("embedding", n_links, "component_id")

    singleton_cols = {"n_links": F.lit(0).cast("long"), "component_id": F.col("vec_id")}
    labelled_rows = splittable_join(valid_rows, results, ["embedding"])
    is_kept = F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)).alias(
        "kept"
    )
    all_rows = union_by_name(
        [labelled_rows, rows.filter(~is_valid).withColumns(singleton_cols)]
    )
    return all_rows.select("vec_id", "n_links", "component_id", is_kept)


def find_candidate_block_pairs(
    points: DataFrame, num_blocks: int, axes: int, epsilon: float
) -> DataFrame:
    """Return block pairs ``one <= other`` whose ``point`` bounding boxes are within ``epsilon``.

    The search starts from the full range of blocks and splits only interval pairs that are still
    within ``epsilon``, so distant block pairs are never enumerated.
    """
    min_cols, max_cols = (
        [f"{prefix}_{axis}" for axis in range(axes)] for prefix in ("low", "high")
    )
    boxes = points.groupBy("block").agg(
        *(
            F.min(F.col("point")[axis]).alias(name)
            for axis, name in enumerate(min_cols)
        ),
        *(
            F.max(F.col("point")[axis]).alias(name)
            for axis, name in enumerate(max_cols)
        ),
    )
    boxes = materialize(boxes)
    merged_box = F.struct(
        *(F.min(x).alias(x) for x in min_cols), *(F.max(x).alias(x) for x in max_cols)
    )
    left_box = F.col("one_box")
    right_box = F.col("other_box")
    gaps = (
        F.greatest(
            left_box[low] - right_box[high], right_box[low] - left_box[high], F.lit(0.0)
        )
        for low, high in zip(min_cols, max_cols)
    )
    within_epsilon = sum(gap**2 for gap in gaps) <= epsilon**2

    spans = [1]
    while spans[-1] * _FAN_OUT < num_blocks:
        spans.append(spans[-1] * _FAN_OUT)
    pairs = points.sparkSession.range(1).select("id", "id").toDF("one", "other")
    for span in reversed(spans):
        intervals = boxes.groupBy(F.floor(F.col("block") / span)).agg(merged_box)
        pairs = materialize(
            pairs.repartition("one", "other")
            .withColumn("one", _explode_child_intervals("one"))
            .withColumn("other", _explode_child_intervals("other"))
            .filter(F.col("one") <= F.col("other"))
            .join(intervals.toDF("one", "one_box"), "one")
            .join(intervals.toDF("other", "other_box"), "other")
            .filter(within_epsilon)
            .select("one", "other")
        )
    return pairs


def _explode_child_intervals(interval_col: str) -> Column:
    first_child = F.col(interval_col) * _FAN_OUT
    return F.explode(F.sequence(first_child, first_child + _FAN_OUT - 1))


def _similarity_join(
    nodes: DataFrame, min_cosine: float, axes: int, block_rows: int
) -> DataFrame:
    """Return ``node`` rows with either a match count (``partners``) or an edge to a ``root``."""
    count, dim = nodes.agg(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    grid = _Grid(_compute_principal_axes(nodes, dim)[:, :axes], min_cosine)
    points = _assign_grid_blocks(
        nodes.select("node", "copies", "embedding"), grid, block_rows
    )
    pairs = find_candidate_block_pairs(
        points, math.ceil(count / block_rows), min(axes, dim), grid.epsilon
    )

    def join_blocks(rows: pa.Table) -> pa.Table:
        return _BlockJoin(rows, grid).run()

    block_col = F.explode(F.array_distinct(F.array("one", "other"))).alias("block")
    pair_rows = splittable_join(
        points.drop("point"), pairs.select("*", block_col), ["block"]
    )
    return pair_rows.groupBy("one", "other").applyInArrow(
        join_blocks, "node long, partners long, root long"
    )


@dataclass(frozen=True)
class _Grid:
    axes: np.ndarray
    min_cosine: float

    @property
    def epsilon(self) -> float:
        return math.sqrt(2 - 2 * self.min_cosine) + _DISTANCE_TOLERANCE


def _rescale_vectors(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Scale vectors by powers of two, which preserves cosines and avoids overflow when squaring."""
    matrix = as_matrix(vectors, dim, np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _compute_principal_axes(nodes: DataFrame, dim: int) -> np.ndarray:
    """Return the principal axes of the normalized vectors as columns, by descending variance."""
    gram_dim = dim + 1

    def compute_partial_gram(batches: Batches) -> Batches:
        # Appending a column of ones makes the Gram matrix also hold the column sums and row count.
        gram = np.zeros((gram_dim, gram_dim))
        for batch in batches:
            augmented = np.insert(
                _l2_normalize(_rescale_vectors(batch[0], dim)), dim, 1, axis=1
            )
            gram += augmented.T @ augmented
        yield pa.record_batch(
            {"entry": np.arange(gram_dim * gram_dim), "total": gram.ravel()}
        )

    partial_sums = map_batches(
        nodes.select("embedding"), compute_partial_gram, "entry long, total double"
    )
    totals = partial_sums.groupBy("entry").agg(F.sum("total").alias("total")).toArrow()
    gram = np.zeros((gram_dim, gram_dim))
    gram.flat[totals["entry"].to_numpy()] = totals["total"].to_numpy()
    sums, count = gram[-1, :-1], max(gram[-1, -1], 1)
    return np.linalg.eigh(gram[:-1, :-1] - np.outer(sums, sums) / count)[1][:, ::-1]


def _assign_grid_blocks(nodes: DataFrame, grid: _Grid, block_rows: int) -> DataFrame:
    """Add ``point``, ``position`` and ``block`` columns. Dense cells span multiple blocks."""

    def project(vectors: pa.Array) -> pa.Array:
        points = _l2_normalize(_rescale_vectors(vectors, len(grid.axes))) @ grid.axes
        return to_list_array(
            np.arange(len(points) + 1) * points.shape[1], points.ravel()
        )

    projected = nodes.withColumn(
        "point", F.arrow_udf(project, "array<double>")("embedding")
    )
    projected = projected.withColumn(
        "cell", F.transform("point", lambda x: F.floor(x / grid.epsilon))
    )
    ordered = running_totals(
        projected, [], ["cell", "point", "node"], {"rows": F.lit(1)}
    )
    position = F.col("running_rows") - 1
    block_col = F.floor(position / block_rows).alias("block")
    return ordered.select(
        *nodes.columns, "point", position.alias("position"), block_col
    )


class _BlockJoin:
    """Similarity join within one block or between two. Matching pairs are counted, not stored."""

    def __init__(self, rows: pa.Table, grid: _Grid) -> None:
        self._rows = rows.sort_by("position")
        self._grid = grid
        self._vectors = _rescale_vectors(self._rows["embedding"], len(grid.axes))
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._screen = _l2_normalize(self._vectors).astype(np.float32)
        self._points = self._screen @ grid.axes

    def run(self) -> pa.Table:
        nodes, copies, blocks = (
            self._rows[x].to_numpy() for x in ("node", "copies", "block")
        )
        right_start = int(np.searchsorted(blocks, blocks[-1]))
        left = slice(0, right_start or len(nodes))
        right = slice(right_start, len(nodes))
        match_counts = np.zeros(len(nodes), np.int64)
        union_find = UnionFind()
        for left_idx, right_idx in self._links(left, right):
            np.add.at(match_counts, left_idx, copies[right_idx])
            np.add.at(match_counts, right_idx, copies[left_idx])
            union_find.link(nodes[left_idx], nodes[right_idx])
        counts = pa.table({"node": nodes, "partners": match_counts}).filter(
            match_counts > 0
        )
        return pa.concat_tables(
            [counts, pa.table(union_find.as_batch())], promote_options="default"
        )

    def _links(
        self, left: slice, right: slice
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of matches between a row in ``left`` and a later row in ``right``."""
        if left.start >= right.stop or self._distance(left, right) > self._grid.epsilon:
            return
        left_parts = _bisect_interval(left)
        right_parts = _bisect_interval(right)
        if len(left_parts) == len(right_parts) == 1:
            yield self._multiply(left, right)
            return
        for left_part in left_parts:
            for right_part in right_parts:
                yield from self._links(left_part, right_part)

    def _distance(self, left: slice, right: slice) -> float:
        left_points = self._points[left]
        right_points = self._points[right]
        gaps = np.maximum(
            left_points.min(0) - right_points.max(0),
            right_points.min(0) - left_points.max(0),
        )
        return np.linalg.norm(gaps.clip(min=0))

    def _multiply(self, left: slice, right: slice) -> tuple[np.ndarray, np.ndarray]:
        is_candidate = (
            self._screen[left] @ self._screen[right].T
            >= self._grid.min_cosine - _DISTANCE_TOLERANCE
        )
        left_idx = left.start + np.flatnonzero(is_candidate.any(axis=1))
        right_idx = right.start + np.flatnonzero(is_candidate.any(axis=0))
        products = self._vectors[left_idx] @ self._vectors[right_idx].T
        cosines = products / np.outer(self._norms[left_idx], self._norms[right_idx])
        rows, columns = np.nonzero(
            (cosines >= self._grid.min_cosine) & (left_idx[:, None] < right_idx)
        )
        return left_idx[rows], right_idx[columns]


def _bisect_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_ROWS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]
