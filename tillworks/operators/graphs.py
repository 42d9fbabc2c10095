"""Iterative graph algorithms built on joins. Each checkpoints its state to shared storage."""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import splittable_join, union_by_name
from tillworks.storage.scratch import materialize, replace_materialized

_CHECKPOINT_INTERVAL = 6


def connected_components(
    input_edges: DataFrame, src_column: str, dst_column: str
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never grows, and the number of iterations needed
    to flatten a chain is roughly logarithmic in its length.
    """
    endpoints = F.greatest(src_column, dst_column).alias("node"), F.least(
        src_column, dst_column
    ).alias("root")
    edges = materialize(
        input_edges.select(*endpoints).filter(F.col("node") != F.col("root")).distinct()
    )
    while not _is_star_forest(edges):
        edges = replace_materialized(edges, _small_star(_large_star(edges)))
    return edges


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "root")
    joined = splittable_join(edges, min_neighbours, ["root"], "left")
    return joined.select(
        "node", F.coalesce("smallest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node, and all of its smaller neighbours, to the smallest of them."""
    child = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = splittable_join(edges, _smallest_neighbours(edges), ["node"])
    return joined.select(
        child.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("points") == 1) & (F.col("degree") > 1)).isEmpty()


def page_rank(
    edges: DataFrame,
    src_column: str,
    dst_column: str,
    weight_column: str,
    damping: float = 0.85,
    tolerance: float = 5e-4,
) -> DataFrame:
    """Compute weighted PageRank on an undirected graph with no duplicate edges or self-loops.

    Returns ``node``, ``neighbours`` and ``rank``. Stops when every rank is provably within the
    relative ``tolerance`` of the exact solution. An undirected graph allows Chebyshev
    acceleration, which converges in under a third of the steps of plain power iteration.
    """
    both_directions = F.array(
        F.struct(F.col(src_column).alias("node"), F.col(dst_column).alias("target")),
        F.struct(F.col(dst_column).alias("node"), F.col(src_column).alias("target")),
    )
    directed_edges = materialize(
        edges.select(F.inline(both_directions), F.col(weight_column).alias("weight"))
    )
    degrees = F.count("*").alias("neighbours"), F.sum("weight").alias("strength")
    nodes = materialize(directed_edges.groupBy("node").agg(*degrees))
    node_count, total_strength = nodes.agg(F.count("*"), F.sum("strength")).first()
    if node_count == 0:
        return nodes.select("node", "neighbours", F.lit(0.0).alias("rank"))

    # Zero-weight self-loops carry each node's previous ranks forward, so a step needs one join.
    transition_probability = (F.col("weight") / F.col("strength")).alias("share")
    self_loops = nodes.select(
        "node", F.col("node").alias("target"), F.lit(0.0).alias("share")
    )
    transitions = splittable_join(directed_edges, nodes, ["node"]).select(
        "node", "target", transition_probability
    )
    transitions = materialize(union_by_name([transitions, self_loops]))

    base_rank = (1 - damping) / node_count
    initial_rank = base_rank + damping * F.col("strength") / total_strength
    ranks = checkpoint = nodes.select(
        "node", initial_rank.alias("rank"), initial_rank.alias("previous")
    )
    chebyshev_weights = _chebyshev_weights(damping)
    while True:
        for omega in islice(chebyshev_weights, _CHECKPOINT_INTERVAL):
            ranks = _rank_step(ranks, transitions, base_rank, damping, omega)
        ranks = checkpoint = replace_materialized(checkpoint, ranks.join(nodes, "node"))
        if _has_converged(ranks, base_rank, damping, tolerance):
            return ranks.select("node", "neighbours", F.col("previous").alias("rank"))


def _chebyshev_weights(damping: float) -> Iterator[float]:
    yield 1.0
    omega = 2.0
    while True:
        omega = 1 / (1 - damping**2 * omega / 4)
        yield omega


def _rank_step(
    ranks: DataFrame,
    transitions: DataFrame,
    base_rank: float,
    damping: float,
    omega: float,
) -> DataFrame:
    def self_loop_value(column: str) -> Column:
        return F.max(F.when(F.col("node") == F.col("target"), F.col(column)))

    unaccelerated_rank = base_rank + damping * F.sum(F.col("rank") * F.col("share"))
    return (
        splittable_join(transitions, ranks, ["node"])
        .groupBy("target")
        .agg(
            (
                omega * unaccelerated_rank + (1 - omega) * self_loop_value("previous")
            ).alias("rank"),
            self_loop_value("rank").alias("previous"),
            (unaccelerated_rank - self_loop_value("rank")).alias("residual"),
        )
        .withColumnRenamed("target", "node")
    )


def _has_converged(
    ranks: DataFrame, base_rank: float, damping: float, tolerance: float
) -> bool:
    """Check the previous ranks against two residual error bounds, each given half the tolerance.

    Residuals of up to a fraction of ``base_rank`` bound the relative error by that fraction.
    Residuals of up to ``x * strength`` bound the absolute error by ``x * strength / (1 - damping)``.
    """
    half_tolerance = tolerance / 2
    max_excess_residual, min_scaled_rank = ranks.agg(
        F.max((F.abs("residual") - half_tolerance * base_rank) / F.col("strength")),
        F.min(F.col("previous") / F.col("strength")),
    ).first()
    return max_excess_residual / (1 - damping) <= half_tolerance * min_scaled_rank
