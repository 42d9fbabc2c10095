"""Group near-duplicates into connected components without materializing all pairs in a group."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.workers import Batches, map_batches
from tillworks.operators.graphs import connected_components
from tillworks.operators.joins import never_broadcast, splittable_join

EDGE_SCHEMA = "node long, root long"
EDGES_PER_TASK = 2**20


class UnionFind:
    """Union-find over one task's edges, compacted to keep memory linear in the number of nodes."""

    _TIDY_FROM = 2**18

    def __init__(self) -> None:
        self._links = [np.zeros((2, 0), np.int64)]
        self._added = 0

    def link(self, src: np.ndarray, dst: np.ndarray) -> None:
        self._links.append(np.stack([src, dst]))
        self._added += len(src)
        if self._added > max(self._TIDY_FROM, self._links[0].shape[1]):
            self._links, self._added = [self.stars()], 0

    def stars(self) -> np.ndarray:
        """Return a 2 x N array mapping each non-root node to the smallest node in its component."""
        nodes, endpoints = np.unique(np.hstack(self._links), return_inverse=True)
        endpoints = endpoints.reshape(2, -1)
        parents = np.arange(len(nodes))
        while endpoints.size:
            np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparents := parents[parents], parents):
                parents = grandparents
            endpoints = parents[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        edges = np.stack([nodes, nodes[parents]])
        return edges[:, edges[0] != edges[1]]

    def as_batch(self) -> pa.RecordBatch:
        return pa.record_batch(list(self.stars()), names=["node", "root"])


def label_components(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add ``component_id`` to ``nodes``: the smallest ``first_id`` reachable from each ``node``.

    ``edges`` must be materialized and match `EDGE_SCHEMA`. Each task first runs union-find in
    memory on an evenly sized partition, so the distributed algorithm needs only a few iterations.
    """
    num_partitions = max(1, math.ceil(edges.count() / links_per_task))
    star_edges = map_batches(
        edges.repartition(num_partitions), _compute_local_components, EDGE_SCHEMA
    )
    roots = never_broadcast(connected_components(star_edges, "node", "root"))
    with_roots = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    labels = with_roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return splittable_join(with_roots, never_broadcast(labels), ["root"]).drop("root")


def _compute_local_components(batches: Batches) -> Batches:
    union_find = UnionFind()
    for batch in batches:
        union_find.link(batch["node"].to_numpy(), batch["root"].to_numpy())
    yield union_find.as_batch()
