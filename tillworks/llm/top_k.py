"""Exact top-k search by integer inner product, using one ball tree per shard of the vectors.

Rows are hash-partitioned into shards and queries into blocks, so a task processes one (shard,
block) pair at a time regardless of data size or skew. Shards are searched in rounds of increasing
size. After each round, every query's kth score becomes a threshold for the remaining shards, which
prune the balls that cannot reach it and emit no results below it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillworks.llm.ball_tree import NO_SCORE, BallTree
from tillworks.llm.vectors import as_matrix, is_finite
from tillworks.llm.workers import ship_library
from tillworks.operators.joins import union_by_name
from tillworks.operators.ordering import top_n_per_group
from tillworks.storage.scratch import materialize

_HITS = pa.schema(
    [(name, pa.int64()) for name in ("row", "query_id", "vec_id", "score")]
)
_HIT_SCHEMA = "row long, query_id long, vec_id long, score long"
_ROUND_GROWTH_FACTOR = 16
# Every double of at least this magnitude is an integer, but it may overflow a long.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52


def nearest_by_inner_product(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    scale: int = 1024,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for the top ``k`` rows per query.

    Components are quantised to ``floor(scale * x)``, so scores are exact. Rows matching
    ``is_query`` are the queries, and each is compared with every other row. Ties go to the smaller
    id.

    Rows with a null id, a null vector, or a null or non-finite component are excluded. A pair is
    skipped if its exact score is outside the int64 range, whose two lowest values are reserved;
    other pairs involving those rows are unaffected. Shorter vectors are zero-padded. Duplicate rows
    are treated as separate queries and candidates. A query with fewer than ``k`` candidates returns
    all of them. Empty input returns an empty result.
    """
    quantised = materialize(_quantise_vectors(vectors, is_query, scale))
    n_rows, n_queries, n_dims = quantised.agg(
        F.count("*"), F.count_if("is_query"), F.max(F.size("vector"))
    ).first()
    n_shards = max(1, math.ceil(n_rows / shard_rows))
    n_blocks = max(1, math.ceil(n_queries / block_rows))
    candidates = quantised.withColumn("shard", F.pmod(F.hash("row"), F.lit(n_shards)))
    queries = quantised.filter("is_query").withColumn(
        "block", F.pmod(F.hash("row"), F.lit(n_blocks))
    )

    def search(query_block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(query_block, shard, k, n_dims)

    ship_library(vectors.sparkSession)
    top_hits = vectors.sparkSession.createDataFrame(_HITS.empty_table()).withColumn(
        "rank", F.lit(0)
    )
    for first_shard, last_shard in _shard_ranges(n_shards):
        thresholds = top_hits.filter(F.col("rank") == k).select(
            "row", F.col("score").alias("floor")
        )
        replicated_queries = queries.join(thresholds, "row", "left").withColumn(
            "shard", _explode_range(first_shard, last_shard)
        )
        round_candidates = candidates.filter(
            F.col("shard").between(first_shard, last_shard)
        )
        replicated_candidates = round_candidates.withColumn(
            "block", _explode_range(0, n_blocks - 1)
        )
        cogrouped = _group_by_shard_and_block(replicated_queries).cogroup(
            _group_by_shard_and_block(replicated_candidates)
        )
        hits = union_by_name(
            [top_hits.drop("rank"), cogrouped.applyInArrow(search, _HIT_SCHEMA)]
        )
        top_hits = materialize(
            top_n_per_group(hits, ["row"], [F.desc("score"), "vec_id"], k, "rank")
        )
    return top_hits.select("query_id", "rank", "vec_id", "score")


def _quantise_vectors(vectors: DataFrame, is_query: Column, scale: int) -> DataFrame:
    def safe_floor(x: Column) -> Column:
        return F.when(
            F.abs(x) < _INTEGRAL_DOUBLE_THRESHOLD, F.floor(x).cast("double")
        ).otherwise(x)

    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    return vectors.filter(F.isnotnull("vec_id") & is_finite(F.col("embedding"))).select(
        F.monotonically_increasing_id().alias("row"),
        F.col("vec_id").cast("long"),
        F.transform(scaled, safe_floor).alias("vector"),
        is_query.alias("is_query"),
    )


def _shard_ranges(n_shards: int) -> Iterator[tuple[int, int]]:
    first, size = 0, 1
    while first < n_shards:
        yield first, min(first + size, n_shards) - 1
        first = first + size
        size = size * _ROUND_GROWTH_FACTOR


def _explode_range(first: int, last: int) -> Column:
    return F.explode(F.sequence(F.lit(first), F.lit(last)))


def _group_by_shard_and_block(df: DataFrame) -> GroupedData:
    """Group by shard and block, re-aliasing columns to avoid self-join ambiguity in the cogroup."""
    return df.toDF(*df.columns).groupBy("shard", "block")


def _search_shard(
    query_block: pa.Table, shard: pa.Table, k: int, n_dims: int
) -> pa.Table:
    if len(query_block) == 0 or len(shard) == 0:
        return _HITS.empty_table()
    shard = shard.sort_by("vec_id")
    nearest = BallTree(as_matrix(shard["vector"], n_dims, np.float64)).search(
        as_matrix(query_block["vector"], n_dims, np.float64),
        k,
        floors=query_block["floor"].fill_null(NO_SCORE).to_numpy(),
        own=pc.index_in(query_block["row"], shard["row"]).fill_null(-1).to_numpy(),
    )
    is_hit = nearest.filled
    query_keys = query_block.select(["row", "vec_id"]).take(np.nonzero(is_hit)[0])
    hits = [
        *query_keys.columns,
        shard["vec_id"].take(nearest.ids[is_hit]),
        nearest.scores[is_hit],
    ]
    return pa.table(hits, schema=_HITS)
