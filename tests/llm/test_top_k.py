import math

import numpy as np
from pyspark.sql import functions as F

from tests.llm.support import (
    create_embeddings_df,
    query_embeddings,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_sorted_rows
from tillworks.llm import queries, sql
from tillworks.llm.ball_tree import NO_SCORE, BallTree
from tillworks.llm.top_k import nearest_by_inner_product


def test_query_matches_sql(spark, large_corpus):
    result_df = queries.top_inner_products(spark, large_corpus)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    embeddings_df = spark.read.parquet(f"{large_corpus}/embeddings.parquet")
    assert_same_rows(
        collect_sorted_rows(result_df),
        query_embeddings(embeddings_df, sql.TOP_INNER_PRODUCTS),
    )


def test_sharded_search_matches_sql_on_ties_and_edge_cases(spark):
    quantized_vectors = np.random.default_rng(1).integers(-2, 3, (400, 3)) / 2
    rows = [(10 * i, vector) for i, vector in enumerate(quantized_vectors.tolist())]
    rows += [(5000 + i, [1.0, 1.0, -0.0004]) for i in range(200)]
    rows += [
        (100, [9.0, 0, 0]),
        (100, [9.0, 0, 0]),
        (9100, [0.0, 0, 0]),
        (None, [9.0, 9, 9]),
    ]
    rows += [
        (9200, None),
        (9300, [1, None, 1]),
        (9400, [math.nan, 1, 1]),
        (1, [math.inf, 1, 1]),
    ]
    embeddings_df = create_embeddings_df(spark, rows)
    result_df = nearest_by_inner_product(
        with_conflicting_columns(embeddings_df),
        F.col("vec_id") % 100 == 0,
        shard_rows=30,
        block_rows=16,
    )
    assert_same_rows(
        collect_sorted_rows(result_df),
        query_embeddings(embeddings_df, sql.TOP_INNER_PRODUCTS),
    )


def test_handles_fewer_than_k_results_with_short_and_large_magnitude_vectors(spark):
    large_value = 2**20 + 0.125
    rows = [
        (1, [large_value, 1 / 1024]),
        (2, [large_value, 1 / 1024]),
        (3, [large_value]),
        (4, []),
        (5, [1e30, 1]),
    ]
    result_df = nearest_by_inner_product(
        create_embeddings_df(spark, rows), F.col("vec_id") == 1
    )
    scaled_square = int(large_value * 1024) ** 2
    assert collect_sorted_rows(result_df) == [
        (1, 1, 2, scaled_square + 1),
        (1, 2, 3, scaled_square),
        (1, 3, 4, 0),
    ]


def test_drops_only_overflowing_pairs_for_large_magnitude_vector(spark):
    large_value = 2.0**100
    vectors = [
        [1e7, 0, 0],
        [0.5, 0.5, 1],
        [-0.25, 1, 0],
        [large_value, -large_value, 1],
        [0, 0, 0],
        [0, 0, 3],
    ]
    rows = [(vec_id, list(map(float, vector))) for vec_id, vector in enumerate(vectors)]
    quantized_vectors = np.array(
        [[math.floor(1024 * x) for x in vector] for vector in vectors], object
    )
    expected = []
    for query_id, scores in enumerate(quantized_vectors @ quantized_vectors.T):
        ranked = sorted(
            (-x, vec_id)
            for vec_id, x in enumerate(scores)
            if vec_id != query_id and abs(x) < 2**63
        )
        expected += [
            (query_id, rank, vec_id, -x) for rank, (x, vec_id) in enumerate(ranked, 1)
        ]
    result_df = nearest_by_inner_product(create_embeddings_df(spark, rows), F.lit(True))
    assert sorted(map(tuple, result_df.collect())) == expected


def test_ball_tree_prunes_most_clustered_points_and_more_with_score_threshold():
    rng = np.random.default_rng(2)
    centroids = rng.integers(-1000, 1000, (40, 16))
    points = np.repeat(centroids, 200, axis=0) + rng.integers(-20, 20, (8000, 16))
    query_vectors = points[::400]
    no_exclusions = np.full(20, -1)
    expected = np.argsort(-(query_vectors @ points.T), axis=1, kind="stable")[:, :5]

    tree = BallTree(points, leaf_points=16)
    top_k = tree.search(query_vectors, 5, np.full(20, NO_SCORE), no_exclusions)
    assert np.array_equal(top_k.ids, expected)
    assert tree.products_computed < 0.2 * 20 * 8000

    other_shard = BallTree(points, leaf_points=16)
    assert not other_shard.search(
        query_vectors, 5, 2 * top_k.scores[:, 0], no_exclusions
    ).filled.any()
    assert other_shard.products_computed < tree.products_computed / 2


def test_empty_input_or_no_queries_returns_empty_result(spark):
    assert nearest_by_inner_product(
        create_embeddings_df(spark, []), F.lit(True)
    ).isEmpty()
    assert nearest_by_inner_product(
        create_embeddings_df(spark, [(1, [1.0])]), F.lit(False)
    ).isEmpty()
