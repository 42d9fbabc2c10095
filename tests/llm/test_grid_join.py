import math

import numpy as np

from tests.llm.support import (
    create_embeddings_df,
    query_embeddings,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tillworks.llm import queries, sql
from tillworks.llm.grid_join import (
    find_candidate_block_pairs,
    find_near_duplicate_vectors,
)


def test_query_matches_sql(spark, corpus):
    result_df = queries.embedding_duplicates(spark, corpus)
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
    embeddings_df = spark.read.parquet(f"{corpus}/embeddings.parquet")
    assert_same_rows(
        collect_sorted_rows(result_df),
        query_embeddings(embeddings_df, sql.EMBEDDING_DUPLICATES),
    )


def test_multi_block_join_matches_sql_on_chains_duplicates_and_edge_cases(spark):
    rng = np.random.default_rng(1)
    random_vectors = rng.normal(size=(400, 6)) * rng.uniform(0.01, 100, (400, 1))
    rows = [*enumerate(random_vectors.tolist())] + [
        (900 - i, [1.0] * 6) for i in range(60)
    ]
    rows += [
        (1000, None),
        (1001, [0.0] * 6),
        (1002, [0.0] * 6),
        (1003, [1.0] * 5 + [None]),
    ]
    rows += [
        (1004, [math.nan] * 6),
        (1005, [math.inf] * 6),
        (None, [1.0] * 6),
        rows[3],
        rows[3],
    ]
    embeddings_df = create_embeddings_df(spark, rows)
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(embeddings_df), axes=3, block_rows=20
    )
    expected = query_embeddings(embeddings_df, sql.EMBEDDING_DUPLICATES)
    assert sum(row[1] > 0 for row in expected) > 200
    assert_same_rows(collect_sorted_rows(result_df), expected)


def test_recursive_join_within_blocks_counts_each_pair_once(spark):
    points = (
        np.random.default_rng(2).normal(size=(5000, 4)).astype(np.float32).astype(float)
    )
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, enumerate(points.tolist())), block_rows=3000
    )
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected = (unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1
    assert dict(result_df.select("vec_id", "n_links").collect()) == dict(
        enumerate(expected)
    )


def test_threshold_is_inclusive_and_short_vectors_are_zero_padded(spark):
    rows = [
        (1, [1.0]),
        (2, [9.0, 3, 3, 1]),
        (3, [9.0, -3, -3, -1.001]),
        (4, []),
        (5, [3e38, 0]),
    ]
    result_df = find_near_duplicate_vectors(create_embeddings_df(spark, rows))
    assert collect_sorted_rows(result_df) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
        (5, 2, 1, False),
    ]


def test_distant_blocks_are_never_paired(spark):
    rows = [(block, [block + offset]) for block in range(300) for offset in (0.0, 0.75)]
    points_df = create_df(spark, rows, "block long, point array<double>")
    expected = [(a, b) for a in range(300) for b in (a, a + 1) if b < 300]
    assert_same_rows(
        collect_sorted_rows(
            find_candidate_block_pairs(points_df, 300, axes=1, epsilon=0.5)
        ),
        expected,
    )


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).isEmpty()
