import random
from itertools import pairwise

import numpy as np
import pytest

from tests.support import create_df, collect_sorted_rows, run_sql
from tillworks.operators.graphs import connected_components, page_rank
from tillworks.plans import catalog
from tillworks.plans.products import product_centrality


def assert_matches_reference_pagerank(result_df, edges):
    """Assert that the result matches a direct solution of the PageRank linear system."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[node_index[src], node_index[dst]] = weights[
            node_index[dst], node_index[src]
        ] = weight
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    expected_ranks = np.linalg.solve(
        coefficients, np.full(len(nodes), 0.15 / len(nodes))
    )

    actual_nodes, degrees, ranks = zip(*sorted(collect_sorted_rows(result_df)))
    assert list(actual_nodes) == nodes
    assert list(degrees) == list(np.count_nonzero(weights, axis=0))
    np.testing.assert_allclose(ranks, expected_ranks, rtol=5e-4)


def test_connected_components_on_path_cycle_and_star_graphs(spark):
    shuffled_nodes = random.Random(1).sample(range(200), 200)
    components = [shuffled_nodes, range(200, 300), [300, 301, 302, 303, 300]]
    edges = [edge for component in components for edge in pairwise(component)]
    edges += [(900, leaf) for leaf in range(400, 900)] + [
        (950, 950),
        (None, 951),
        (301, 300),
    ]
    roots_df = connected_components(create_df(spark, edges, "a int, b int"), "a", "b")
    expected = {
        node: min(component)
        for component in [*components, range(400, 901)]
        for node in component
    }
    assert sorted(collect_sorted_rows(roots_df)) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


def test_page_rank_on_star_with_long_path_and_disconnected_component(spark):
    edges = [(0, leaf, 10_000 // leaf) for leaf in range(1, 300)]
    edges += [(*pair, 3) for pair in pairwise(range(299, 340))] + [(500, 501, 7)]
    ranks_df = page_rank(
        create_df(spark, edges, "a int, b int, weight long"), "a", "b", "weight"
    )
    assert_matches_reference_pagerank(ranks_df, edges)


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop"])
def test_product_centrality(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    pairs = run_sql(data_dir, catalog.sql_for("product_pairs")).fetchall()
    assert_matches_reference_pagerank(
        product_centrality(spark, data_dir), [pair[:3] for pair in pairs]
    )
