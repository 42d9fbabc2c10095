"""Tests that approximate results stay within their documented error bounds."""

import numpy as np
import pytest

from tests.support import fetch_sql_rows, collect_sorted_rows
from tillworks.plans import estimates


@pytest.fixture(params=["large_shop", "nan_shop"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_buyers(spark, data_dir):
    query = """
        SELECT grouping(year_month, category), year_month, category, count(DISTINCT customer_id)
        FROM (SELECT *, left(order_date, 7) AS year_month FROM enriched)
        GROUP BY CUBE (year_month, category)
    """
    exact_counts = {row[:3]: row[3] for row in fetch_sql_rows(data_dir, query)}
    rows = collect_sorted_rows(estimates.approx_distinct_buyers(spark, data_dir))
    assert len(rows) == len(exact_counts)
    assert {row[:3]: row[3] for row in rows} == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_order_value_quantiles(spark, data_dir):
    query = """
        SELECT country, list(net_amount ORDER BY net_amount)
        FROM order_versions LEFT JOIN profiles USING (customer_id)
        WHERE net_amount IS NOT NULL GROUP BY ALL
    """
    amounts = dict(fetch_sql_rows(data_dir, query))
    rows = collect_sorted_rows(estimates.approx_order_value_quantiles(spark, data_dir))
    assert len({row[:2] for row in rows}) == len(rows) == 6 * len(amounts)
    for country, percentile, count, amount in rows:
        min_rank = np.searchsorted(amounts[country], amount, "left") + 1
        max_rank = np.searchsorted(amounts[country], amount, "right")
        tolerance = 0.002 * count + 1
        assert count == len(amounts[country]) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_frequent_products(spark, data_dir):
    query = """
        SELECT product_id, count(*) FROM shop_order_items WHERE product_id NOTNULL GROUP BY ALL
    """
    exact_counts = dict(fetch_sql_rows(data_dir, query))
    total = sum(exact_counts.values())
    rows = collect_sorted_rows(estimates.approx_frequent_products(spark, data_dir))
    reported_products = {product for product, _, _ in rows}
    assert len(reported_products) == len(rows)
    assert reported_products >= {
        product for product, count in exact_counts.items() if count >= 0.002 * total
    }
    for product, estimate, total_rows in rows:
        assert total_rows == total and exact_counts[product] >= 0.001 * total
        assert abs(estimate - exact_counts[product]) <= 0.001 * total


def test_spend_percentile(spark, data_dir):
    query = """
        SELECT country, list(lifetime_net_spend ORDER BY lifetime_net_spend)
        FROM spend_ranks WHERE lifetime_net_spend IS NOT NULL GROUP BY ALL
    """
    spends = {
        country: np.array(values) for country, values in fetch_sql_rows(data_dir, query)
    }
    rows = collect_sorted_rows(estimates.approx_spend_percentile(spark, data_dir))
    assert len(rows) == sum(map(len, spends.values()))
    percentile_pairs = {country: set() for country in spends}
    for country, _, spend, percentile in rows:
        exact_percentile = np.searchsorted(spends[country], spend, "right") / len(
            spends[country]
        )
        assert 0 <= percentile <= 1 and abs(percentile - exact_percentile) <= 0.01
        percentile_pairs[country].add((exact_percentile, percentile))
    for pairs in percentile_pairs.values():
        exact_values, approx_values = zip(*sorted(pairs))
        assert len(set(exact_values)) == len(exact_values) and list(
            approx_values
        ) == sorted(approx_values)
