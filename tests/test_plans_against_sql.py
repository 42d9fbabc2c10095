"""Each plan with reference SQL matches DuckDB's result on sample, edge-case and empty tables."""

from unittest import mock

import pytest

from tests.odd_shop import HOT_KEYS
from tests.support import assert_matches_sql, assert_same_rows, started_ahead
from tillworks.operators import lanes
from tillworks.plans import catalog

PLANS_WITH_SQL = [name for name in catalog.plans() if catalog.has_sql(name)]
PLANS_WITHOUT_SQL = [name for name in catalog.plans() if not catalog.has_sql(name)]
SHOP_FIXTURES = ["medium_shop", "odd_shop", "nan_shop", "empty_shop"]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    data_dirs = {shop: request.getfixturevalue(shop) for shop in SHOP_FIXTURES}
    original_hot_keys = lanes.hot_keys

    def patched_hot_keys(key, tables):
        files = [file for df in tables for file in df.inputFiles()]
        is_nan_shop = any(data_dirs["nan_shop"] in file for file in files)
        return HOT_KEYS if is_nan_shop else original_hot_keys(key, tables)

    def compare_with_sql(shop, name):
        result_df = catalog.plans()[name](spark, data_dirs[shop])
        assert_matches_sql(result_df, data_dirs[shop], catalog.sql_for(name))

    with mock.patch.object(lanes, "hot_keys", patched_hot_keys), started_ahead(
        request, compare_with_sql
    ) as futures:
        yield futures


@pytest.mark.parametrize("shop", SHOP_FIXTURES)
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(request, comparisons, shop, name):
    comparisons[request.node.name].result()


@pytest.mark.parametrize(
    "other", [[], [("a", 1.0)] * 2, [("a", 1.0001)], [("a", None)], [("A", 1.0)]]
)
def test_assert_same_rows_detects_differences(other):
    with pytest.raises(AssertionError):
        assert_same_rows([("a", 1.0)], other)
