"""Hand-computed test cases for business rules that are easy to get wrong."""

import pytest

from tests.support import assert_same_rows, create_df, collect_sorted_rows
from tillworks.operators import enrichment
from tillworks.operators.cleaning import clean_returns
from tillworks.operators.enrichment import Sales, enrich, preaggregate
from tillworks.plans.inputs import load_sales
from tillworks.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS


@pytest.fixture
def raw(spark):
    orders = [
        ("O1", "C1", "2024-01-05", "sent", 200.0, 50.0),
        ("O2", None, "2024-01-05", "sent", 1.0, 0.0),
        ("O3", "unknown", "2024-01-05", "sent", 1.0, 0.0),
    ]
    order_ids = ["O1", "O1", "O1", "O2", "O3", "O4", None]
    items = [
        (f"I{i}", order_id, "P1", 1, 1.0, "toys")
        for i, order_id in enumerate(order_ids)
    ]
    return (
        create_df(spark, orders, ORDERS.schema),
        create_df(spark, [("C1", None, "X", "Gold", None)], CUSTOMERS.schema),
        create_df(spark, items, ORDER_ITEMS.schema),
    )


@pytest.fixture
def sales(raw):
    return Sales.from_raw(*raw)


def test_items_with_unknown_customer_are_not_orphaned(raw):
    orders_df, _, items_df = raw
    orphaned_df = enrichment.orphaned_items(items_df, orders_df)
    assert collect_sorted_rows(orphaned_df.select("order_id")) == [
        ("O2",),
        ("O4",),
        (None,),
    ]


def test_preaggregated_counts_match_fully_joined_counts(spark, odd_shop):
    sales = load_sales(spark, odd_shop)
    columns = ["order_date", "country", "category"]
    counts_df = preaggregate(sales, *columns).groupBy(*columns).sum()
    assert_same_rows(
        collect_sorted_rows(counts_df),
        collect_sorted_rows(enrich(sales).groupBy(*columns).count()),
    )
