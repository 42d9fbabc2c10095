"""Tests that financial close figures reconcile with the underlying tables and subsequent refunds."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from tillworks.functions.dates import year_month
from tillworks.operators import finance
from tillworks.plans import revenue
from tillworks.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS


def test_revenue_bridge_reports_each_adjustment(spark):
    amounts = [("O1", "C1", 1.0)] * 2 + [(None, "C1", 10.0), ("O2", "C9", 100.0)]
    amounts += [("O3", "C1", 1000.0), ("O1", "C1", float("nan"))]
    orders = [
        (order_id, customer_id, "2024-01-05", "sent", total, 0.0)
        for order_id, customer_id, total in amounts
    ]
    customers = [("C1", None, country, None, None) for country in ("X", "Y", "Y")]
    items = [
        (item_id, "O1", "P1", 1, 1.0, None)
        for item_id in ("I1", "I2", "I3", "I3", None)
    ]
    (bridge_row,) = finance.revenue_bridge(
        create_df(spark, orders, ORDERS.schema),
        create_df(spark, customers, CUSTOMERS.schema),
        create_df(spark, items, ORDER_ITEMS.schema),
    ).collect()
    assert bridge_row.asDict() == {
        "year_month": "2024-01",
        "delivered": 1112,
        "repeats": -1,
        "missing_ids": -10,
        "unknown_customers": -100,
        "no_items": -1000,
        "further_accounts": 1,
        "further_items": 4,
        "enriched": 6,
    }


def test_refund_reserve_projects_recent_months_from_older_months(spark):
    sales = [
        ("O1", "2024-01-10", 100.0),
        ("O2", "2024-02-10", 200.0),
        ("O3", "2024-03-10", 400.0),
    ]
    orders = [
        (order_id, "C1", day, "sent", total, 0.0) for order_id, day, total in sales
    ]
    refunds = [
        ("O1", "2024-02-01", 10.0),
        ("O1", "2024-03-01", 5.0),
        ("O2", "2024-03-31", 20.0),
    ]
    refunds += [("O3", "2024-04-01", 999.0)]
    returns = [
        (f"R{day}", order_id, day, None, amount) for order_id, day, amount in refunds
    ]
    reserve_df = finance.refund_reserve(
        create_df(spark, orders, ORDERS.schema),
        create_df(spark, returns, RETURNS.schema),
        as_of=date(2024, 4, 15),
    )
    assert collect_sorted_rows(reserve_df) == [
        ("2024-01", 100, 15, 0),
        ("2024-02", 200, 20, 10),
        ("2024-03", 400, 0, 60),
    ]


def test_refund_reserve_approximates_subsequent_refunds(spark, large_shop):
    def get_totals(report_df):
        through_2025_df = report_df.filter(F.col("year_month") <= "2025-12")
        return through_2025_df.agg(F.sum("refunds_so_far"), F.sum("reserve")).first()

    refunds_at_close, reserve = get_totals(
        revenue.refund_reserve(spark, large_shop, date(2026, 1, 1))
    )
    final_refunds, _ = get_totals(revenue.refund_reserve(spark, large_shop))
    assert reserve == pytest.approx(final_refunds - refunds_at_close, rel=0.15)


def test_refund_reserve_includes_long_lags_and_ignores_placeholder_dates(spark):
    def make_date(month_offset):
        return date(2024 + month_offset // 12, month_offset % 12 + 1, 5).isoformat()

    orders = [
        (f"O{month}", "C1", make_date(month), "sent", 100.0, 0.0) for month in range(24)
    ]
    returns = [
        (f"R{month}", f"O{month}", make_date(month + 8), None, 10.0)
        for month in range(24)
    ]
    orders.append(("undated", "C1", "1970-01-01", "sent", 100.0, 0.0))
    returns.append(("R", "undated", make_date(3), None, 90.0))
    reserve_df = finance.refund_reserve(
        create_df(spark, orders, ORDERS.schema),
        create_df(spark, returns, RETURNS.schema),
        as_of=date(2026, 1, 1),
    )
    assert [row[-1] for row in collect_sorted_rows(reserve_df)] == [0] * 16 + [10] * 8


def test_refund_reserve_is_zero_for_months_older_than_max_lag(spark, large_shop):
    nonzero_reserve_df = revenue.refund_reserve(spark, large_shop).filter(
        F.col("reserve") != 0
    )
    assert min(row.year_month for row in nonzero_reserve_df.collect()) == "2026-03"
