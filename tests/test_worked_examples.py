"""Test the reports on a small synthetic dataset against hand-calculated expected results."""

from datetime import date, datetime

import pytest

from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    started_ahead,
    write_tables,
)
from tillworks.plans import catalog

ORDERS, ITEMS = "shop_orders", "shop_order_items"
CUSTOMERS = "shop_customers"
RETURNS = "shop_returns"
JAN, FEB, EPOCH = "2024-01", "2024-02", "1970-01"
JAN_31 = date(2024, 1, 31)
FEB_7 = date(2024, 2, 7)
FEB_8 = date(2024, 2, 8)

# O1 appears three times in two date formats, and O2 has two versions. O3 has a null discount, so
# its net amount is null. O4 has an invalid date and an unknown customer. O5 has a placeholder
# date, and O6 has a null customer ID.
TABLES = {
    ORDERS: [
        ("O1", "C1", "2024-01-31", "sent", 100.0, 10.0),
        ("O1", "C1", "2024-01-31", "sent", 100.0, 10.0),
        ("O1", "C1", "31/01/2024", "sent", 100.0, 10.0),
        ("O2", "C2", "2024-02-07", "sent", 40.0, 0.0),
        ("O2", "C2", "2024-02-08", "Sent ", 50.0, 0.0),
        ("O3", "C3", "2024-02-08", "sent", 30.0, None),
        ("O4", "C9", "2024-2-8", "sent", -20.0, 0.0),
        ("O5", "C2", "1970-01-01", "sent", 20.0, 50.0),
        ("O6", None, "2024-02-01", "sent", 5.0, 0.0),
        ("O7", "C1", "2024-02-29", "sent", 10.0, 0.0),
        (None, "C1", "2024-02-01", None, 7.0, 0.0),
    ],
    ITEMS: [
        ("I1", "O1", "P1", 2, 30.0, "toys"),
        ("I1", "O1", "P1", 2, 30.0, "toys"),
        ("I2", "O1", "P2", 2, 20.0, "books"),
        ("I3", "O2", "P2", 1, 20.0, "books"),
        ("I4", "O2", "P3", 1, 20.0, "books"),
        ("I5", "O3", "P1", 3, None, "toys"),
        ("I6", "O6", "P1", 1, 5.0, "toys"),
        ("I7", "O7", "P3", -1, 10.0, None),
        (None, "O5", "P1", 1, 20.0, "TOYS"),
    ],
    CUSTOMERS: [
        ("C1", "2023-12-31", "A", "Plus", None),
        ("C1", "31/12/2023", "A", "plus", None),
        ("C2", "2023-12-01", "A", "plus", None),
        ("C2", "2024-01-01", "B", "basic", "é@x"),
        ("C3", "2024-03-01", None, None, None),
        ("C4", "2023-12-15", "B", "basic", None),
    ],
    RETURNS: [
        ("R1", "O1", "2024-02-01", "torn", 50.0),
        ("R1", "O1", "01/02/2024", "torn", 50.0),
        ("R2", "O1", "2024-03-01", "torn", 45.0),
        ("R3", "O2", "2024-02-05", "torn", 50.0),
        ("R4", "O4", None, None, -3.0),
        ("R5", "O8", "2024-02-01", "late", 1.0),
        ("R6", None, "2024-02-01", "late", None),
        (None, "O7", "2024-03-01", "late", 99.0),
    ],
    "customer_updates": [
        (1, datetime(2024, 2, 8, 23), "C2", None, "B", "PREMIER", None)
    ],
}

EXPECTED = {
    "revenue_cube": [
        (0, JAN, "A", "plus", 1, 1, 90.0),
        (0, FEB, "A", "plus", 1, 1, 10.0),
        (0, FEB, "B", "basic", 1, 1, 90.0),
        (0, FEB, None, None, 1, 1, None),
        (0, EPOCH, "B", "basic", 1, 1, 10.0),
        (0, None, None, None, 1, 1, -20.0),
        (1, JAN, "A", None, 1, 1, 90.0),
        (1, FEB, "A", None, 1, 1, 10.0),
        (1, FEB, "B", None, 1, 1, 90.0),
        (1, FEB, None, None, 1, 1, None),
        (1, EPOCH, "B", None, 1, 1, 10.0),
        (1, None, None, None, 1, 1, -20.0),
        (2, JAN, None, "plus", 1, 1, 90.0),
        (2, FEB, None, "plus", 1, 1, 10.0),
        (2, FEB, None, "basic", 1, 1, 90.0),
        (2, FEB, None, None, 1, 1, None),
        (2, EPOCH, None, "basic", 1, 1, 10.0),
        (2, None, None, None, 1, 1, -20.0),
        (3, JAN, None, None, 1, 1, 90.0),
        (3, FEB, None, None, 3, 3, 100.0),
        (3, EPOCH, None, None, 1, 1, 10.0),
        (3, None, None, None, 1, 1, -20.0),
        (4, None, "A", "plus", 2, 1, 100.0),
        (4, None, "B", "basic", 2, 1, 100.0),
        (4, None, None, None, 2, 2, -20.0),
        (5, None, "A", None, 2, 1, 100.0),
        (5, None, "B", None, 2, 1, 100.0),
        (5, None, None, None, 2, 2, -20.0),
        (6, None, None, "plus", 2, 1, 100.0),
        (6, None, None, "basic", 2, 1, 100.0),
        (6, None, None, None, 2, 2, -20.0),
        (7, None, None, None, 6, 4, 180.0),
    ],
    "category_revenue_allocated": [
        (JAN, "toys", 54.0),
        (JAN, "books", 36.0),
        (FEB, "books", 90.0),
        (FEB, None, 10.0),
        (EPOCH, None, 10.0),
        (None, None, -20.0),
    ],
    "monthly_revenue_after_refunds": [
        (EPOCH, 10.0, 0.0, 10.0, 10.0),
        (JAN, 90.0, 0.0, 90.0, 100.0),
        (FEB, 100.0, 100.0, 0.0, 100.0),
        ("2024-03", 0.0, 45.0, -45.0, 55.0),
        (None, -20.0, -3.0, -17.0, None),
    ],
    # C2 changes tier late on the day of the second version of O2.
    "revenue_by_tier_at_order": [
        (EPOCH, "basic", 1, 10.0),
        (JAN, "plus", 1, 90.0),
        (FEB, "plus", 1, 10.0),
        (FEB, "basic", 1, 40.0),
        (FEB, "premier", 1, 50.0),
        (FEB, None, 1, None),
    ],
    "new_and_returning_revenue": [
        (JAN, "new", 1, 90.0),
        (FEB, "new", 2, 90.0),
        (FEB, "returning", 1, 10.0),
    ],
    "discount_band_performance": [
        (0, 3, 40.0, 0.0, 47.0, 2 / 3),
        (10, 1, 90.0, 10.0, 95.0, 1.0),
        (50, 1, 10.0, 10.0, None, 0.0),
        (None, 1, None, None, None, 0.0),
    ],
    "customer_summary": [
        ("C1", 2, JAN_31, date(2024, 2, 29), 100.0, 95.0, "books"),
        ("C2", 2, date(1970, 1, 1), FEB_8, 100.0, 50.0, "books"),
        ("C3", 1, FEB_8, FEB_8, 0.0, 0.0, "toys"),
        ("C4", 0, None, None, 0.0, 0.0, None),
    ],
    # With three customers, outranking one scores 2 and outranking both scores 4.
    "customer_rfm_scores": [
        ("C1", 853, 2, 100.0, 4, 2, 2),
        ("C2", 874, 3, 100.0, 1, 4, 2),
        ("C3", 874, 1, 0.0, 1, 1, 1),
    ],
    "signup_cohort_retention": [
        ("2023-12", 1, 3, 1, 1 / 3),
        ("2023-12", 2, 3, 2, 2 / 3),
    ],
    # C1's 31 January order is inside the rolling window for 7 February, but not for 8 February.
    "rolling_active_customers": [
        ("A", date(1970, 1, 1), 1, 1),
        ("A", JAN_31, 1, 1),
        ("A", FEB_7, 1, 2),
        ("A", FEB_8, 1, 1),
        ("A", date(2024, 2, 29), 1, 1),
        ("B", date(1970, 1, 1), 1, 1),
        ("B", FEB_7, 1, 1),
        ("B", FEB_8, 1, 1),
        (None, FEB_8, 1, 1),
    ],
    "order_facts": [
        ("O1", "C1", "2024-01-31", 90.0, "A", "plus", 2, 2, 95.0),
        ("O2", "C2", "2024-02-08", 50.0, "B", "basic", 2, 1, 50.0),
        ("O3", "C3", "2024-02-08", None, None, None, 1, 0, 0.0),
        ("O4", "C9", None, -20.0, None, None, 0, 1, -3.0),
        ("O5", "C2", "1970-01-01", 10.0, "B", "basic", 0, 0, 0.0),
        ("O7", "C1", "2024-02-29", 10.0, "A", "plus", 1, 0, 0.0),
    ],
    "dropped_orders": [
        (None, "C1", "2024-02-01", 7.0, "null_order_id"),
        ("O6", None, "2024-02-01", 5.0, "null_customer_id"),
        ("O4", "C9", None, -20.0, "unknown_customer"),
        ("O5", "C2", "1970-01-01", 10.0, "no_items"),
    ],
    "unmatched_returns": [
        ("R4", "O4", None, None, -3.0, "order_dropped"),
        ("R5", "O8", "2024-02-01", "late", 1.0, "unknown_order"),
        ("R6", None, "2024-02-01", "late", None, "null_order_id"),
    ],
    # O2's refund equals its higher-value version. O4's negative refund exceeds its net amount.
    "over_refunded_orders": [
        ("O1", 90.0, 2, 50.0, 95.0, 5.0),
        ("O4", -20.0, 1, -3.0, -3.0, 17.0),
    ],
    "return_rates_by_order": [
        ("toys", "plus", 1, 2, 2.0),
        ("toys", None, 1, 0, 0.0),
        ("books", "plus", 2, 3, 1.5),
        ("books", "basic", 1, 1, 1.0),
        (None, "plus", 1, 0, 0.0),
    ],
    # The delays are -2, 1 and 30 days.
    "return_delay_by_reason": [("torn", 3, 1, 29 / 3, 1, 30)],
    "product_revenue_pareto": [
        ("P1", 60.0, 1, 3 / 7),
        ("P2", 60.0, 2, 6 / 7),
        ("P3", 20.0, 3, 1.0),
    ],
    "top_products_per_category_month": [
        (JAN, "toys", "P1", 2, 1, 0),
        (JAN, "books", "P2", 2, 1, 0),
        (FEB, "toys", "P1", 3, 1, 2),
        (FEB, "books", "P2", 1, 1, 2),
        (FEB, "books", "P3", 1, 2, 0),
    ],
    "product_return_rates": [
        ("toys", "P1", 2, 1, 0.5, 0.5),
        ("books", "P2", 2, 2, 1.0, 1.0),
        ("books", "P3", 1, 1, 1.0, 1.0),
        (None, "P3", 1, 0, 0.0, 0.0),
    ],
    "column_profile": [
        (ORDERS, "order_id", 11, 1, 7, 2, None, None, None),
        (ORDERS, "customer_id", 11, 1, 4, 2, None, None, None),
        (ORDERS, "order_date", 11, 0, 8, 10, None, None, None),
        (ORDERS, "status", 11, 1, 2, 5, None, None, None),
        (ORDERS, "total_amount", 11, 0, 9, None, -20.0, 100.0, 1),
        (ORDERS, "discount_pct", 11, 1, 3, None, 0.0, 50.0, 0),
        (ITEMS, "item_id", 9, 1, 7, 2, None, None, None),
        (ITEMS, "order_id", 9, 0, 6, 2, None, None, None),
        (ITEMS, "product_id", 9, 0, 3, 2, None, None, None),
        (ITEMS, "quantity", 9, 0, 4, None, -1.0, 3.0, 1),
        (ITEMS, "unit_price", 9, 1, 4, None, 5.0, 30.0, 0),
        (ITEMS, "category", 9, 1, 3, 5, None, None, None),
        (CUSTOMERS, "customer_id", 6, 0, 4, 2, None, None, None),
        (CUSTOMERS, "signup_date", 6, 0, 6, 10, None, None, None),
        (CUSTOMERS, "country", 6, 1, 2, 1, None, None, None),
        (CUSTOMERS, "customer_tier", 6, 1, 3, 5, None, None, None),
        (CUSTOMERS, "email", 6, 5, 1, 3, None, None, None),
        (RETURNS, "return_id", 8, 1, 6, 2, None, None, None),
        (RETURNS, "order_id", 8, 1, 5, 2, None, None, None),
        (RETURNS, "return_date", 8, 1, 4, 10, None, None, None),
        (RETURNS, "reason", 8, 1, 2, 4, None, None, None),
        (RETURNS, "refund_amount", 8, 1, 5, None, -3.0, 99.0, 1),
    ],
    "duplicate_audit": [
        (ORDERS, 11, 1, 9, 8, 7),
        (ITEMS, 9, 1, 7, 7, 7),
        (CUSTOMERS, 6, 0, 6, 5, 4),
        (RETURNS, 8, 1, 7, 6, 6),
    ],
    "conflicting_keys": [
        (ORDERS, "O2", 2, "order_date,status,total_amount"),
        (CUSTOMERS, "C2", 2, "signup_date,country,customer_tier,email"),
    ],
    "order_total_reconciliation": [
        ("O2", 50.0, 2, 0, 40.0, 10.0),
        ("O3", 30.0, 1, 1, 0.0, 30.0),
        ("O4", -20.0, 0, 0, 0.0, -20.0),
        ("O5", 20.0, 0, 0, 0.0, 20.0),
        ("O7", 10.0, 1, 0, -10.0, 20.0),
    ],
    "label_variants": [
        (ORDERS, "status", "Sent ", "sent", 1),
        (ITEMS, "category", "TOYS", "toys", 1),
        (CUSTOMERS, "customer_tier", "Plus", "plus", 1),
    ],
}


@pytest.fixture(scope="module")
def worked_examples(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), TABLES)

    def check_report(report):
        assert_same_rows(
            collect_sorted_rows(catalog.plans()[report](spark, data_dir)),
            EXPECTED[report],
        )

    with started_ahead(request, check_report) as futures:
        yield futures


@pytest.mark.parametrize("report", EXPECTED)
def test_report_matches_expected_rows(request, worked_examples, report):
    worked_examples[request.node.name].result()
