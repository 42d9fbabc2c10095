"""Test star schema versions, categories and surrogate keys on a small, hand-checkable dataset."""

from datetime import date, datetime

import pytest

from tests.support import data_files, collect_sorted_rows, write_part, write_tables
from tillworks.cli import main
from tillworks.jobs.mart import publish_mart
from tillworks.sources.tables import Tables

SHOP_TABLES = {
    "shop_customers": [("C2", None, "X", "Basic", None)],
    "customer_updates": [(1, datetime(2024, 1, 10, 12), "C2", None, "X", "plus", None)],
    "shop_orders": [
        ("O1", "C2", "09/01/2024", None, 1.0, 0.0),
        ("O2", "C2", "2024-01-10", None, 1.0, 0.0),
        ("O3", "C2", None, None, 1.0, 0.0),
        ("O4", "C1", "2024-02-01", None, 1.0, 0.0),
    ],
    "shop_order_items": [
        *[("I1", "O1", "P2", 2, 1.5, "toys")] * 3,
        ("I2", "O2", "P2", None, 1.0, None),
        ("I3", "O3", "P2", 1, 1.0, None),
        ("I4", "O4", None, 1, 4.0, "toys"),
        ("I5", None, "P2", 1, 1.0, "books"),
    ],
}


@pytest.fixture
def shop(spark, tmp_path):
    return Tables(spark, write_tables(tmp_path / "raw", SHOP_TABLES))


def test_facts_use_customer_version_as_of_order_date_and_most_common_category(
    shop, tmp_path
):
    sales_df = publish_mart(shop, f"{tmp_path}/mart")
    columns = (
        "item_id",
        "line_amount",
        "customer_key",
        "customer_tier",
        "product_key",
        "category",
    )
    assert collect_sorted_rows(sales_df.select(*columns)) == [
        ("I1", 3.0, 1, "basic", 1, "books"),
        ("I2", None, 2, "plus", 1, "books"),
        ("I3", 1.0, 0, None, 1, "books"),
        ("I4", 4.0, 0, None, 0, None),
    ]
    assert (tmp_path / "mart/fact_sales/year=2024/month=2").is_dir()


def test_surrogate_keys_are_stable_after_new_members_and_late_version(
    spark, shop, tmp_path
):
    mart_dir = f"{tmp_path}/mart"
    raw_dir = tmp_path / "raw"
    publish_mart(shop, mart_dir)
    write_part(raw_dir, "shop_customers", [("C1", None, "Y", None, None)], 1)
    write_part(raw_dir, "shop_order_items", [("I6", "O1", "P1", 1, 1.0, None)], 1)
    write_part(
        raw_dir,
        "customer_updates",
        [(2, datetime(2024, 1, 5), "C2", None, "Z", None, None)],
        1,
    )
    assert main(["mart", shop.folder, mart_dir]) == 0

    versions_df = spark.read.parquet(f"{mart_dir}/dim_customer")
    assert collect_sorted_rows(
        versions_df.select("customer_key", "customer_id", "version_no", "valid_from")
    ) == [
        (0, None, None, None),
        (1, "C2", 1, None),
        (2, "C2", 3, date(2024, 1, 10)),
        (3, "C1", 1, None),
        (4, "C2", 2, date(2024, 1, 5)),
    ]
    products = collect_sorted_rows(spark.read.parquet(f"{mart_dir}/dim_product"))
    assert products == [(0, None, None), (1, "P2", "books"), (2, "P1", None)]
