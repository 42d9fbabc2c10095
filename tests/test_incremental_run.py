"""Incremental loads match a full rebuild regardless of load order and interruptions."""

import shutil
from pathlib import Path

import pytest

from tests.support import (
    data_files,
    write_tables,
)
from tillworks.cli import main
from tillworks.plans.catalog import sql_for
from tillworks.sources.schemas import CUSTOMER_UPDATES, ORDER_UPDATES

ORDERS = [
    ("O1", "C1", "2024-01-30", "sent", 10.0, 0.0),
    ("O2", "C1", "2024-02-02", "sent", 20.0, 0.0),
    ("O3", "C2", "2024-04-01", "sent", 30.0, 0.0),
    ("O3", "C2", "01/04/2024", "sent", 30.0, 0.0),
    ("O4", "C3", "2024-06-01", "sent", 40.0, 0.0),
]
CUSTOMERS = [("C1", None, "X", "Basic", None), ("C2", None, "X", "plus", None)]
SHOP_TABLES = {
    "shop_orders": ORDERS,
    "shop_customers": CUSTOMERS,
    "shop_order_items": [
        (f"I{i}", f"O{i % 5 + 1}", "P1", 1, 1.0, "toys") for i in range(8)
    ],
    "shop_returns": [(f"R{i}", f"O{i}", "2024-07-01", None, 15.0) for i in range(1, 6)],
}
DELETION_OF_O1 = (True, "O1", *(None,) * 5)


@pytest.fixture(scope="module")
def first_load(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("first")
    assert (
        main(
            [
                "load",
                write_tables(base_dir / "raw", SHOP_TABLES),
                f"{base_dir}/out",
                "--first",
            ]
        )
        == 0
    )
    return base_dir / "out"


def test_incremental_load_requires_initial_load(spark, odd_shop, tmp_path):
    assert main(["load", odd_shop, str(tmp_path)]) == 1
