"""Large tables are shuffled no more often than a job needs, and the rows stay the same."""

import re
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    data_files,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    settings,
    write_part,
    write_tables,
)
from tillworks.operators import joins, lanes, products, star
from tillworks.plans import catalog
from tillworks.sources.schemas import FEEDS, TEXT, schema_of
from tillworks.sources.tables import Tables
from tillworks.storage import partitioned
from tillworks.storage.compaction import compact
from tillworks.storage.partitioned import PartitionLayout, PartitionedTable, by_month

SCHEMA = schema_of(order_id=TEXT, order_date=TEXT)
# Four items in January, four in February and one in March.
SHOP_TABLES = {
    "shop_customers": [("C1", None, "X", "basic", None)],
    "shop_orders": [
        (f"O{at}", "C1", f"2024-0{at}-05", "sent", 1.0, 0.0) for at in (1, 2, 3)
    ],
    "shop_order_items": [
        (f"I{at}", f"O{at // 4 + 1}", "P1", 1, 1.0, "toys") for at in range(9)
    ],
}


@pytest.fixture
def shop(spark, tmp_path):
    return Tables(spark, write_tables(tmp_path / "raw", SHOP_TABLES))


@contextmanager
def items_shuffled_by_month():
    """Collect the ids of those items, while a month of four rows counts as a large one."""
    found, rebalance = [], PartitionLayout.rebalance

    def recording(layout, placed):
        if {"item_id", "month"} <= set(placed.columns):
            found.extend(row.item_id for row in placed.collect())
        return rebalance(layout, placed)

    with mock.patch.object(partitioned, "_LEAST_ROWS_PER_SCAN", 4):
        with mock.patch.object(PartitionLayout, "rebalance", recording):
            yield found


def create_skewed_orders_df(spark):
    """Two large months and a few undated rows, all of them spread over four tasks."""
    day = F.when(
        F.col("id") % 1000 > 0, F.format_string("2024-0%d-05", F.col("id") % 2 + 1)
    )
    rows = spark.range(0, 30_000, 1, 4)
    return rows.select(
        F.col("id").cast("string").alias("order_id"), day.alias("order_date")
    )


def count_shuffles_with_column(frame, column):
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_final_plan(frame))
    return sum(f"{column}#" in names for names in inputs)


def test_sifting_keeps_every_row_and_misses_no_match_even_in_a_crowded_sieve(spark):
    rows = create_skewed_orders_df(spark)
    keys = rows.filter("order_id LIKE '%00'").select("order_id")
    with mock.patch.object(joins, "_SIEVE_WORDS", 8):
        near, far = joins.split_by_possible_match(rows, keys, ["order_id"])
    assert collect_sorted_rows(near.union(far)) == collect_sorted_rows(rows)
    assert far.count() > 10_000 and far.join(keys, "order_id").isEmpty()
    assert count_shuffles_with_column(far, "order_date") == 0


def test_large_months_get_a_task_and_a_file_each(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, by_month())
    rows = create_skewed_orders_df(spark)
    table.replace_partitions([(2024, 1), (2024, 2), (None, None)], rows)
    assert collect_sorted_rows(table.rows()) == collect_sorted_rows(rows)
    assert len(data_files(tmp_path)) == 3
    dated = table.layout.gather(table.read([(2024, 1), (2024, 2)]))
    assert dated.select(F.spark_partition_id()).distinct().count() == 2


def test_the_stream_publishes_large_months_without_a_shuffle(spark, shop):
    with items_shuffled_by_month() as shuffled:
        assert (
            catalog.plans()["stream_enriched_orders"](spark, shop.folder).count() == 9
        )
    assert shuffled == ["I8"]


def test_compaction_shuffles_only_small_months(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, by_month())
    rows = create_skewed_orders_df(spark)
    table.layout.scatter(rows, table.path)
    with mock.patch.object(
        partitioned, "null_safe_join", wraps=joins.null_safe_join
    ) as dealing:
        report = collect_sorted_rows(compact(table, 8_000))
    assert dealing.call_args.args[0].count() == 30
    assert collect_sorted_rows(table.rows()) == collect_sorted_rows(rows)
    assert all(after in ((2, 3) if year else (1,)) for year, _, _, after in report)


def test_the_mart_publishes_large_months_without_a_shuffle(spark, shop):
    with items_shuffled_by_month() as shuffled:
        assert catalog.plans()["publish_sales_mart"](spark, shop.folder).count() == 9
    assert shuffled == ["I8"]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_dimension_too_large_to_broadcast_joins_like_any_other(spark, how):
    rows = create_df(
        spark, enumerate(["a", "a", "a", "b", "unknown", None]), "id int, key string"
    )
    members = create_df(
        spark, [("a", 1), ("b", 2), ("c", 3), (None, 0)], "key string, number int"
    )
    with mock.patch.multiple(
        star, broadcast_if_small=lambda rows: rows, _POPULAR_MEMBERS=1
    ):
        joined = star.join_dimension(rows, members, how)
    assert collect_sorted_rows(joined) == collect_sorted_rows(
        rows.join(members, "key", how)
    )


@pytest.mark.parametrize("hot", [[], ["O1"]])
def test_category_return_rates_come_from_product_counts_alone(shop, tmp_path, hot):
    more = [("I9", "O1", "P2", 1, 1.0, "toys"), ("I10", "O1", "P2", 1, 1.0, None)]
    write_part(tmp_path / "raw", "shop_order_items", more, 1)
    write_part(tmp_path / "raw", "shop_returns", [("R1", "O1", None, None, 1.0)], 1)
    with mock.patch.object(lanes, "hot_keys", return_value=hot):
        rates = products.product_return_rates(shop.orders, shop.items, shop.returns)
    assert collect_sorted_rows(rates) == [
        ("toys", "P1", 3, 1, 1 / 3, 1 / 3),
        ("toys", "P2", 1, 1, 1.0, 1 / 3),
        (None, "P2", 1, 1, 1.0, 1.0),
    ]
    assert "order_id" not in get_final_plan(rates)


def test_items_are_cleaned_in_one_shuffle_and_no_hash_table(spark, shop, tmp_path):
    free = [("I9", "O1", "P1", 1, price, None) for price in (-0.0, 0.0, -0.0)]
    write_part(
        tmp_path / "raw",
        "shop_order_items",
        [*free, *SHOP_TABLES["shop_order_items"]],
        1,
    )
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        cleaned = catalog.plans()["clean_order_items"](spark, shop.folder)
        assert (
            "Aggregate" not in get_final_plan(cleaned)
            and count_shuffles_with_column(cleaned, "item_id") == 1
        )
    assert repr(collect_sorted_rows(cleaned)) == repr(
        [*SHOP_TABLES["shop_order_items"], free[1]]
    )
