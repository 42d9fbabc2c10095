"""The regular and hot-key strategies give the same results, and sampling detects skewed keys."""

import math
import random
import re
from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    settings,
)
from tillworks.operators import lanes
from tillworks.operators.cleaning import clean_items
from tillworks.operators.enrichment import Sales, enrich
from tillworks.operators.lanes import (
    HotKeyStrategy,
    RegularKeyStrategy,
    hot_keys,
    apply_key_strategies,
    deduplicate_hot_keys,
)
from tillworks.plans import catalog
from tillworks.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS


@pytest.fixture(params=[RegularKeyStrategy, HotKeyStrategy])
def lane(spark, request):
    return request.param("key", F.col("key") != "elsewhere")


@pytest.fixture
def rows(spark):
    rng = random.Random(4)
    column_values = (
        ["a", "b", "", "elsewhere", None],
        ["x", None],
        [0.0, -0.0, math.nan, 1.5, None],
    )
    records = [tuple(map(rng.choice, column_values)) for _ in range(300)]
    return create_df(spark, records, "key string, label string, amount double")


def test_distinct_deduplicates_nulls_nans_and_signed_zeros(lane, rows):
    assert_same_rows(
        collect_sorted_rows(lane.distinct(rows)),
        collect_sorted_rows(lane.own(rows).distinct()),
    )
    assert collect_sorted_rows(lane.distinct(rows.select("key"))) == [
        ("",),
        ("a",),
        ("b",),
    ]


def test_aggregates_match_plain_group_by(lane, rows):
    filtered_df = lane.own(rows)
    grouped_df = lane.grouped(rows, ["amount", "key"], labels=F.count("label"))
    assert_same_rows(
        collect_sorted_rows(grouped_df),
        collect_sorted_rows(filtered_df.groupBy("amount", "key").agg(F.count("label"))),
    )
    totals_df = lane.with_totals(filtered_df, size=F.count("*"))
    assert_same_rows(
        collect_sorted_rows(totals_df),
        collect_sorted_rows(
            filtered_df.join(filtered_df.groupBy("key").count(), "key")
        ),
    )


def test_semi_join_adds_no_duplicates_and_excludes_other_strategy_keys(lane, rows):
    matched_df = lane.matching(rows, rows.filter(F.col("key").isin("a", "elsewhere")))
    assert_same_rows(
        collect_sorted_rows(matched_df),
        collect_sorted_rows(rows.filter(F.col("key") == "a")),
    )


def test_only_keys_that_would_overload_a_task_are_hot(spark):
    row_id = F.col("id")
    key = (
        F.when(row_id % 3 == 0, -1)
        .when(row_id % 100 == 1, -2)
        .when(row_id % 3 == 1, row_id)
    )
    df = spark.range(3_000_000).select(key.alias("key"))
    assert hot_keys("key", [df]) == [-1]
    with settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        assert hot_keys("key", [df]) == [-2, -1]
    assert hot_keys("key", [df.limit(0)]) == []

    counts_df = apply_key_strategies(
        "key", [df], lambda strategy: strategy.grouped(df, ["key"], size=F.count("*"))
    )
    expected_df = df.agg(F.count_distinct("key"), F.count("key"))
    assert collect_sorted_rows(
        counts_df.agg(F.count("*"), F.sum("size"))
    ) == collect_sorted_rows(expected_df)


def test_deduplicates_hot_and_null_keys_but_keeps_rare_duplicates(spark):
    row_id = F.col("id")
    key = F.when(row_id < 1000, (row_id % 500).cast("string")).when(
        row_id % 2 == 0, "common"
    )
    df = spark.range(60_000).select(key.alias("key"))
    deduplicated_df = deduplicate_hot_keys(df, "key")
    assert deduplicated_df.count() == 1002
    assert collect_sorted_rows(deduplicated_df.distinct()) == collect_sorted_rows(
        df.distinct()
    )


def test_hot_customer_is_spread_across_partitions_while_orders_use_regular_strategy(
    spark,
):
    orders = [(f"O{i}", f"C{i}", None, None, 1.0, 0.0) for i in (1, 1, 2)]
    items = [(f"I{i}", f"O{i}", "P1", 1, 1.0, None) for i in (1, 1, 2)]
    ids_df = spark.range(30_001)
    versions_df = ids_df.selectExpr(
        "if(id = 0, 'C2', 'C1') AS customer_id", "string(id) AS email"
    )
    sales = Sales.from_raw(
        create_df(spark, orders, ORDERS.schema),
        versions_df.to(CUSTOMERS.schema),
        create_df(spark, items, ORDER_ITEMS.schema),
    )
    assert sales.hot_customers == ["C1"]
    assert [type(part.lane) for part in sales.parts] == [RegularKeyStrategy]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_counts = (
            enrich(sales).groupBy(F.spark_partition_id()).count().collect()
        )
    sizes = [size for _, size in partition_counts]
    assert sum(sizes) == 30_001 and max(sizes) < 15_000


def test_rolling_counts_with_hot_order_reuse_materialized_clean_items(
    spark, small_shop
):
    with mock.patch.object(lanes, "hot_keys", return_value=["O0000000001"]):
        counts_df = catalog.plans()["rolling_order_counts"](spark, small_shop)
    assert not any(small_shop in file for file in counts_df.inputFiles())
    shuffled_columns = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_final_plan(counts_df)
    )
    assert not any(
        "item_id" in columns and "customer_id" in columns
        for columns in shuffled_columns
    )


@pytest.mark.parametrize(
    "name", ["enriched_orders", "category_revenue_share", "order_total_reconciliation"]
)
def test_items_are_shuffled_once(spark, small_shop, name):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = get_final_plan(catalog.plans()[name](spark, small_shop))
    shuffled_columns = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert sum("item_id" in columns for columns in shuffled_columns) == 1


def test_clean_items_scales_partition_count_with_input_size(spark):
    ids_df = spark.range(2_400_000).selectExpr("string(id % 2300000) AS item_id")
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        cleaned_df = clean_items(ids_df.to(ORDER_ITEMS.schema))
        sizes = [
            size
            for _, size in cleaned_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(sizes) == 2_300_000 and max(sizes) <= 1_000_000


def test_key_with_high_row_count_is_hot_regardless_of_share(spark):
    row_id = F.col("id")
    df = spark.range(20_000_000).select(F.greatest(row_id, F.lit(400_000)).alias("key"))
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        assert hot_keys("key", [df]) == [400_000]


def test_chained_operations_share_one_shuffle_with_configured_partition_count(
    spark, rows
):
    def build_pipeline(strategy):
        matched_df = strategy.distinct(
            strategy.matching(rows, rows.filter(F.col("key") != "b"))
        )
        counts_df = strategy.grouped(matched_df, ["key", "label"], size=F.count("*"))
        return strategy.join(strategy.distinct(rows.select("key")), counts_df)

    key_filter = F.col("key").isNotNull()
    static_plan_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, static_plan_conf):
        joined_df = build_pipeline(RegularKeyStrategy("key", key_filter, partitions=11))
        shuffle_partitions = re.findall(
            r"\) Exchange\nInput .*label#.*\n.*, (\d+)\), ", get_final_plan(joined_df)
        )
    assert shuffle_partitions == ["11"]
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        build_pipeline(RegularKeyStrategy("key", key_filter))
    )
