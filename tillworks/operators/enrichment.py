"""Join orders to their customers and items, and account for the rows that do not join."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.concurrency import run_concurrently
from tillworks.functions.dates import to_iso_date
from tillworks.functions.money import net_amount, zero_if_null, round_money
from tillworks.operators import entities
from tillworks.operators.cleaning import (
    clean,
    clean_customers,
    drop_nulls,
    drop_missing_keys,
    standardise,
)
from tillworks.operators.joins import (
    SKEW_ROW_THRESHOLD,
    find_skewed_keys,
    flag_match,
    filter_to_key_range,
    compute_salt_counts,
    salted_join,
    split_by_possible_match,
    splittable_join,
    union_by_name,
    semi_join,
    anti_join,
)
from tillworks.operators.lanes import (
    KeyStrategy,
    hot_keys,
    choose_key_strategies,
    apply_key_strategies,
    deduplicate_hot_keys,
)
from tillworks.sources.schemas import CUSTOMERS, ENRICHED_ORDERS, ORDER_ITEMS, ORDERS
from tillworks.storage.scratch import materialize

WEIGHT_COLUMN = "enriched_rows"


class SalesPart(NamedTuple):
    """The cleaned orders and items handled by one key strategy."""

    lane: KeyStrategy
    orders: DataFrame
    items: DataFrame

    @classmethod
    def from_raw(
        cls, strategy: KeyStrategy, orders: DataFrame, items: DataFrame
    ) -> "SalesPart":
        orders = standardise(
            strategy.distinct(drop_missing_keys(orders, ORDERS)), ORDERS
        )
        return cls(
            strategy, orders, strategy.distinct(drop_missing_keys(items, ORDER_ITEMS))
        )


class Sales(NamedTuple):
    """The cleaned inputs to the enriched layer. Each factory method takes raw tables.

    ``hot_customers`` have so many rows that joining them would make each of their orders a hot key.
    """

    customers: DataFrame
    parts: Sequence[SalesPart]
    hot_customers: list[str]

    @classmethod
    def from_raw(
        cls, orders: DataFrame, customers: DataFrame, items: DataFrame
    ) -> "Sales":
        """Build all sales. Orders and items are deduplicated and joined in the same shuffle."""
        strategies, hot_customers = _detect_skew(orders, customers, items)
        parts = [SalesPart.from_raw(strategy, orders, items) for strategy in strategies]
        return cls(clean_customers(customers), parts, hot_customers)

    @classmethod
    def named_by(
        cls,
        order_keys: DataFrame,
        orders: DataFrame,
        customers: DataFrame,
        items: DataFrame,
    ) -> "Sales":
        """Build sales for the orders referenced by ``order_keys``, such as returned orders.

        Filtering happens first, so other orders and their items are never deduplicated.
        """
        strategies, hot_customers = _detect_skew(orders, customers, items)
        parts = [
            SalesPart.from_raw(
                strategy,
                strategy.matching(orders, order_keys),
                strategy.matching(items, order_keys),
            )
            for strategy in strategies
        ]
        return cls(clean_customers(customers), parts, hot_customers)

    @classmethod
    def around(
        cls, orders: DataFrame, customers: DataFrame, items: DataFrame
    ) -> "Sales":
        """Build sales for a materialized batch of orders from the full customer and item tables.

        The large tables are filtered to the batch first, so only matching rows are cleaned.
        """
        items = filter_to_key_range(items, orders, "order_id")
        strategies, hot_customers = _detect_skew(orders, customers, items)
        items, _ = split_by_possible_match(items, orders, ["order_id"])
        parts = [
            SalesPart.from_raw(strategy, orders, strategy.matching(items, orders))
            for strategy in strategies
        ]
        batch_customers = semi_join(
            deduplicate_hot_keys(customers, "customer_id"), orders, ["customer_id"]
        )
        return cls(clean_customers(batch_customers), parts, hot_customers)


def orders_with_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Join each cleaned order to every version of its customer, dropping unmatched orders."""
    return splittable_join(orders, customers, ["customer_id"])


def enrich(sales: Sales) -> DataFrame:
    """Return one row per order item, with its order, customer and order-level net amount."""
    is_hot = F.col("customer_id").isin(sales.hot_customers)
    regular_customers = (
        sales.customers.filter(~is_hot) if sales.hot_customers else sales.customers
    )
    joined_dfs = []
    for strategy, orders, items in sales.parts:
        joined_dfs.append(
            strategy.join(orders_with_customers(orders, regular_customers), items)
        )
        if sales.hot_customers:
            # Join hot customers' orders to items first, before the customer join fans them out.
            hot_order_items = materialize(strategy.join(orders.filter(is_hot), items))
            customer_versions = sales.customers.filter(is_hot)
            salt_counts = find_skewed_keys(
                "customer_id", customer_versions, hot_order_items
            )
            joined_dfs.append(
                salted_join(
                    hot_order_items, customer_versions, "customer_id", salt_counts
                )
            )
    return _to_enriched_schema(union_by_name(joined_dfs))


def preaggregate_orders(customer_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the `orders_with_customers` rows with cleaned items, weighted as in `preaggregate`."""
    items_per_order = items.groupBy("order_id").agg(F.count("*").alias(WEIGHT_COLUMN))
    return splittable_join(customer_orders, items_per_order, ["order_id"]).withColumn(
        "net_amount", net_amount()
    )


def order_salt_counts(preaggregated: DataFrame) -> dict[str, int]:
    """Compute `join_items` salt counts from materialized `preaggregate_orders`; reads no items."""
    large_orders = preaggregated.filter(
        F.col(WEIGHT_COLUMN) > SKEW_ROW_THRESHOLD
    ).groupBy("order_id")
    return compute_salt_counts(
        large_orders.agg(
            F.count("*").alias("heads"), F.max(WEIGHT_COLUMN).alias("lines")
        )
    )


def join_items(
    customer_orders: DataFrame,
    items: DataFrame,
    salt_counts: Mapping[str, int],
    how: str = "inner",
) -> DataFrame:
    """Enrich cleaned items with `orders_with_customers`, salting the orders in ``salt_counts``.

    A left join also keeps items with no matching order.
    """
    return _to_enriched_schema(
        salted_join(
            items, customer_orders.drop(WEIGHT_COLUMN), "order_id", salt_counts, how
        )
    )


def preaggregate(sales: Sales, *columns: str) -> DataFrame:
    """Pre-aggregate the given enriched columns; each row represents `row_weight` enriched rows.

    Items and customers are counted before the join, so an order with a million items produces one
    row. Reports on enriched data accept either this form or the full one.
    """

    def count_by_key(df: DataFrame, key: str, count_column: str) -> DataFrame:
        group_columns = [name for name in df.columns if name == key or name in columns]
        return df.groupBy(*group_columns).agg(F.count("*").alias(count_column))

    joined = union_by_name(
        strategy.join(orders, count_by_key(items, "order_id", "lines"))
        for strategy, orders, items in sales.parts
    ).withColumn("net_amount", net_amount())
    joined = orders_with_customers(
        joined, count_by_key(sales.customers, "customer_id", "accounts")
    )
    return joined.select(
        *columns, (F.col("accounts") * F.col("lines")).alias(WEIGHT_COLUMN)
    )


def values_per_order(
    orders: DataFrame, customers: DataFrame, items: DataFrame, *columns: str
) -> DataFrame:
    """Compute the distinct ``order_id`` and ``columns`` of the enriched rows from the raw tables.

    Duplicates do not affect the result, so only the required columns are read and shuffled.
    """

    def prune_columns(df: DataFrame, *keys: str) -> DataFrame:
        return df.select(*(name for name in df.columns if name in keys + columns))

    customer_values = prune_columns(
        standardise(customers, CUSTOMERS), "customer_id"
    ).distinct()
    order_values = prune_columns(standardise(orders, ORDERS), "order_id", "customer_id")
    order_values = deduplicate_hot_keys(order_values, "order_id")
    customer_orders = prune_columns(
        orders_with_customers(order_values, customer_values), "order_id"
    )
    item_values = prune_columns(drop_missing_keys(items, ORDER_ITEMS), "order_id")

    def join_distinct(strategy: KeyStrategy) -> DataFrame:
        return strategy.join(
            strategy.distinct(customer_orders), strategy.distinct(item_values)
        )

    return apply_key_strategies("order_id", [orders, items], join_distinct)


def row_weight(enriched: DataFrame) -> Column:
    """Return how many enriched rows each row represents: its `preaggregate` count, otherwise 1."""
    return F.col(WEIGHT_COLUMN) if WEIGHT_COLUMN in enriched.columns else F.lit(1)


def orphaned_items(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return cleaned items that match no order with a customer id. Only these are deduplicated."""
    items = deduplicate_hot_keys(drop_missing_keys(items, ORDER_ITEMS), "item_id")
    orphans = clean(
        anti_join(items, drop_nulls(orders, "customer_id"), ["order_id"]), ORDER_ITEMS
    )
    return orphans.select(
        "order_id", *(name for name in items.columns if name != "order_id")
    )


def item_counts(items: DataFrame) -> DataFrame:
    """Return ``item_count`` per order: the number of distinct item rows that have an id."""

    def count_items(strategy: KeyStrategy) -> DataFrame:
        distinct_items = strategy.distinct(drop_missing_keys(items, ORDER_ITEMS))
        return distinct_items.groupBy("order_id").agg(F.count("*").alias("item_count"))

    return apply_key_strategies("order_id", [items], count_items)


def dropped_orders(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the distinct raw orders that enrichment drops, with the first reason that applies."""
    df = deduplicate_hot_keys(orders, "order_id")
    df = flag_match(df, customers, ["customer_id"], "has_customer")
    df = flag_match(df, drop_nulls(items, "item_id"), ["order_id"], "has_items")
    reason = (
        F.when(F.col("order_id").isNull(), "null_order_id")
        .when(F.col("customer_id").isNull(), "null_customer_id")
        .when(~F.col("has_customer"), "unknown_customer")
        .when(~F.col("has_items"), "no_items")
    )
    dropped = df.filter(reason.isNotNull()).distinct()
    return dropped.select(
        "order_id",
        "customer_id",
        to_iso_date("order_date").alias("order_date"),
        net_amount().alias("net_amount"),
        reason.alias("drop_reason"),
    )


def order_facts(
    orders: DataFrame, customers: DataFrame, items: DataFrame, returns: DataFrame
) -> DataFrame:
    """Build exactly one fact row per order from the raw sources, so sums do not double-count."""
    items_per_order = item_counts(items.select("order_id", "item_id"))
    facts = entities.latest_orders(orders).join(items_per_order, "order_id", "left")
    facts = facts.join(entities.refunds_per_order(returns), "order_id", "left")
    facts = splittable_join(
        facts, entities.customer_profiles(customers), ["customer_id"], "left"
    )
    return facts.select(
        "order_id",
        "customer_id",
        F.col("day").cast("string").alias("order_date"),
        "net_amount",
        "country",
        "customer_tier",
        zero_if_null("item_count").alias("item_count"),
        zero_if_null("return_count").alias("return_count"),
        round_money(zero_if_null("refund_total")).alias("refund_total"),
    )


def _detect_skew(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> list[list]:
    """Return the key strategies for ``order_id`` and the hot customer ids."""
    return run_concurrently(
        customers.sparkSession,
        lambda: choose_key_strategies("order_id", [orders, items]),
        lambda: hot_keys("customer_id", [customers]),
    )


def _to_enriched_schema(joined: DataFrame) -> DataFrame:
    df = joined.withColumn("net_amount", net_amount())
    schema_columns = ENRICHED_ORDERS.fieldNames()
    return df.select(
        *schema_columns, *(name for name in df.columns if name not in schema_columns)
    )
