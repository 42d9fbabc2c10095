"""Reduce the raw sources to the grain of a report, so join fan-out does not inflate its metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import parse_date
from tillworks.functions.money import line_value, net_amount
from tillworks.functions.text import lower_case
from tillworks.operators.cleaning import drop_nulls, drop_missing_keys
from tillworks.sources.schemas import CUSTOMERS, ORDERS, RETURNS


def valid_orders(orders: DataFrame) -> DataFrame:
    """Return orders that have both ids, adding ``day`` and ``net_amount``. Duplicates are kept."""
    return drop_missing_keys(orders, ORDERS).withColumns(
        {"day": parse_date("order_date"), "net_amount": net_amount()}
    )


def select_version_columns(orders: DataFrame) -> DataFrame:
    """Select the `valid_orders` columns that identify a version; status changes are ignored."""
    columns = "order_id", "customer_id", "day", "total_amount", "discount_pct"
    return valid_orders(orders).select(*columns)


def order_versions(orders: DataFrame) -> DataFrame:
    """Return one row per distinct combination of order, customer, day and amounts."""
    return (
        select_version_columns(orders).distinct().withColumn("net_amount", net_amount())
    )


def latest_orders(orders: DataFrame) -> DataFrame:
    """Return the latest version of each order by day, breaking ties by the greatest amounts."""
    version = F.struct("day", "total_amount", "discount_pct", "customer_id")
    return (
        valid_orders(orders)
        .groupBy("order_id")
        .agg(F.max(version).alias("version"))
        .select("order_id", "version.*")
        .withColumn("net_amount", net_amount())
    )


def order_days(orders: DataFrame) -> DataFrame:
    """Return one row per dated order, with the earliest ``day`` among its source records."""
    days = valid_orders(orders).groupBy("order_id").agg(F.min("day").alias("day"))
    return drop_nulls(days, "day")


def active_days(orders: DataFrame) -> DataFrame:
    """Return the distinct ``customer_id`` and ``day`` pairs that have an order."""
    return (
        drop_nulls(valid_orders(orders), "day").select("customer_id", "day").distinct()
    )


def main_categories(items: DataFrame) -> DataFrame:
    """Return the ``main_category`` and ``main_value`` of each order's highest-value item."""
    value_and_category = F.struct(
        line_value().alias("main_value"), F.col("category").alias("main_category")
    )
    return (
        drop_nulls(items, "item_id", "order_id")
        .groupBy("order_id")
        .agg(F.max(value_and_category).alias("dearest"))
        .select("order_id", "dearest.*")
    )


def customer_profiles(customers: DataFrame) -> DataFrame:
    """Return one row per customer, resolving conflicts by the greatest (country, tier) pair."""
    profile = F.struct("country", lower_case("customer_tier").alias("customer_tier"))
    return (
        drop_missing_keys(customers, CUSTOMERS)
        .groupBy("customer_id")
        .agg(F.max(profile).alias("profile"))
        .select("customer_id", "profile.*")
    )


def distinct_refunds(returns: DataFrame) -> DataFrame:
    """Deduplicate returns by return id, order and amount, ignoring date and reason."""
    return (
        drop_missing_keys(returns, RETURNS)
        .select("return_id", "order_id", "refund_amount")
        .distinct()
    )


def dated_refunds(returns: DataFrame) -> DataFrame:
    """Deduplicate returns by return id, order, ``day`` and amount, for booking by return month."""
    dated_returns = drop_missing_keys(returns, RETURNS).withColumn(
        "day", parse_date("return_date")
    )
    return dated_returns.select(
        "return_id", "order_id", "day", "refund_amount"
    ).distinct()


def refunds_per_order(returns: DataFrame) -> DataFrame:
    """Aggregate `distinct_refunds` to ``return_count`` and ``refund_total`` per returned order."""
    return (
        distinct_refunds(returns)
        .groupBy("order_id")
        .agg(
            F.count_distinct("return_id").alias("return_count"),
            F.sum("refund_amount").alias("refund_total"),
        )
    )
