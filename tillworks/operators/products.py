"""Product sales and return metrics computed from the raw sources."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import year_month
from tillworks.functions.money import (
    has_positive_quantity_and_price,
    line_value,
    zero_if_null,
    round_money,
)
from tillworks.operators import entities
from tillworks.operators.cleaning import drop_nulls
from tillworks.operators.joins import null_safe_join
from tillworks.operators.lanes import KeyStrategy, apply_key_strategies
from tillworks.operators.ordering import top_n_per_group, running_totals
from tillworks.storage.scratch import materialize


def revenue_pareto(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Rank all products by item revenue and compute the cumulative revenue share."""
    priced_items = drop_nulls(items, "item_id", "product_id").filter(
        has_positive_quantity_and_price()
    )

    def filter_to_valid_orders(strategy: KeyStrategy) -> DataFrame:
        return strategy.matching(
            strategy.distinct(priced_items), entities.valid_orders(orders)
        )

    revenue = (
        apply_key_strategies("order_id", [items], filter_to_valid_orders)
        .groupBy("product_id")
        .agg(round_money(F.sum(line_value())).alias("revenue"))
    )
    amounts = {"products": F.lit(1), "revenue": F.col("revenue")}
    ranked = running_totals(revenue, [], [F.desc("revenue"), "product_id"], amounts)
    # The running and total sums add in different orders, so floating-point error could otherwise
    # keep the final share from being exactly 1.
    cumulative_revenue = F.when(
        F.col("running_products") < F.col("total_products"),
        F.least("running_revenue", "total_revenue"),
    ).otherwise(F.col("total_revenue"))
    return ranked.select(
        "product_id",
        "revenue",
        F.col("running_products").alias("revenue_rank"),
        F.try_divide(cumulative_revenue, "total_revenue").alias("cumulative_share"),
    )


def monthly_best_sellers(orders: DataFrame, items: DataFrame, top_n: int) -> DataFrame:
    """Return the top products by units per category and month, with the previous month's units."""
    sold_items = drop_nulls(items, "item_id", "product_id").filter(
        F.col("quantity") > 0
    )

    def join_order_dates(strategy: KeyStrategy) -> DataFrame:
        return strategy.join(
            strategy.own(entities.order_days(orders)), strategy.distinct(sold_items)
        )

    monthly_units = materialize(
        apply_key_strategies("order_id", [items], join_order_dates)
        .groupBy(F.trunc("day", "month").alias("month"), "category", "product_id")
        .agg(F.sum("quantity").alias("units"))
    )
    order_by = [F.desc("units"), "product_id"]
    top_products = top_n_per_group(
        monthly_units, ["month", "category"], order_by, top_n, "units_rank"
    )
    previous_units = monthly_units.withColumnRenamed("units", "before")
    previous_units = previous_units.withColumn("month", F.add_months("month", 1))
    return null_safe_join(
        top_products, previous_units, ["month", "category", "product_id"], "left"
    ).select(
        year_month("month").alias("year_month"),
        "category",
        "product_id",
        "units",
        "units_rank",
        zero_if_null("before").alias("previous_units"),
    )


def product_return_rates(
    orders: DataFrame, items: DataFrame, returns: DataFrame
) -> DataFrame:
    """Compute the order return rate of each product and of its category.

    A return references an order rather than an item, so it counts for every product in that order.
    """
    returned_ids = drop_nulls(returns, "return_id").select("order_id").distinct()
    order_ids = entities.valid_orders(orders).select("order_id").distinct()
    return_flags = order_ids.join(
        returned_ids.withColumn("returned", F.lit(True)), "order_id", "left"
    )
    order_products = drop_nulls(items, "item_id", "product_id").select(
        "order_id", "category", "product_id"
    )

    def join_return_flags(strategy: KeyStrategy) -> DataFrame:
        return strategy.join(
            strategy.own(return_flags),
            strategy.distinct_with_firsts(order_products, "opens_category"),
        )

    lines = apply_key_strategies("order_id", [items], join_return_flags)
    # Count each order once per category by attributing it to its first product in that category.
    products = lines.groupBy("category", "product_id").agg(
        F.count("*").alias("order_count"),
        F.count_if("returned").alias("returned_orders"),
        (F.count_if("returned") / F.count("*")).alias("return_rate"),
        F.count_if("opens_category").alias("firsts"),
        F.count_if(F.col("opens_category") & F.col("returned")).alias(
            "returned_firsts"
        ),
    )
    products = materialize(products)
    category_rate = F.sum("returned_firsts") / F.sum("firsts")
    categories = products.groupBy("category").agg(
        category_rate.alias("category_return_rate")
    )
    return null_safe_join(
        products.drop("firsts", "returned_firsts"), categories, ["category"]
    )
