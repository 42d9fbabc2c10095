"""Product plans: sales rankings, return rates and market basket analysis."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import baskets, products
from tillworks.sources.tables import Tables


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by item revenue, with cumulative shares to show revenue concentration."""
    tables = Tables(spark, data_dir)
    return products.revenue_pareto(tables.orders, tables.items)


def top_products_per_category_month(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return the top products by units per category and month, with the previous month's units."""
    tables = Tables(spark, data_dir)
    return products.monthly_best_sellers(tables.orders, tables.items, count)


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order return rate of each product and of its category."""
    tables = Tables(spark, data_dir)
    return products.product_return_rates(tables.orders, tables.items, tables.returns)


def product_pairs(spark: SparkSession, data_dir: str, min_orders: int = 3) -> DataFrame:
    """Find pairs of products bought together, with each pair's order count and lift."""
    return baskets.product_pairs(
        baskets.basket_lines(Tables(spark, data_dir).items), min_orders
    )


def frequent_product_sets(
    spark: SparkSession,
    data_dir: str,
    max_size: int = 4,
    min_orders: int = 5,
    one_basket_in: int = 2000,
) -> DataFrame:
    """Find frequent itemsets of two or more products ordered together."""
    lines = baskets.basket_lines(Tables(spark, data_dir).items)
    return baskets.frequent_itemsets(lines, max_size, min_orders, one_basket_in)


def product_centrality(
    spark: SparkSession, data_dir: str, min_orders: int = 3
) -> DataFrame:
    """Compute each product's centrality in the co-purchase graph."""
    lines = baskets.basket_lines(Tables(spark, data_dir).items)
    return baskets.product_centrality(lines, min_orders)
