"""Approximate queries with stated error bounds, for when exact results need too costly a shuffle."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import estimates
from tillworks.operators.customers import lifetime_spend
from tillworks.operators.enrichment import preaggregate
from tillworks.plans.inputs import load_order_values, load_sales
from tillworks.sources.tables import Tables
from tillworks.storage.outputs import write_table
from tillworks.storage.scratch import scratch_path

ORDER_VALUE_PERCENTILES = (1, 25, 50, 75, 90, 99)


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct buyers by month and category, with subtotals, from persisted sketches."""
    enriched = load_order_values(
        spark, data_dir, "order_date", "category", "customer_id"
    )
    path = f"{output_dir or scratch_path(spark, 'buyers')}/buyer_sketches"
    return estimates.distinct_buyers(
        write_table(estimates.buyer_sketches(enriched), path)
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate net order value percentiles per country, for use as outlier thresholds."""
    tables = Tables(spark, data_dir)
    return estimates.order_value_quantiles(
        tables.orders, tables.customers, ORDER_VALUE_PERCENTILES
    )


def approx_frequent_products(
    spark: SparkSession, data_dir: str, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent products in the raw item feed, with estimated row counts."""
    return estimates.frequent_products(Tables(spark, data_dir).items, min_share)


def approx_spend_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's lifetime spend percentile within their country."""
    enriched = preaggregate(
        load_sales(spark, data_dir), "country", "customer_id", "net_amount"
    )
    return estimates.spend_percentiles(lifetime_spend(enriched))
