"""Plans that build and publish the enriched layer and report the records excluded from it."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs import mart, publish
from tillworks.operators import enrichment
from tillworks.operators.cleaning import clean_customers, clean_orders
from tillworks.plans.inputs import load_sales
from tillworks.sources.tables import Tables
from tillworks.storage.scratch import scratch_path


def orders_with_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clean orders to customer attributes, dropping orders with no matching customer."""
    tables = Tables(spark, data_dir)
    orders = clean_orders(tables.orders)
    customers = clean_customers(tables.customers)
    return enrichment.orders_with_customers(orders, customers)


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item with its order and customer attributes and the order's net amount."""
    return enrichment.enrich(load_sales(spark, data_dir))


def orphaned_order_items(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write items with no matching clean order to a separate output."""
    tables = Tables(spark, data_dir)
    path = f"{output_dir or scratch_path(spark, 'orphans')}/orphaned_order_items"
    return publish.publish_orphans(tables.items, tables.orders, path)


def dropped_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders excluded from the enriched layer, with the reason and the amount affected."""
    tables = Tables(spark, data_dir)
    return enrichment.dropped_orders(tables.orders, tables.customers, tables.items)


def order_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish exactly one row per order, so reports can sum amounts without double counting."""
    tables = Tables(spark, data_dir)
    facts = enrichment.order_facts(
        tables.orders, tables.customers, tables.items, tables.returns
    )
    path = f"{output_dir or scratch_path(spark, 'facts')}/order_facts"
    return publish.publish_by_month(facts, path)


def publish_enriched_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the enriched rows partitioned by year and month, and return a partition summary."""
    target_dir = output_dir or scratch_path(spark, "publish")
    return publish.partition_summary(
        publish.publish_enriched(load_sales(spark, data_dir), target_dir)
    )


def publish_sales_mart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish item sales facts and customer and product dimensions with stable surrogate keys."""
    return mart.publish_mart(
        Tables(spark, data_dir), output_dir or scratch_path(spark, "mart")
    )


def quality_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish under the default and strict quality gates, and report the results of each."""
    sales = load_sales(spark, data_dir)
    return publish.publish_under_gates(sales, output_dir or scratch_path(spark, "gate"))
