"""Returns analysis: excess refunds, return rates, top customers by refund and return delays."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.jobs import publish
from tillworks.operators import returns
from tillworks.operators.cleaning import clean_returns
from tillworks.operators.enrichment import Sales, enrich, preaggregate
from tillworks.plans.inputs import load_order_values
from tillworks.sources.tables import Tables
from tillworks.storage.scratch import scratch_path


def flagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join returns to the enriched rows and flag refunds that exceed the net amount."""
    tables = Tables(spark, data_dir)
    return returns.flag_returns(
        clean_returns(tables.returns), enrich(_returned_sales(tables))
    )


def unmatched_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find returns with no enriched row, distinguishing unknown orders from dropped orders."""
    tables = Tables(spark, data_dir)
    return returns.unmatched_returns(
        tables.returns, tables.orders, tables.customers, tables.items
    )


def return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the returned item row count and excess refund rate by category and tier."""
    flagged = _preaggregate_returns(
        Tables(spark, data_dir), "category", "customer_tier", "net_amount"
    )
    return returns.return_rates(flagged)


def return_rates_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of distinct returns to distinct orders by category and tier."""
    enriched = load_order_values(spark, data_dir, "category", "customer_tier")
    return returns.return_rates_by_order(Tables(spark, data_dir).returns, enriched)


def top_refund_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the top ten customers by refund total, summed over item rows, to a single CSV file."""
    path = f"{output_dir or scratch_path(spark, 'refunds')}/top_refund_customers"
    return publish.publish_top_refunds(
        _preaggregate_returns(Tables(spark, data_dir), "customer_id"), path
    )


def top_refund_customers_by_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten customers by refund total, counting each return once."""
    enriched = load_order_values(spark, data_dir, "customer_id")
    totals = returns.refund_totals_by_return(Tables(spark, data_dir).returns, enriched)
    return returns.top_refund_customers(totals)


def over_refunded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total refunds exceed the net amount, even if no single refund does."""
    tables = Tables(spark, data_dir)
    return returns.over_refunded_orders(tables.returns, tables.orders)


def return_delay_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from order to return by reason, with exact percentiles."""
    tables = Tables(spark, data_dir)
    return returns.return_delays(tables.returns, tables.orders)


def _preaggregate_returns(tables: Tables, *columns: str) -> DataFrame:
    enriched = preaggregate(_returned_sales(tables), "order_id", *columns)
    return returns.tally_returns(clean_returns(tables.returns), enriched, *columns)


def _returned_sales(tables: Tables) -> Sales:
    return Sales.named_by(tables.returns, tables.orders, tables.customers, tables.items)
