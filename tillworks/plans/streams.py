"""Entry points that run the streaming jobs over all currently available files.

When rerun with the same ``output_dir``, each job resumes and processes only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.tables import MICRO_BATCH_BYTES, Tables, TableStreams
from tillworks.storage.scratch import scratch_path
from tillworks.streaming.ingest import CleanOrders, CsvIngest
from tillworks.streaming.matching import EnrichedOrders, ExcessRefundAlerts
from tillworks.streaming.reports import (
    CategoryRevenueShare,
    TopRefundCustomers,
    OrderUpdateQualityMonitor,
)
from tillworks.streaming.tables import CurrentOrders, RollingOrderCounts


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = MICRO_BATCH_BYTES,
) -> DataFrame:
    """Ingest each CSV file once into typed tables and a quarantine, and count the outcomes."""
    job = CsvIngest(spark, output_dir or scratch_path(spark, "stream"))
    lines = TableStreams(spark, data_dir, batch_bytes).csv_lines
    return job.catch_up(lines, lambda: Tables(spark, data_dir).csv_lines)


def stream_clean_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the order stream, dropping exact duplicates regardless of how late they arrive."""
    job = CleanOrders(spark, output_dir or scratch_path(spark, "stream"))
    return job.catch_up(TableStreams(spark, data_dir).orders)


def stream_enriched_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the enriched table from the order and item streams; either side may arrive first."""
    streams = TableStreams(spark, data_dir)
    job = EnrichedOrders(spark, output_dir or scratch_path(spark, "stream"))
    return job.catch_up(
        streams.orders, streams.items, Tables(spark, data_dir).customers
    )


def stream_category_revenue_share(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update monthly category revenue and revenue shares from the order stream."""
    tables = Tables(spark, data_dir)
    job = CategoryRevenueShare(spark, output_dir or scratch_path(spark, "stream"))
    return job.catch_up(
        TableStreams(spark, data_dir).orders, tables.customers, tables.items
    )


def stream_rolling_order_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain rolling seven-day order counts per customer, revising them for late orders."""
    job = RollingOrderCounts(spark, output_dir or scratch_path(spark, "stream"))
    return job.catch_up(TableStreams(spark, data_dir).orders)


def stream_excess_refund_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the order and return streams and alert once per refund above its order's net amount."""
    streams = TableStreams(spark, data_dir)
    job = ExcessRefundAlerts(spark, output_dir or scratch_path(spark, "stream"))
    return job.catch_up(streams.orders, streams.returns)


def stream_top_refund_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the CSV file of the top ten customers by refund total from the return stream."""
    tables = Tables(spark, data_dir)
    returns = TableStreams(spark, data_dir).returns
    job = TopRefundCustomers(spark, output_dir or scratch_path(spark, "stream"))
    return job.catch_up(returns, tables.orders, tables.customers, tables.items)


def stream_upsert_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert into the current orders table, handling late, duplicate and out-of-order updates."""
    job = CurrentOrders(spark, output_dir or scratch_path(spark, "stream"))
    return job.catch_up(TableStreams(spark, data_dir).order_updates)


def stream_update_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the daily data quality of order updates and alert on spikes in missing keys."""
    job = OrderUpdateQualityMonitor(spark, output_dir or scratch_path(spark, "stream"))
    return job.catch_up(TableStreams(spark, data_dir).order_updates)
