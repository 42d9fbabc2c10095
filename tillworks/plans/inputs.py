"""Input loaders and defaults shared by the plans."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators.enrichment import Sales, values_per_order
from tillworks.sources.tables import Tables

# Default as-of date: the day after the order history ends. Plans that use it accept an override.
REPORTING_DAY = date(2026, 7, 1)


def load_sales(spark: SparkSession, data_dir: str) -> Sales:
    """Load and clean the orders, customers and items in ``data_dir``."""
    tables = Tables(spark, data_dir)
    return Sales.from_raw(tables.orders, tables.customers, tables.items)


def load_order_values(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Load one row per enriched order and distinct combination of values in ``columns``."""
    tables = Tables(spark, data_dir)
    return values_per_order(tables.orders, tables.customers, tables.items, *columns)
