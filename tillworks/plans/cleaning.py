"""Plans that remove exact duplicates and rows with missing keys from the four sources."""

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import cleaning
from tillworks.sources.tables import Tables


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct orders that have both IDs, with ISO dates and negative totals flagged."""
    return cleaning.clean_orders(Tables(spark, data_dir).orders)


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct order items that have an ID."""
    return cleaning.clean_items(Tables(spark, data_dir).items)


def clean_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct customers that have an ID, with ISO dates and lowercase tiers."""
    return cleaning.clean_customers(Tables(spark, data_dir).customers)


def clean_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct return records that have an ID, with ISO dates."""
    return cleaning.clean_returns(Tables(spark, data_dir).returns)
