"""Clean the four source feeds.

Deduplication runs on raw values, before normalisation. Two records that differ only in date
format were sent as separate rows, so both are kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import to_iso_date
from tillworks.functions.text import lower_case
from tillworks.operators.lanes import apply_key_strategies
from tillworks.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, RETURNS, Feed


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of the given columns.

    Unlike ``dropna``, this keeps NaN and supports predicate pushdown.
    """
    for column in columns:
        df = df.filter(F.col(column).isNotNull())
    return df


def has_required_keys(feed: Feed) -> Column:
    """Return whether the feed's key is non-null. Orders also require a ``customer_id``."""
    has_key = F.col(feed.key).isNotNull()
    return has_key & F.col("customer_id").isNotNull() if feed is ORDERS else has_key


def drop_missing_keys(df: DataFrame, feed: Feed) -> DataFrame:
    """Keep only rows that satisfy `has_required_keys`."""
    return df.filter(has_required_keys(feed))


def normalise_formats(df: DataFrame, feed: Feed) -> DataFrame:
    """Format the feed's date column as ``yyyy-MM-dd`` and lowercase the customer tier."""
    if feed.date_column:
        df = df.withColumn(feed.date_column, to_iso_date(feed.date_column))
    if feed is CUSTOMERS:
        df = df.withColumn("customer_tier", lower_case("customer_tier"))
    return df


def standardise(df: DataFrame, feed: Feed) -> DataFrame:
    """Apply all row-level cleaning steps to already deduplicated data."""
    df = normalise_formats(drop_missing_keys(df, feed), feed)
    if feed is ORDERS:
        df = df.withColumn("is_negative_amount", F.col("total_amount") < 0)
    return df


def clean(raw: DataFrame, feed: Feed) -> DataFrame:
    """Drop exact duplicates and rows with missing keys, then normalise formats."""
    return standardise(raw.distinct(), feed)


def clean_orders(orders: DataFrame) -> DataFrame:
    """Clean orders. A negative total is flagged in ``is_negative_amount``, not dropped."""
    return clean(orders, ORDERS)


def clean_items(items: DataFrame) -> DataFrame:
    """Apply the same rules as `clean`, optimised for a full stored table of items.

    Duplicates are rare, so deduplication sorts after the shuffle to avoid each task building a
    hash table of its entire input. Only hot keys are deduplicated before the shuffle.
    """
    # Adding zero normalises -0.0 to 0.0, so the result is the same whichever duplicate is kept.
    valid_items = drop_missing_keys(items, ORDER_ITEMS).withColumn(
        "unit_price", F.col("unit_price") + 0
    )
    return apply_key_strategies(
        "item_id", [items], lambda strategy: strategy.distinct(valid_items)
    )


def clean_customers(customers: DataFrame) -> DataFrame:
    return clean(customers, CUSTOMERS)


def clean_returns(returns: DataFrame) -> DataFrame:
    return clean(returns, RETURNS)
