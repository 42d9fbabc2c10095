"""Data quality audits of the raw sources."""

from collections.abc import Callable, Iterable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.concurrency import run_named_concurrently
from tillworks.operators import audits
from tillworks.operators.joins import union_by_name
from tillworks.sources.schemas import FEEDS, REFERENCES, Feed
from tillworks.sources.tables import Tables

_DATED_FEEDS = [feed for feed in FEEDS if feed.date_column]


def date_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each source's date formats and how many dates cleaning would fail to parse."""
    return _audit_each_table(Tables(spark, data_dir), audits.date_forms, _DATED_FEEDS)


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source's missing keys, exact duplicates, format variants and record versions."""
    return _audit_each_table(Tables(spark, data_dir), audits.duplicate_counts)


def conflicting_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys with conflicting values, which survive cleaning and cause join fan-out."""
    return _audit_each_table(Tables(spark, data_dir), audits.conflicting_keys)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for nulls, distinct values, lengths, ranges and negative values."""
    return _audit_each_table(Tables(spark, data_dir), audits.column_profile)


def order_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose total does not match the sum of their line items."""
    tables = Tables(spark, data_dir)
    return audits.find_unreconciled_totals(tables.orders, tables.items)


def suspected_double_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate orders submitted under different IDs."""
    return audits.find_duplicate_orders(Tables(spark, data_dir).orders)


def repairable_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order and customer foreign keys that are unmatched only due to case or whitespace."""
    tables = Tables(spark, data_dir)

    def audit(raw_df: DataFrame, feed: Feed) -> DataFrame:
        parent_feed = REFERENCES[feed.name]
        return audits.find_repairable_references(
            raw_df, parent_feed.key, tables.feed(parent_feed)
        )

    return _audit_each_table(
        tables, audit, [feed for feed in FEEDS if feed.name in REFERENCES]
    )


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find case and whitespace variants that split countries, categories and other labels."""
    return _audit_each_table(Tables(spark, data_dir), audits.label_variants)


def daily_volume_anomalies(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find days with unusually high or low row counts per source, such as after a missed load."""
    audit = partial(audits.unusual_days, as_of=as_of)
    return _audit_each_table(Tables(spark, data_dir), audit, _DATED_FEEDS)


def _audit_each_table(
    tables: Tables,
    audit: Callable[[DataFrame, Feed], DataFrame],
    feeds: Iterable[Feed] = FEEDS,
) -> DataFrame:
    actions = {feed.table: partial(audit, tables.feed(feed), feed) for feed in feeds}
    return union_by_name(
        findings.select(F.lit(table).alias("table_name"), "*")
        for table, findings in run_named_concurrently(tables.spark, actions).items()
    )
