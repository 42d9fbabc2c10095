"""Incrementally apply an order change feed to the tables in an output directory.

Each table tracks the last change applied to each order, including deletes. Only newer changes take
effect, so applying a feed is idempotent and feeds can arrive in any order.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillworks.functions.money import zero_if_null, round_money
from tillworks.jobs.publish import enriched_table
from tillworks.operators import changes
from tillworks.operators.enrichment import Sales, enrich
from tillworks.operators.joins import splittable_join, union_by_name, semi_join
from tillworks.sources.schemas import (
    CURRENT_ORDERS,
    LONG,
    ORDER_ITEMS,
    TEXT,
    TIMESTAMP,
    schema_of,
)
from tillworks.storage.keyed import KeyedTable
from tillworks.storage.outputs import write_table
from tillworks.storage.partitioned import PartitionedTable, by_month
from tillworks.storage.scratch import materialize

log = logging.getLogger(__name__)

RELEASED_ITEMS_SCHEMA = schema_of(
    ORDER_ITEMS.schema, customer_id=TEXT, order_date=TEXT, update_id=LONG
)
_APPLIED_CHANGES_SCHEMA = schema_of(order_id=TEXT, changed_at=TIMESTAMP, update_id=LONG)


def get_orders_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the table of current clean orders and their last update IDs, partitioned by month."""
    return PartitionedTable(spark, f"{output_dir}/orders", CURRENT_ORDERS, by_month())


def get_orphaned_items_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the quarantine table of items whose order has not arrived, keyed on all columns."""
    path = f"{output_dir}/quarantined_items"
    value_columns = set(ORDER_ITEMS.columns) - {"order_id"}
    return KeyedTable(
        spark, path, ORDER_ITEMS.schema, "order_id", sorted(value_columns)
    )


def get_released_items_table(spark: SparkSession, output_dir: str) -> PartitionedTable:
    """Return the table of items released from quarantine, partitioned by order month."""
    return PartitionedTable(
        spark, f"{output_dir}/released_items", RELEASED_ITEMS_SCHEMA, by_month()
    )


def initialize_orders(output_dir: str, clean_orders: DataFrame) -> None:
    """Overwrite the orders table with the given clean orders."""
    get_orders_table(clean_orders.sparkSession, output_dir).overwrite(
        clean_orders.to(CURRENT_ORDERS)
    )


def upsert_orders(output_dir: str, updates: DataFrame) -> DataFrame:
    """Apply inserts, updates and deletes to the orders table, and return its rows.

    Updates that cannot be applied are written to ``rejected_updates``.
    """
    rejected = write_table(
        changes.rejected_updates(updates), f"{output_dir}/rejected_updates"
    )
    if count := rejected.count():
        log.warning("%d order updates rejected for a missing id", count)

    table = get_orders_table(updates.sparkSession, output_dir)
    with _pending_changes(table, updates) as latest_updates:
        table.replace_keys(
            latest_updates.select("order_id"), changes.updated_orders(latest_updates)
        )
    return table.rows()


def refresh_enriched(
    output_dir: str, updates: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Re-enrich the changed orders and rewrite only their old and new month partitions.

    ``customers`` and ``items`` are the raw tables. Returns one row per month: whether it was
    rewritten, its row counts before and after, and its updated net amount.
    """
    table = enriched_table(updates.sparkSession, output_dir)
    table.recover()
    partition_columns = ["year", "month"]
    before = materialize(
        table.read().groupBy(*partition_columns).agg(F.count("*").alias("rows_before"))
    )

    with _pending_changes(table, updates) as latest_updates:
        enriched = materialize(
            enrich(
                Sales.around(changes.updated_orders(latest_updates), customers, items)
            )
        )
        rewritten_partitions = table.replace_keys(
            latest_updates.select("order_id"), enriched
        )

    after = table.read().select(
        *partition_columns, "net_amount", F.lit(1).alias("rows_after")
    )
    return (
        union_by_name([before, after])
        .groupBy(*partition_columns)
        .agg(
            table.layout.within(rewritten_partitions).alias("rewritten"),
            zero_if_null(F.sum("rows_before")).alias("rows_before"),
            F.count("rows_after").alias("rows_after"),
            round_money(F.sum("net_amount")).alias("net_amount_after"),
        )
    )


def release_orphans(output_dir: str, updates: DataFrame) -> DataFrame:
    """Release quarantined items whose order has arrived, and return all released items.

    Items are written to the released items table before they are deleted from quarantine. An
    interruption in between leaves them in both tables, and the next run deduplicates them, so no
    item is lost or duplicated.
    """
    orphans_table = get_orphaned_items_table(updates.sparkSession, output_dir)
    released_table = get_released_items_table(updates.sparkSession, output_dir)
    released_table.create_if_missing()
    released_table.recover()

    with _pending_changes(orphans_table, updates) as latest_updates:
        updated_orders = changes.updated_orders(latest_updates).withColumnRenamed(
            "last_update_id", "update_id"
        )
        matched_orphans = materialize(orphans_table.near(updated_orders))
        already_released = semi_join(
            released_table.rows(), matched_orphans, ["order_id"]
        )
        items = (
            union_by_name([matched_orphans, already_released])
            .select(*ORDER_ITEMS.columns)
            .distinct()
        )
        released_items = materialize(
            splittable_join(items, updated_orders, ["order_id"])
        )
        released_table.replace_keys(matched_orphans.select("order_id"), released_items)
        orphans_table.remove(matched_orphans)
    return released_table.rows()


@contextmanager
def _pending_changes(
    table: PartitionedTable | KeyedTable, updates: DataFrame
) -> Iterator[DataFrame]:
    """Yield the latest update for each order, if it is newer than the last one applied.

    The updates are marked as applied when the block exits successfully. This state is stored in
    the table directory, so reinitialising the table clears it.
    """
    path = f"{table.path}/_applied/changes"
    applied_table = KeyedTable(table.spark, path, _APPLIED_CHANGES_SCHEMA, "order_id")
    sequence_key = F.struct("changed_at", "update_id")
    last_applied = applied_table.near(updates).select(
        "order_id", sequence_key.alias("last")
    )
    latest_updates = changes.winning_updates(updates).join(
        last_applied, "order_id", "left"
    )
    latest_updates = materialize(
        latest_updates.filter(F.isnull("last") | (sequence_key > F.col("last"))).drop(
            "last"
        )
    )
    yield latest_updates
    applied_table.add(latest_updates)
