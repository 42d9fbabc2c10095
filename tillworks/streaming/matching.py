"""Join a stream of orders to a second stream, regardless of arrival order or lateness.

With unbounded lateness, Spark's built-in stream-stream join would keep the full history of both
sides in the state store, and send all rows of a skewed order to one task. Instead, the distinct
rows of both sides are logged to Parquet, partitioned by order ID range. Each micro-batch reads only
the ranges it touches, deduplicates against them, joins the new rows and appends them to the log.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.concurrency import run_concurrently
from tillworks.functions.money import net_amount
from tillworks.operators.cleaning import (
    clean_customers,
    drop_nulls,
    drop_missing_keys,
    standardise,
)
from tillworks.operators.enrichment import join_items, orders_with_customers
from tillworks.operators.joins import find_skewed_keys, salted_join, union_by_name
from tillworks.operators.lanes import KeyStrategy, apply_key_strategies
from tillworks.operators.returns import exceeds_order
from tillworks.sources.schemas import (
    CUSTOMERS,
    DOUBLE,
    ENRICHED_ORDERS,
    ORDER_ITEMS,
    ORDERS,
    TEXT,
    schema_of,
)
from tillworks.storage.partitioned import PartitionLayout, PartitionedTable, by_month
from tillworks.streaming.job import StreamJob
from tillworks.streaming.sinks import ParquetBatchSink

REFUND_ALERTS = schema_of(
    return_id=TEXT,
    order_id=TEXT,
    customer_id=TEXT,
    refund_amount=DOUBLE,
    total_amount=DOUBLE,
    discount_pct=DOUBLE,
    net_amount=DOUBLE,
)


class _OrderMatcher(StreamJob):
    def _match(
        self,
        orders: DataFrame,
        other_df: DataFrame,
        join_fn: Callable[[DataFrame, DataFrame], DataFrame],
        write_fn: Callable[[DataFrame, int], None],
    ) -> None:
        """Join the deduplicated streams, emitting each pair once, when its later row arrives."""
        combined = union_by_name([orders.withColumn("is_order", F.lit(True)), other_df])
        is_order = F.col("is_order").isNotNull()
        is_new = F.col("is_old").isNull()
        history_log = self._log("seen", combined.schema, "order_id")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            history = history_log.near(batch_df, before=batch_id).withColumn(
                "is_old", F.lit(True)
            )
            candidates = union_by_name([history, batch_df])

            def deduplicate(strategy: KeyStrategy) -> DataFrame:
                return strategy.grouped(
                    candidates, combined.columns, is_old=F.max("is_old")
                )

            # Rows sorted by order ID compress well, both on disk and in downstream shuffles.
            deduped = self._hold(
                apply_key_strategies("order_id", [candidates], deduplicate)
            )
            joined = join_fn(
                deduped.filter(is_order).select(
                    *orders.columns, is_new.alias("is_new_order")
                ),
                deduped.filter(~is_order).select(
                    *other_df.columns, is_new.alias("is_new_other")
                ),
            )
            run_concurrently(
                self.spark,
                lambda: write_fn(
                    joined.filter("is_new_order OR is_new_other"), batch_id
                ),
                lambda: history_log.add(deduped.filter(is_new), batch_id),
            )

        self._for_each_batch(drop_nulls(combined, "order_id"), process_batch)


class EnrichedOrders(_OrderMatcher):
    """Maintain ``enriched_orders``, partitioned by year, month and micro-batch."""

    def start(self, orders: DataFrame, items: DataFrame, customers: DataFrame) -> None:
        """Start the job. ``orders`` and ``items`` are raw streams; ``customers`` is raw and static."""
        customer_lookup = self._log("accounts", CUSTOMERS.schema, "customer_id")
        self._prepare(customer_lookup, [customers], lambda: clean_customers(customers))

        def enrich_orders(orders: DataFrame, items: DataFrame) -> DataFrame:
            order_headers = orders_with_customers(
                standardise(orders, ORDERS), customer_lookup.near(orders)
            )
            order_headers = self._hold(order_headers, "heads")
            return join_items(
                order_headers, items, find_skewed_keys("order_id", order_headers, items)
            )

        def write_batch(df: DataFrame, batch_id: int) -> None:
            table = self._table(batch_id)
            df = df.select(ENRICHED_ORDERS.names)
            staged_df = table.layout.scatter(df, f"{self.folder}/_work/enriched")
            table.copy_partitions(table.layout.partitions_of(staged_df), staged_df)

        self._table().create_if_missing()
        streams = drop_missing_keys(orders, ORDERS), drop_missing_keys(
            items, ORDER_ITEMS
        )
        self._match(*streams, enrich_orders, write_batch)

    def result(self) -> DataFrame:
        return self._table().read().drop("batch")

    def _table(self, batch_id: int = 0) -> PartitionedTable:
        monthly = by_month()
        layout = PartitionLayout(
            monthly.source, {**monthly.columns, "batch": F.lit(batch_id)}
        )
        path = f"{self.folder}/enriched_orders"
        return PartitionedTable(self.spark, path, ENRICHED_ORDERS, layout)


class ExcessRefundAlerts(_OrderMatcher):
    """Append each refund that exceeds its order's net amount to ``alerts`` exactly once."""

    def start(self, orders: DataFrame, returns: DataFrame) -> None:
        """Start the job. ``orders`` and ``returns`` are raw streams."""

        def find_excess_refunds(orders: DataFrame, returns: DataFrame) -> DataFrame:
            skewed_keys = find_skewed_keys("order_id", returns, orders)
            joined = salted_join(returns, orders, "order_id", skewed_keys)
            return joined.withColumn("net_amount", net_amount()).filter(exceeds_order())

        # Deduplicate on the alert columns only. A row with a null in any of them cannot alert.
        orders = orders.select(
            "order_id", "customer_id", "total_amount", "discount_pct"
        )
        returns = returns.select("return_id", "order_id", "refund_amount")
        non_null_streams = (drop_nulls(df, *df.columns) for df in (orders, returns))
        self._match(*non_null_streams, find_excess_refunds, self._alerts.append)

    def result(self) -> DataFrame:
        return self._alerts.read()

    @property
    def _alerts(self) -> ParquetBatchSink:
        return ParquetBatchSink(self.spark, f"{self.folder}/alerts", REFUND_ALERTS)
