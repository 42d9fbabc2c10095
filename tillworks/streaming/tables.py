"""Incremental updates to tables that are too large to rewrite in every micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import to_iso_date
from tillworks.operators import changes
from tillworks.operators.cleaning import drop_nulls
from tillworks.operators.joins import union_by_name, semi_join
from tillworks.operators.rolling import (
    CUSTOMER_DAY,
    LOOKBACK_DAYS,
    ROLLING_COUNT,
    customer_frame,
)
from tillworks.sources.schemas import CURRENT_ORDERS, LONG, TEXT, schema_of
from tillworks.storage.keyed import KeyedTable
from tillworks.storage.partitioned import PartitionedTable, by_month
from tillworks.streaming.job import StreamJob, deduplicate_stream

DAILY_ORDER_COUNTS_SCHEMA = schema_of(
    customer_id=TEXT, order_date=TEXT, day_order_count=LONG, rolling_7d_order_count=LONG
)


class CurrentOrders(StreamJob):
    """Apply a CDC stream to ``orders``, writing invalid changes to ``rejected``.

    The state store tracks each order's latest change, including deletes, so a stale change that
    arrives late cannot overwrite an order or restore a deleted one. Each micro-batch appends its
    latest changes without reading existing orders.
    """

    def start(self, order_updates: DataFrame) -> None:
        self._set_aside(changes.rejected_updates(order_updates), "rejected")
        self._for_each_batch(changes.winning_updates(order_updates), self._apply)

    def result(self) -> DataFrame:
        return self._table.rows()

    def _apply(self, latest_updates: DataFrame, batch_id: int) -> None:
        latest_updates = self._hold(latest_updates)
        deleted_keys = latest_updates.filter("is_deleted").select("order_id")
        self._table.change(
            changes.updated_orders(latest_updates), deleted_keys, batch_id
        )

    @property
    def _table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.folder}/orders", CURRENT_ORDERS, "order_id"
        )


class RollingOrderCounts(StreamJob):
    """Maintain each customer's daily and rolling order counts in ``rolling_order_counts``.

    A late order updates the counts for its order date and the following seven days.
    """

    def start(self, orders: DataFrame) -> None:
        order_dates = orders.select(
            "order_id", "customer_id", to_iso_date("order_date").alias("order_date")
        )
        self._table.create_if_missing()
        self._for_each_batch(
            deduplicate_stream(drop_nulls(order_dates, *order_dates.columns)),
            self._apply,
        )

    def result(self) -> DataFrame:
        return self._table.rows()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = self._hold(
            batch_df.groupBy(*CUSTOMER_DAY).agg(F.count("*").alias("added"))
        )
        if self._table.recover() == batch_id:
            return
        daily_counts = (
            union_by_name([self._stored_near(deltas), deltas])
            .groupBy(*CUSTOMER_DAY)
            .agg(
                F.sum(F.coalesce("day_order_count", "added")).alias("day_order_count"),
                F.sum("added").alias("added"),
            )
        )
        window_sums = {
            ROLLING_COUNT: F.sum("day_order_count").over(customer_frame()),
            "added": F.sum("added").over(customer_frame()),
        }
        updated = self._hold(
            drop_nulls(daily_counts.withColumns(window_sums), "added"), "revised"
        )
        self._table.replace_keys(updated.select(*CUSTOMER_DAY), updated, batch_id)

    def _stored_near(self, deltas: DataFrame) -> DataFrame:
        """Read the affected customers' counts for months within `LOOKBACK_DAYS` of a new order."""
        layout = self._table.layout
        day = F.col("order_date").cast("date")
        window_bounds = F.array(
            F.date_sub(day, LOOKBACK_DAYS), F.date_add(day, LOOKBACK_DAYS)
        )
        boundary_dates = deltas.select(F.explode(window_bounds).alias("order_date"))
        months = layout.partitions_of(layout.place(boundary_dates))
        return semi_join(
            self._table.read().filter(layout.within(months)), deltas, ["customer_id"]
        )

    @property
    def _table(self) -> PartitionedTable:
        path = f"{self.folder}/rolling_order_counts"
        return PartitionedTable(self.spark, path, DAILY_ORDER_COUNTS_SCHEMA, by_month())
