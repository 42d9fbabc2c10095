"""Incrementally aggregated reports. Each micro-batch updates running totals and republishes."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import parse_date
from tillworks.functions.money import net_amount, round_money
from tillworks.operators import returns as refunds
from tillworks.operators import revenue
from tillworks.operators.cleaning import (
    clean_customers,
    clean_items,
    drop_missing_keys,
    standardise,
)
from tillworks.operators.enrichment import (
    WEIGHT_COLUMN,
    Sales,
    orders_with_customers,
    preaggregate,
)
from tillworks.operators.joins import splittable_join, union_by_name
from tillworks.sources import schemas
from tillworks.sources.schemas import BOOLEAN, DATE, DOUBLE, LONG, ORDERS, RETURNS, TEXT
from tillworks.storage import files
from tillworks.storage.keyed import KeyedTable
from tillworks.storage.outputs import (
    read_summary,
    read_table,
    write_summary,
    write_table,
)
from tillworks.streaming.job import StreamJob, deduplicate_stream
from tillworks.streaming.sinks import update_running_totals

log = logging.getLogger(__name__)

REVENUE_SHARES = schemas.schema_of(
    year_month=TEXT, category=TEXT, category_revenue=DOUBLE, revenue_share_pct=DOUBLE
)
UPDATE_METRICS = schemas.schema_of(
    change_date=DATE,
    update_count=LONG,
    null_key_count=LONG,
    bad_date_count=LONG,
    negative_net_count=LONG,
    alert=BOOLEAN,
)
_CATEGORY_LINES_SCHEMA = schemas.schema_of(order_id=TEXT, category=TEXT, lines=LONG)
_ACCOUNT_COUNTS_SCHEMA = schemas.schema_of(customer_id=TEXT, accounts=LONG)
_ORDER_CUSTOMERS_SCHEMA = schemas.schema_of(
    order_id=TEXT, customer_id=TEXT, **{WEIGHT_COLUMN: LONG}
)
# Alert when more than 1 in N of a day's updates have a missing key.
MISSING_KEY_THRESHOLD_DENOMINATOR = 10


class _BaseReport(StreamJob):
    output: str

    @property
    def path(self) -> str:
        return f"{self.folder}/{self.output}"

    def _add(self, deltas: DataFrame, keys: list[str], batch_id: int) -> DataFrame:
        return update_running_totals(
            deltas, keys, f"{self.folder}/_work/totals", batch_id
        )


class CategoryRevenueShare(_BaseReport):
    """Maintain monthly category revenue and shares. A late order updates its original month."""

    output = "category_revenue_share"

    def start(self, orders: DataFrame, customers: DataFrame, items: DataFrame) -> None:
        """Start the job. ``orders`` is a raw stream; the other inputs are static raw tables."""
        line_lookup = self._log("lines", _CATEGORY_LINES_SCHEMA, "order_id")
        customer_lookup = self._log("accounts", _ACCOUNT_COUNTS_SCHEMA, "customer_id")
        line_counts = clean_items(items).groupBy("order_id", "category").count()
        account_counts = clean_customers(customers).groupBy("customer_id").count()
        self._prepare(
            line_lookup,
            [items],
            lambda: line_counts.withColumnRenamed("count", "lines"),
        )
        self._prepare(
            customer_lookup,
            [customers],
            lambda: account_counts.toDF("customer_id", "accounts"),
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            new_orders = self._hold(standardise(batch_df, ORDERS))
            order_headers = orders_with_customers(
                new_orders, customer_lookup.near(new_orders)
            )
            enriched = splittable_join(
                order_headers, line_lookup.near(new_orders), ["order_id"]
            ).withColumns(
                {
                    "net_amount": net_amount(),
                    WEIGHT_COLUMN: F.col("accounts") * F.col("lines"),
                }
            )
            deltas = revenue.category_revenue(enriched)
            totals = self._add(deltas, ["year_month", "category"], batch_id)
            write_table(revenue.revenue_shares(totals), self.path)

        files.make_folder(self.spark, self.path)
        self._for_each_batch(
            deduplicate_stream(drop_missing_keys(orders, ORDERS)), process_batch
        )

    def result(self) -> DataFrame:
        return read_table(self.spark, self.path, REVENUE_SHARES)


class TopRefundCustomers(_BaseReport):
    """Maintain a CSV report of the top ten customers by total refund amount.

    Totals are kept for all customers, because a negative refund can drop one out of the top ten.
    Each micro-batch writes only the totals it changes, and scans the rest only if a top-ten total
    decreases.
    """

    output = "top_refund_customers"

    def start(
        self,
        returns: DataFrame,
        orders: DataFrame,
        customers: DataFrame,
        items: DataFrame,
    ) -> None:
        """Start the job. ``returns`` is a raw stream; the other inputs are static raw tables."""

        def build_order_lookup() -> DataFrame:
            return preaggregate(
                Sales.from_raw(orders, customers, items), "order_id", "customer_id"
            )

        order_lookup = self._log("owners", _ORDER_CUSTOMERS_SCHEMA, "order_id")
        self._prepare(order_lookup, [orders, customers, items], build_order_lookup)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df = self._hold(batch_df)
            flagged = refunds.tally_returns(
                batch_df, order_lookup.near(batch_df), "customer_id"
            )
            deltas = self._hold(refunds.refund_totals(flagged), "added")
            total = F.sum("total_refund_amount").alias("total_refund_amount")
            updated = union_by_name(
                [deltas, self._totals.near(deltas, before=batch_id)]
            )
            updated = self._hold(updated.groupBy("customer_id").agg(total), "changed")
            self._totals.add(updated, batch_id)
            write_summary(
                refunds.top_refund_customers(self._leaders(updated, batch_id)),
                self.path,
            )

        files.make_folder(self.spark, self.path)
        self._for_each_batch(
            deduplicate_stream(drop_missing_keys(returns, RETURNS)), process_batch
        )

    def result(self) -> DataFrame:
        return read_summary(self.spark, self.path, schemas.REFUND_TOTALS)

    def _leaders(self, updated: DataFrame, batch_id: int) -> DataFrame:
        """Write and return the new top ten, keeping the previous one in a second path for replay.

        Unless a top-ten total decreases, only customers with updated totals can enter the top ten.
        """
        previous_path, current_path = (
            f"{self.folder}/_work/leaders/{(batch_id + n) % 2}" for n in (1, 0)
        )
        candidates = updated
        if batch_id > 0:
            previous_top = read_table(self.spark, previous_path, schemas.REFUND_TOTALS)
            joined = updated.join(
                previous_top.toDF("customer_id", "before"), "customer_id"
            )
            if joined.filter(
                round_money(F.col("total_refund_amount")) < F.col("before")
            ).isEmpty():
                candidates = union_by_name(
                    [updated, previous_top.join(updated, "customer_id", "anti")]
                )
            else:
                candidates = self._totals.rows()
        return write_table(refunds.top_refund_customers(candidates), current_path)

    @property
    def _totals(self) -> KeyedTable:
        path = f"{self.folder}/_work/totals"
        return KeyedTable(self.spark, path, schemas.REFUND_TOTALS, "customer_id")


class OrderUpdateQualityMonitor(_BaseReport):
    """Count daily data quality violations in order updates and alert on a high missing-key rate."""

    output = "update_quality"

    def start(self, order_updates: DataFrame) -> None:
        violations = {
            "null_key_count": F.col("order_id").isNull()
            | F.col("customer_id").isNull(),
            "bad_date_count": parse_date("order_date").isNull(),
            "negative_net_count": net_amount() < 0,
        }
        flagged_updates = order_updates.filter(~F.col("is_deleted")).select(
            "update_id",
            F.col("changed_at").cast("date").alias("change_date"),
            *(condition.alias(name) for name, condition in violations.items()),
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            counts = (F.count_if(name).alias(name) for name in violations)
            deltas = batch_df.groupBy("change_date").agg(
                F.count("*").alias("update_count"), *counts
            )
            deltas = self._hold(deltas)
            exceeds_threshold = MISSING_KEY_THRESHOLD_DENOMINATOR * F.col(
                "null_key_count"
            ) > F.col("update_count")
            metrics = self._add(deltas, ["change_date"], batch_id).withColumn(
                "alert", exceeds_threshold
            )
            alerts = (
                write_table(metrics, self.path)
                .filter("alert")
                .join(deltas, "change_date", "semi")
            )
            for alert in alerts.select(
                "change_date", "null_key_count", "update_count"
            ).collect():
                log.warning("Missing keys surge on %s: %d of %d order updates", *alert)

        files.make_folder(self.spark, self.path)
        self._for_each_batch(deduplicate_stream(flagged_updates), process_batch)

    def result(self) -> DataFrame:
        return read_table(self.spark, self.path, UPDATE_METRICS)
