"""Backfill the enriched table month by month, so that an interrupted run can resume."""

import json
import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.concurrency import run_concurrently
from tillworks.jobs.publish import partition_summary
from tillworks.operators.cleaning import drop_nulls, standardise
from tillworks.operators.enrichment import Sales, enrich
from tillworks.operators.joins import null_safe_join, semi_join
from tillworks.sources.schemas import INT, ORDERS, schema_of
from tillworks.storage import files
from tillworks.storage.compaction import ROWS_PER_FILE
from tillworks.storage.outputs import HIGH_COMPRESSION_CODEC, write_table
from tillworks.storage.partitioned import Partition, PartitionedTable
from tillworks.storage.scratch import materialize, scratch_path

log = logging.getLogger(__name__)

COMPLETED_MONTHS_SCHEMA = schema_of(year=INT, month=INT, written_by_run=INT)


@dataclass(frozen=True)
class Backfill:
    """A resumable backfill of an enriched table from the raw orders, customers and items.

    A run joins the sources once and stages the result in scratch space, partitioned by month. It
    then copies each partition to the target and writes a checkpoint in the table directory. Later
    runs rely solely on these checkpoints to track progress. Set ``months_per_step`` to join in
    smaller batches and lose less work on an interruption; each batch rescans the sources.
    """

    table: PartitionedTable
    orders: DataFrame
    customers: DataFrame
    items: DataFrame
    months_per_step: int | None = None

    def months(self) -> list[Partition]:
        """List the months with enriched rows chronologically, with the null partition last."""
        orders = semi_join(self._orders_by_month(), self.customers, ["customer_id"])
        orders = semi_join(orders, drop_nulls(self.items, "item_id"), ["order_id"])
        return self.table.layout.partitions_of(orders)

    def finished(self) -> DataFrame:
        """Read the checkpoints: one row per completed month, with the run that wrote it."""
        files.make_folder(self.table.spark, self._record_path)
        # An interrupted run may leave a partial checkpoint; treat that month as incomplete.
        reader = self.table.spark.read.schema(COMPLETED_MONTHS_SCHEMA).option(
            "mode", "DROPMALFORMED"
        )
        return reader.json(self._record_path)

    def run(
        self, months: Sequence[Partition] | None = None, run_id: int | None = None
    ) -> None:
        """Overwrite the partitions in ``months`` (default: all) that are not yet complete.

        ``run_id`` defaults to the highest checkpointed run ID plus one.
        """
        completed = {
            (year, month): run for year, month, run in self.finished().collect()
        }
        if run_id is None:
            run_id = max(completed.values(), default=0) + 1
        requested = self.months() if months is None else months
        pending = [month for month in requested if month not in completed]
        log.info(
            "Backfill %d: %d months done, %d to write",
            run_id,
            len(completed),
            len(pending),
        )

        staging_table = replace(
            self.table, path=scratch_path(self.table.spark, "backfill")
        )
        while pending:
            batch = pending[: self.months_per_step or None]
            staging_table.layout.scatter(self._enriched(batch), staging_table.path)
            copy_actions = (
                partial(self._finish, staging_table, month, run_id) for month in batch
            )
            run_concurrently(staging_table.spark, *copy_actions)
            pending = pending[len(batch) :]

    def report(self) -> DataFrame:
        """Return each stored month's run ID, with row and order counts read from the table."""
        summary = partition_summary(self.table.read())
        months = null_safe_join(summary, self.finished(), ["year", "month"])
        return months.select(
            *COMPLETED_MONTHS_SCHEMA.fieldNames(), "row_count", "order_count"
        )

    def _finish(
        self, staging_table: PartitionedTable, month: Partition, run_id: int
    ) -> None:
        df = staging_table.read([month]).drop(*staging_table.layout.columns)
        df = df.coalesce(df.count() // ROWS_PER_FILE + 1)
        write_table(
            df,
            f"{self.table.path}/{staging_table.layout.folder(month)}",
            HIGH_COMPRESSION_CODEC,
        )
        checkpoint = json.dumps(
            dict(zip(COMPLETED_MONTHS_SCHEMA.fieldNames(), (*month, run_id)))
        )
        files.write_text(
            staging_table.spark,
            f"{self._record_path}/{month[0]}-{month[1]}.json",
            checkpoint,
        )

    def _enriched(self, months: Sequence[Partition]) -> DataFrame:
        orders = (
            self._orders_by_month()
            .filter(self.table.layout.within(months))
            .select("raw.*")
        )
        return enrich(Sales.around(materialize(orders), self.customers, self.items))

    def _orders_by_month(self) -> DataFrame:
        """Add partition columns to orders. ``raw`` keeps the original values for deduplication."""
        orders = self.orders.withColumn("raw", F.struct(*self.orders.columns))
        return self.table.layout.place(standardise(orders, ORDERS))

    @property
    def _record_path(self) -> str:
        return f"{self.table.path}/_backfill/finished"
