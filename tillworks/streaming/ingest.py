"""Streaming jobs that ingest and clean incoming rows."""

from collections.abc import Callable
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.concurrency import run_named_concurrently
from tillworks.operators import validation
from tillworks.operators.cleaning import drop_missing_keys, standardise
from tillworks.operators.joins import union_by_name
from tillworks.sources import csv_files
from tillworks.sources.schemas import (
    CLEAN_ORDERS,
    FEEDS,
    ORDERS,
    REJECTED_LINES,
    TEXT,
    Feed,
    schema_of,
)
from tillworks.streaming.job import StreamJob, deduplicate_stream
from tillworks.streaming.sinks import ParquetBatchSink


class CsvIngest(StreamJob):
    """Append each new CSV file to its feed's typed table and quarantine invalid lines."""

    def watch(self, landing_dir: str) -> None:
        """Ingest CSV files moved into ``landing_dir``. Each file must be named after its feed."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            numbered_lines = csv_files.number_lines(batch_df, self._hold)
            self._load(numbered_lines, numbered_lines, batch_id)

        self._for_each_batch(
            csv_files.stream_lines(self.spark, landing_dir), process_batch
        )

    def start(self, lines: DataFrame, read_backlog: Callable[[], DataFrame]) -> None:
        """Ingest a stream of numbered lines. ``read_backlog`` reads the same source in batch mode.

        Backlog files can be split across micro-batches, so all their headers are read once, during
        the first batch. Any later file must arrive within a single micro-batch.
        """

        @cache
        def get_backlog_headers() -> DataFrame:
            return self._hold(
                read_backlog().filter(F.col("line_no") == 1), "first_lines"
            )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self._load(
                batch_df,
                union_by_name([batch_df, get_backlog_headers()]).distinct(),
                batch_id,
            )

        self._for_each_batch(lines, process_batch)

    def table(self, feed: Feed) -> ParquetBatchSink:
        schema = schema_of(feed.schema, file_name=TEXT)
        return ParquetBatchSink(self.spark, f"{self.folder}/{feed.name}", schema)

    @property
    def quarantine(self) -> ParquetBatchSink:
        return ParquetBatchSink(
            self.spark, f"{self.folder}/rejected_lines", REJECTED_LINES
        )

    def result(self) -> DataFrame:
        """Return the number of lines and files ingested so far, by feed and outcome."""
        accepted = (
            self.table(feed).read().withColumn("feed", F.lit(feed.name))
            for feed in FEEDS
        )
        outcome = F.ifnull(validation.REASON, F.lit("accepted")).alias("outcome")
        return (
            union_by_name([self.quarantine.read(), *accepted])
            .groupBy("feed", outcome)
            .agg(
                F.count("*").alias("line_count"),
                F.count_distinct("file_name").alias("file_count"),
            )
        )

    def _load(self, lines: DataFrame, header_lines: DataFrame, batch_id: int) -> None:
        header_checked = validation.check_headers(
            lines, partial(self._hold, name="headers"), header_lines
        )
        validated = self._hold(
            validation.outcomes(validation.check_strictly(header_checked)), "parsed"
        )
        outputs = [(self.quarantine, validation.rejected_lines(validated))]
        for feed in FEEDS:
            records = validation.typed_records(validated, feed, "file_name")
            outputs.append((self.table(feed), validation.accepted(records)))
        append_tasks = {
            sink.path: partial(sink.append, df, batch_id) for sink, df in outputs
        }
        run_named_concurrently(self.spark, append_tasks)


class CleanOrders(StreamJob):
    """Append deduplicated orders to ``clean_orders``, and rows without an ID to ``rejected``."""

    def start(self, orders: DataFrame) -> None:
        self._set_aside(orders.filter(F.col(ORDERS.key).isNull()), "rejected")
        new_orders = standardise(
            deduplicate_stream(drop_missing_keys(orders, ORDERS)), ORDERS
        )
        self._for_each_batch(new_orders, self._table.append)

    def result(self) -> DataFrame:
        return self._table.read()

    @property
    def _table(self) -> ParquetBatchSink:
        return ParquetBatchSink(self.spark, f"{self.folder}/clean_orders", CLEAN_ORDERS)
