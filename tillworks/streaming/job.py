"""Base class and shared helpers for streaming jobs.

Late data must never be dropped, so there are no watermarks. Single-stream jobs deduplicate rows
using Spark's state store. Each micro-batch of new rows then goes through the same operators as a
batch run, and is written idempotently so that it can be safely replayed.
"""

import hashlib
import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tillworks.storage import files
from tillworks.storage.keyed import RangeLog
from tillworks.storage.outputs import HIGH_COMPRESSION_CODEC, read_table

# Without a watermark, state outgrows the heap, so use RocksDB with changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = threading.Lock()
_POLL_SECONDS = 1


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first arrives. Needs update mode.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas an
    aggregation combines them before the shuffle. A row is new if it has been seen at only one batch
    timestamp. Spark logs that timestamp with the batch, so a replay emits the same rows.
    """
    grouped = stream.withColumn("_seen_at", F.current_timestamp()).groupBy(
        *stream.columns
    )
    is_new = F.min("_seen_at") == F.max("_seen_at")
    return grouped.agg(is_new.alias("_is_new")).filter("_is_new").drop("_is_new")


class StreamJob(ABC):
    """A streaming job that stores its outputs and checkpoints in one directory and resumes from it.

    With a trigger ``interval`` such as ``"5 minutes"``, it polls for new files until stopped.
    Without one, it processes all available data and terminates.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._queries: list[StreamingQuery] = []

    @abstractmethod
    def start(self, *inputs: Any) -> None:
        """Start the job's queries without blocking."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def catch_up(self, *inputs: Any) -> DataFrame:
        """Start the job, wait for it to terminate and return its result."""
        try:
            self.start(*inputs)
            self.wait()
        finally:
            self.stop()
        return self.result()

    def wait(self) -> None:
        """Block until the job terminates. If any query fails, stop the others and raise."""
        try:
            running = self._queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        queries, self._queries = self._queries, []
        for query in queries:
            query.stop()

    def _for_each_batch(
        self, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> None:
        self._launch(
            stream.writeStream.outputMode("update").foreachBatch(handler), "batches"
        )

    def _set_aside(self, stream: DataFrame, name: str) -> None:
        """Append a stream unchanged to the Parquet table ``name``, with exactly-once semantics."""
        writer = stream.writeStream.format("parquet").option(
            "path", f"{self.folder}/{name}"
        )
        self._launch(writer, name)

    def _hold(self, df: DataFrame, name: str = "batch") -> DataFrame:
        """Materialize ``df`` for the current micro-batch; the next batch overwrites it.

        The data is read back in the job's own session, where adaptive query execution (AQE)
        handles skewed keys. Spark disables AQE in the session of a stateful query.
        """
        path = f"{self.folder}/_work/{name}"
        df.write.mode("overwrite").parquet(path, compression=HIGH_COMPRESSION_CODEC)
        return read_table(self.spark, path, df.schema)

    def _prepare(
        self,
        lookup: RangeLog,
        sources: Sequence[DataFrame],
        build_lookup: Callable[[], DataFrame],
    ) -> None:
        """Build a lookup from static tables, unless a previous run built it from the same files."""
        input_files = sorted(path for source in sources for path in source.inputFiles())
        digest = hashlib.sha256("\n".join(input_files).encode()).hexdigest()
        marker_path = f"{lookup.path}/_sources"
        if not input_files or files.read_text(self.spark, marker_path) != digest:
            lookup.start(self._hold(build_lookup(), "lookup"))
            files.write_text(self.spark, marker_path, digest)

    def _log(self, name: str, schema: StructType, key: str) -> RangeLog:
        return RangeLog(self.spark, f"{self.folder}/_work/{name}", schema, key)

    def _launch(self, writer: DataStreamWriter, name: str) -> None:
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/_checkpoints/{name}"
        )
        with _START_LOCK, _apply_state_defaults(self.spark):
            self._queries.append(writer.trigger(**self._trigger).start())


@contextmanager
def _apply_state_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs so a new query inherits them."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
