"""Idempotent sinks that produce the same output when Spark replays its last micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.sources.schemas import LONG, schema_of
from tillworks.storage import files
from tillworks.storage.outputs import read_table, write_table


@dataclass(frozen=True)
class ParquetBatchSink:
    """A Parquet sink that writes one ``batch=`` partition per micro-batch."""

    spark: SparkSession
    path: str
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        df = df.select(*self.schema.fieldNames())
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self) -> DataFrame:
        files.make_folder(self.spark, self.path)
        return read_table(
            self.spark, self.path, schema_of(self.schema, batch=LONG)
        ).drop("batch")


def update_running_totals(
    deltas: DataFrame, keys: Sequence[str], path: str, batch_id: int
) -> DataFrame:
    """Add a micro-batch's deltas to the running totals by ``keys`` and return the new totals.

    Even and odd batches write to alternating directories, so the previous totals are still
    available if a batch is replayed. This must be called for every batch. It rewrites all totals,
    so it is best suited to low-cardinality keys such as days or months.
    """
    combined = deltas
    if batch_id > 0:
        previous = read_table(
            deltas.sparkSession, f"{path}/{(batch_id - 1) % 2}", deltas.schema
        )
        combined = deltas.unionByName(previous)
    sums = (F.sum(name).alias(name) for name in deltas.columns if name not in keys)
    return write_table(combined.groupBy(*keys).agg(*sums), f"{path}/{batch_id % 2}")
