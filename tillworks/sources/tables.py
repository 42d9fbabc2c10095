"""Readers for a directory of raw tables, each a file or subdirectory named ``<table>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillworks.sources import schemas
from tillworks.sources.schemas import Feed

MICRO_BATCH_BYTES = 64 * 2**30


@dataclass(frozen=True)
class Tables:
    """Batch reader for the raw tables in a directory. A table only needs to exist when accessed."""

    spark: SparkSession
    folder: str

    def read(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")

    def feed(self, feed: Feed) -> DataFrame:
        return self.read(feed.table, feed.schema)

    @property
    def orders(self) -> DataFrame:
        return self.feed(schemas.ORDERS)

    @property
    def items(self) -> DataFrame:
        return self.feed(schemas.ORDER_ITEMS)

    @property
    def customers(self) -> DataFrame:
        return self.feed(schemas.CUSTOMERS)

    @property
    def returns(self) -> DataFrame:
        return self.feed(schemas.RETURNS)

    @property
    def csv_lines(self) -> DataFrame:
        return self.read("csv_lines", schemas.CSV_LINES)

    @property
    def order_updates(self) -> DataFrame:
        return self.read("order_updates", schemas.ORDER_UPDATES)

    @property
    def customer_updates(self) -> DataFrame:
        return self.read("customer_updates", schemas.CUSTOMER_UPDATES)


@dataclass(frozen=True)
class TableStreams(Tables):
    """Streaming reader for the raw tables, with micro-batches of about ``batch_bytes``."""

    batch_bytes: int = MICRO_BATCH_BYTES

    def read(self, table: str, schema: StructType) -> DataFrame:
        reader = self.spark.readStream.schema(schema).option(
            "maxBytesPerTrigger", self.batch_bytes
        )
        # The streaming file source rejects a path to a single file, but accepts it as a glob.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")
