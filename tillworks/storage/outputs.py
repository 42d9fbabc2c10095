"""Readers and writers for outputs that are fully overwritten, making writes idempotent."""

from collections.abc import Iterable, Sequence

import pyarrow
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# By default Spark trims whitespace on write and reads empty strings as null. These write and read
# options make CSV values round-trip exactly.
LOSSLESS_CSV_WRITE = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
LOSSLESS_CSV_READ = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\0",
}

# Compression codec for tables at order or item grain.
HIGH_COMPRESSION_CODEC = "zstd"


def write_table(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path, compression=compression)
    return read_table(df.sparkSession, path, df.schema)


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def write_summary(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the directory at ``path`` with a single CSV file with a header, and read it back.

    A single task writes the file, preserving row order. Intended for top-k results.
    """
    df.coalesce(1).write.mode("overwrite").options(**LOSSLESS_CSV_WRITE).csv(path)
    return read_summary(df.sparkSession, path, df.schema)


def read_summary(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).options(**LOSSLESS_CSV_READ).csv(path)


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame for a small job report, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    table = pyarrow.Table.from_pylist(records, to_arrow_schema(schema))
    return spark.createDataFrame(table, schema).coalesce(1)


def write_report(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType, path: str
) -> DataFrame:
    """Overwrite the table at ``path`` with a job report and read it back."""
    return write_table(create_report_df(spark, rows, schema), path)
