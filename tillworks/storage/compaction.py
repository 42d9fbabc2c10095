"""Compact the small files that frequent loads create in a partitioned table, preserving all rows.

Partitions are staged in batches, validated by row count, and only then rewritten as larger files.
An interrupted run loses no data: the next run completes that batch and skips compacted partitions.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.joins import union_by_name
from tillworks.sources.schemas import INT, LONG, schema_of
from tillworks.storage.outputs import create_report_df
from tillworks.storage.partitioned import Partition, PartitionedTable

log = logging.getLogger(__name__)

ROWS_PER_FILE = 1_000_000
PARTITIONS_PER_STEP = 12


class RowCountMismatchError(RuntimeError):
    """A staged partition's row count differs from the source. The source files are left intact."""


class PartitionStats(NamedTuple):
    """A partition's file count, row count, and minimum and maximum rows per file."""

    files: int
    rows: int
    least: int
    most: int

    def needs_compacting(self, rows_per_file: int) -> bool:
        """Check for empty or oversized files, or at least twice as many files as needed.

        A partition with no rows never needs compaction.
        """
        target_files = -(-self.rows // rows_per_file)
        is_poorly_sized = (
            self.files >= 2 * target_files
            or self.least == 0
            or self.most > rows_per_file
        )
        return self.rows > 0 and is_poorly_sized


def compact(
    table: PartitionedTable,
    rows_per_file: int = ROWS_PER_FILE,
    partitions_per_step: int = PARTITIONS_PER_STEP,
) -> DataFrame:
    """Compact partitions as needed and report each partition's file count before and after.

    ``partitions_per_step`` limits staging storage and the work lost on interruption. Tables with
    partition columns beyond their layout are rejected, as streams need those to replay a batch.
    """
    if min(rows_per_file, partitions_per_step) < 1:
        raise ValueError("rows_per_file and partitions_per_step must be at least 1.")
    table.recover()
    before = collect_partition_stats(table)
    to_compact = [
        part for part, stats in before.items() if stats.needs_compacting(rows_per_file)
    ]
    for start in range(0, len(to_compact), partitions_per_step):
        batch = to_compact[start : start + partitions_per_step]
        counts = (
            table.stage_copy(batch).groupBy(*table.layout.columns).count().collect()
        )
        staged_counts = {tuple(part): row_count for *part, row_count in counts}
        if mismatched := [
            part for part in batch if staged_counts.get(part) != before[part].rows
        ]:
            raise RowCountMismatchError(
                f"Row counts changed while copying {mismatched} of {table.path}"
            )
        table.publish_staged(batch, rows_per_file=rows_per_file)

    after = collect_partition_stats(table) if to_compact else before
    log.info(
        "%d of %d partitions of %s compacted", len(to_compact), len(before), table.path
    )
    report = [(*part, stats.files, after[part].files) for part, stats in before.items()]
    columns = dict.fromkeys(table.layout.columns, INT)
    schema = schema_of(**columns, files_before=LONG, files_after=LONG)
    return create_report_df(table.spark, report, schema)


def collect_partition_stats(table: PartitionedTable) -> dict[Partition, PartitionStats]:
    """Collect partition stats from the file listing and Parquet footers, reading no column data."""
    columns = list(table.layout.columns)
    table_df = table.read()
    if extra_columns := table_df.drop(*table.schema.fieldNames(), *columns).columns:
        raise ValueError(
            f"{table.path} is also partitioned by {extra_columns}, which its layout is not."
        )
    files_df = table.data_files().withColumn("rows", F.lit(0))
    rows_df = table_df.select(*columns, "_metadata.file_name", F.lit(1).alias("rows"))
    file_row_counts = (
        union_by_name([files_df, rows_df])
        .groupBy(*columns, "file_name")
        .agg(F.sum("rows").alias("rows"))
    )
    stats_expr = F.struct(F.count("*"), F.sum("rows"), F.min("rows"), F.max("rows"))
    stats_rows = (
        file_row_counts.groupBy(*columns).agg(stats_expr).orderBy(*columns).collect()
    )
    return {tuple(part): PartitionStats(*counts) for *part, counts in stats_rows}
