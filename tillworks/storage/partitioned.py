"""Partitioned Parquet tables that are updated by rewriting only the affected partitions."""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.operators.joins import (
    filter_to_key_range,
    null_safe_join,
    split_by_possible_match,
    union_by_name,
    semi_join,
    anti_join,
)
from tillworks.sources.schemas import INT, schema_of
from tillworks.storage import files
from tillworks.storage.outputs import (
    HIGH_COMPRESSION_CODEC,
    read_table,
    create_report_df,
)
from tillworks.storage.scratch import scratch_path

log = logging.getLogger(__name__)

Partition = tuple[int | None, ...]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_ID_RANGES = 8_192
_SEARCHABLE_PAGE_ROWS = 500

# Maximum number and minimum size of the partitions that `PartitionLayout.gather` scans separately.
_MAX_SCANS = 64
_LEAST_ROWS_PER_SCAN = 10_000
_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class PartitionLayout:
    """Integer partition columns, each derived from the ``source`` column.

    A ``searchable`` layout sorts its files by that column and writes small pages, so that point
    lookups can use Parquet's page index to skip the remaining data.
    """

    source: str
    columns: Mapping[str, Column]
    searchable: bool = False

    def place(self, rows: DataFrame) -> DataFrame:
        """Add the partition columns to the rows."""
        return rows.withColumns(dict(self.columns))

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``, ascending with nulls last."""
        partitions = [
            tuple(row) for row in df.select(*self.columns).distinct().collect()
        ]
        return sorted(
            partitions, key=lambda partition: [(v is None, v) for v in partition]
        )

    def folder(self, partition: Iterable[int | None]) -> str:
        values = (_NULL_PARTITION if value is None else value for value in partition)
        return "/".join(f"{name}={value}" for name, value in zip(self.columns, values))

    def within(self, partitions: Iterable[Partition]) -> Column:
        """Return a filter for the partitions, which enables partition pruning on a stored table."""
        path_segments = (
            F.concat(
                F.lit(f"{name}="),
                F.ifnull(F.col(name).cast("string"), F.lit(_NULL_PARTITION)),
            )
            for name in self.columns
        )
        return F.concat_ws("/", *path_segments).isin(
            [self.folder(p) for p in partitions]
        )

    def rebalance(self, df: DataFrame) -> DataFrame:
        """Shuffle each small partition into one task and split large ones across several."""
        return df.hint("rebalance", *self.columns)

    def scatter(self, rows: DataFrame, path: str | None = None) -> DataFrame:
        """Write rows in this layout without a shuffle, by default to scratch space.

        Each task writes one file per partition, so compact them with `gather` before publishing.
        """
        path = path or scratch_path(rows.sparkSession, "scattered")
        df = self.place(rows)
        writer = df.write.option("partitionOverwriteMode", "static").mode("overwrite")
        writer.partitionBy(*self.columns).parquet(
            path, compression=HIGH_COMPRESSION_CODEC
        )
        return read_table(rows.sparkSession, path, df.schema)

    def gather(
        self,
        df: DataFrame,
        rows_per_task: int = _ROWS_PER_TASK,
        deal: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Consolidate rows stored in this layout into a few tasks, regardless of the file count.

        Large partitions are scanned separately and coalesced without a shuffle. The remaining
        rows are repartitioned by ``deal``, which defaults to `rebalance`.
        """
        sizes = (
            df.groupBy(*self.columns).count().orderBy(F.desc("count"), *self.columns)
        )
        # Always leave one partition for `deal`: Spark runs a union of single-task scans as one task.
        sizes = sizes.limit(_MAX_SCANS + 1).collect()[:-1]
        large_sizes = {
            tuple(values): n for *values, n in sizes if n >= _LEAST_ROWS_PER_SCAN
        }
        scans = (
            df.filter(self.within([partition])).coalesce(-(-row_count // rows_per_task))
            for partition, row_count in large_sizes.items()
        )
        return union_by_name(
            [*scans, (deal or self.rebalance)(df.filter(~self.within(large_sizes)))]
        )


def by_month(column: str = "order_date") -> PartitionLayout:
    """Partition by ``year=/month=``. Both values are null for rows without a date."""
    date_col = F.col(column).cast("date")
    return PartitionLayout(
        column, {"year": F.year(date_col), "month": F.month(date_col)}
    )


def by_id_range(column: str, ids_per_range: int) -> PartitionLayout:
    """Partition by ``id_range=``, using the first number in a string ID, or null if it has none.

    The ranges wrap around, which bounds the partition count even if the numbers are random.
    """
    numeric_id = F.regexp_extract(column, "[0-9]{1,18}", 0).try_cast("long")
    id_range = F.call_function("div", numeric_id, F.lit(ids_per_range)) % _MAX_ID_RANGES
    return PartitionLayout(column, {"id_range": id_range.cast("int")}, searchable=True)


@dataclass(frozen=True)
class PartitionedTable:
    """A standard partitioned Parquet directory. Concurrent writers are not supported.

    Overwriting a partition from its own rows would lose data if the job failed midway. Instead,
    `replace_partitions` first writes the new partitions under ``_staged`` with a manifest of what
    they replace, and only then copies them into the table. `recover` retries an interrupted copy.
    """

    spark: SparkSession
    path: str
    schema: StructType
    layout: PartitionLayout

    def create_if_missing(self) -> None:
        files.make_folder(self.spark, self.path)

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the table, with the partition columns last.

        If ``partitions`` is given, file listing is limited to those directories.
        """
        if partitions is None:
            return self._read(self.path)
        existing_dirs = [
            self._folder(partition) for partition in partitions if self.has(partition)
        ]
        if not existing_dirs:
            return create_report_df(self.spark, [], self._placed_schema)
        reader = self.spark.read.schema(self._placed_schema).option(
            "basePath", self.path
        )
        return reader.parquet(*existing_dirs)

    def read_to_rewrite(self, partitions: Iterable[Partition]) -> DataFrame:
        """Read the partitions in tasks small enough for the sort in a partitioned write."""
        return self.layout.gather(self.read(partitions), deal=lambda df: df)

    def rows(self) -> DataFrame:
        """Read the table without the partition columns."""
        return self.read().drop(*self.layout.columns)

    def has(self, partition: Partition) -> bool:
        return files.exists(self.spark, self._folder(partition))

    def data_files(self) -> DataFrame:
        """List the partition values and ``file_name`` of every data file, including empty ones."""
        files_df = self.spark.read.format("binaryFile").load(self.path)
        # An empty table has no directories from which to infer the partition columns.
        partition_cols = (
            (F.col(name) if name in files_df.columns else F.lit(None))
            .cast(INT)
            .alias(name)
            for name in self.layout.columns
        )
        return files_df.select(*partition_cols, "_metadata.file_name")

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table directory."""
        self._write(self._place(rows), self.path, "static")

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, which must not be read from this table."""
        self._write(self._place(rows), self.path, "dynamic")

    def copy(self, source_df: DataFrame) -> None:
        """Overwrite the table with rows already stored in this layout, avoiding a full shuffle."""
        coalesced_df = self.layout.gather(source_df.select(self._placed_schema.names))
        self._write(coalesced_df, self.path, "static", rebalance=False)

    def copy_partitions(
        self, partitions: Iterable[Partition], source_df: DataFrame
    ) -> None:
        """Overwrite the partitions from ``source_df``, another table with the same layout."""
        partitions = [tuple(partition) for partition in partitions]
        source_df = source_df.filter(self.layout.within(partitions)).select(
            self._placed_schema.names
        )
        self._write(
            self.layout.gather(source_df), self.path, "dynamic", rebalance=False
        )
        self._empty(set(partitions) - set(self.layout.partitions_of(source_df)))

    def append(self, rows: DataFrame) -> None:
        self._writer(self._place(rows)).mode("append").parquet(self.path)

    def replace_keys(
        self, keys: DataFrame, rows: DataFrame, batch_id: int | None = None
    ) -> list[Partition]:
        """Delete the rows matching ``keys``, insert ``rows``, and return the rewritten partitions.

        ``keys`` must contain only the key columns. ``batch_id`` is recorded for `recover`.
        """
        self.recover()
        target_df = self.read()
        inserts = self._place(rows)
        if self.layout.source in keys.columns:
            deletes = self.layout.place(keys)
        else:
            candidates, _ = split_by_possible_match(
                filter_to_key_range(target_df, keys, keys.columns[0]),
                keys,
                keys.columns,
            )
            key_partitions = candidates.select(
                *keys.columns, *self.layout.columns
            ).distinct()
            deletes = semi_join(key_partitions, keys, keys.columns)
        affected = self.layout.partitions_of(
            deletes.unionByName(inserts, allowMissingColumns=True)
        )
        if not affected:
            return []

        possible_matches, unmatched_df = split_by_possible_match(
            self.read_to_rewrite(affected), keys, keys.columns
        )
        retained_df = union_by_name(
            [unmatched_df, anti_join(possible_matches, keys, keys.columns)]
        )
        self.replace_partitions(affected, retained_df.unionByName(inserts), batch_id)
        return affected

    def replace_partitions(
        self, partitions: list[Partition], rows: DataFrame, batch_id: int | None = None
    ) -> None:
        """Replace the partitions' contents with ``rows``, which may be read from this table."""
        self._write(self._place(rows), self._staged("rows"), "static", rebalance=False)
        self.publish_staged(partitions, batch_id)

    def stage_copy(self, partitions: list[Partition]) -> DataFrame:
        """Stage the partitions unchanged, without a shuffle, and return the staged copy."""
        df = self.read_to_rewrite(partitions)
        self._write(df, self._staged("rows"), "static", rebalance=False)
        return self._read(self._staged("rows"))

    def publish_staged(
        self,
        partitions: list[Partition],
        batch_id: int | None = None,
        rows_per_file: int | None = None,
    ) -> None:
        """Replace the partitions' contents with the staged rows.

        If ``rows_per_file`` is set, compact the output into files of at most that many rows.
        """
        manifest = {
            "id": uuid.uuid4().hex,
            "partitions": partitions,
            "batch_id": batch_id,
            "rows_per_file": rows_per_file,
        }
        files.write_text(self.spark, self._staged("note.json"), json.dumps(manifest))
        self.recover()
        log.info("%d partitions of %s rewritten", len(partitions), self.path)

    def recover(self) -> int | None:
        """Apply any pending staged change and return the ``batch_id`` of the latest change.

        Writers must call this before reading the table to compute their next change.
        """
        try:
            manifest = json.loads(
                files.read_text(self.spark, self._staged("note.json"))
            )
        except json.JSONDecodeError:
            # A missing or partially written manifest means that its copy never started.
            return None
        if files.read_text(self.spark, self._staged("applied")) != manifest["id"]:
            self._copy_into_place(manifest["partitions"], manifest.get("rows_per_file"))
            files.write_text(self.spark, self._staged("applied"), manifest["id"])
        return manifest["batch_id"]

    def _copy_into_place(
        self, partitions: Iterable[Partition], rows_per_file: int | None
    ) -> None:
        staged_df = self._read(self._staged("rows"))
        if rows_per_file:
            self._write_full_files(staged_df, rows_per_file)
        else:
            self._write(
                self.layout.gather(staged_df), self.path, "dynamic", rebalance=False
            )
        self._empty(
            partition
            for partition in partitions
            if not files.exists(
                self.spark, self._staged(f"rows/{self.layout.folder(partition)}")
            )
        )

    def _empty(self, partitions: Iterable[Partition]) -> None:
        """Truncate the partitions, since a dynamic overwrite skips those with no rows left."""
        for partition_dir in map(self._folder, partitions):
            create_report_df(self.spark, [], self.schema).write.mode(
                "overwrite"
            ).parquet(partition_dir)

    def _write_full_files(self, staged_df: DataFrame, rows_per_file: int) -> None:
        """Compact each partition, using at most as many tasks as it needs output files.

        Only a task's last file can be undersized, so the file count stays below twice the minimum.
        Small partitions are salted by source file and row index, which spreads duplicate rows and
        is deterministic across task retries.
        """
        partition_cols = list(self.layout.columns)

        def repartition_with_salt(rows: DataFrame) -> DataFrame:
            num_files = F.ceil(F.count("*") / rows_per_file).alias("_files")
            salt = F.xxhash64("_metadata.file_name", "_metadata.row_index")
            # Safe to broadcast: there is one row per partition, and the layout bounds their number.
            file_counts = F.broadcast(rows.groupBy(*partition_cols).agg(num_files))
            salted = null_safe_join(
                rows.withColumn("_at", salt), file_counts, partition_cols
            )
            return salted.repartition(*partition_cols, F.pmod("_at", "_files")).drop(
                "_at", "_files"
            )

        coalesced_df = self.layout.gather(
            staged_df, rows_per_file, repartition_with_salt
        )
        sorted_df = coalesced_df.sortWithinPartitions(
            *partition_cols, self.layout.source
        )
        writer = self._writer(sorted_df, rebalance=False).option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(
            self.path
        )

    def _folder(self, partition: Partition) -> str:
        return f"{self.path}/{self.layout.folder(partition)}"

    def _place(self, rows: DataFrame) -> DataFrame:
        return self.layout.place(rows.select(*self.schema.fieldNames()))

    def _staged(self, name: str) -> str:
        return f"{self.path}/_staged/{name}"

    @property
    def _placed_schema(self) -> StructType:
        return schema_of(self.schema, **dict.fromkeys(self.layout.columns, INT))

    def _read(self, path: str) -> DataFrame:
        return read_table(self.spark, path, self._placed_schema)

    def _write(
        self, df: DataFrame, path: str, mode: str, rebalance: bool = True
    ) -> None:
        writer = self._writer(df, rebalance).option("partitionOverwriteMode", mode)
        writer.mode("overwrite").parquet(path)

    def _writer(self, df: DataFrame, rebalance: bool = True) -> DataFrameWriter:
        if rebalance:
            df = self.layout.rebalance(df)
        writer = df.write
        if self.layout.searchable:
            writer = df.sortWithinPartitions(
                *self.layout.columns, self.layout.source
            ).write
            writer = writer.option(
                "parquet.page.row.count.limit", _SEARCHABLE_PAGE_ROWS
            )
        return writer.option("compression", HIGH_COMPRESSION_CODEC).partitionBy(
            *self.layout.columns
        )
