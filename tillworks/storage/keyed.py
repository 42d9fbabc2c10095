"""Tables for small-batch lookups and upserts by ID, at a cost that scales with the batch size.

IDs are a letter plus a number that increases over time, so most IDs in a batch fall into a few
ranges. Each range is a sorted Parquet partition. A batch lists and reads only the partitions that
contain its IDs; where it needs just a few IDs, it reads only the matching Parquet pages. Changes
are appended, and a partition is compacted once it has accumulated many batches.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillworks.operators.joins import (
    broadcast_if_small,
    union_by_name,
    semi_join,
    anti_join,
)
from tillworks.operators.ordering import top_n_per_group
from tillworks.sources.schemas import BOOLEAN, LONG, schema_of
from tillworks.storage import files
from tillworks.storage.partitioned import PartitionedTable, by_id_range

# The initial load sets the range width: aim for this many ranges, clamped to these widths.
INITIAL_RANGE_COUNT = 16
NARROWEST_RANGE, WIDEST_RANGE = 5_000, 10_000_000
COMPACT_AT_BATCHES = 12

# Maximum number of ID spans pushed down to a scan. Remaining partitions are scanned in full.
_MOST_SPANS = 256

_BATCH, _IS_REMOVED = "_batch", "_is_removed"
# Batch ID assigned to the initial load and to compacted rows.
_COMPACTED_BATCH_ID = -1


@dataclass(frozen=True)
class RangeLog:
    """An append-only log partitioned by ID range. Concurrent writers are not supported.

    Input DataFrames are evaluated more than once, so callers should materialize them first.
    Replaying a batch appends duplicate rows, which remain until compaction.
    """

    spark: SparkSession
    path: str
    schema: StructType
    key: str

    def start(self, rows: DataFrame) -> None:
        """Initialize the table with ``rows``, overwriting any existing data."""
        width = _range_width(rows)
        self._table(width).overwrite(self._entries(rows, _COMPACTED_BATCH_ID))
        files.write_text(self.spark, self._width_path, str(width))

    def near(self, keys: DataFrame, before: int | None = None) -> DataFrame:
        """Look up rows matching ``keys``, optionally using only batches earlier than ``before``."""
        entries = self._entries_around(keys)
        if before is not None:
            entries = entries.filter(F.col(_BATCH) < before)
        return self._current(semi_join(entries, keys, [self.key]))

    def add(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows`` as a batch, defaulting to the next batch ID in the target partitions."""
        if not files.read_text(self.spark, self._width_path):
            files.write_text(self.spark, self._width_path, str(_range_width(rows)))
        table = self._open()
        existing = table.read(table.layout.partitions_of(table.layout.place(rows)))
        ranges = (
            existing.groupBy(*table.layout.columns).agg(F.collect_set(_BATCH)).collect()
        )
        if batch_id is None:
            batch_id = (
                max(
                    (max(batches) for _, batches in ranges), default=_COMPACTED_BATCH_ID
                )
                + 1
            )

        if to_compact := [
            (id_range,)
            for id_range, batches in ranges
            if len(batches) >= COMPACT_AT_BATCHES
        ]:
            snapshot = self._current(
                table.read(to_compact).filter(F.col(_BATCH) < batch_id)
            )
            table.replace_partitions(
                to_compact, self._entries(snapshot.distinct(), _COMPACTED_BATCH_ID)
            )
        table.append(self._entries(rows, batch_id))

    def _entries_around(self, keys: DataFrame) -> DataFrame:
        table, key = self._open(), F.col(self.key)
        # IDs that differ only in their last two characters form one span.
        spans = table.layout.place(keys.filter(key.isNotNull()))
        spans = spans.groupBy("id_range", F.left(key, F.length(key) - 2))
        spans = spans.agg(F.struct(F.min(key), F.max(key)).alias("span"))
        spans = top_n_per_group(spans, ["id_range"], ["span"], _MOST_SPANS + 1, "place")
        ranges = spans.groupBy("id_range").agg(F.collect_list("span").alias("spans"))
        # The layout bounds the number of ranges. Push down filters for those with the fewest spans.
        running_span_count = F.sum(F.size("spans")).over(
            Window.orderBy(F.size("spans"), "id_range")
        )
        scan_plan = ranges.select(
            "id_range", F.when(running_span_count <= _MOST_SPANS, F.col("spans"))
        )
        scan_plan = scan_plan.collect()

        full_scan = table.read(
            [(id_range,) for id_range, spans in scan_plan if not spans]
        )
        pruned_scan = table.read(
            [(id_range,) for id_range, spans in scan_plan if spans]
        )
        key_spans = [span for _, spans in scan_plan for span in spans or ()]
        return (
            union_by_name(
                [full_scan, pruned_scan.filter(_in_any_range(key, key_spans))]
            )
            if key_spans
            else full_scan
        )

    def _current(self, entries: DataFrame) -> DataFrame:
        return entries.select(*self.schema.fieldNames())

    def _entries(self, rows: DataFrame, batch_id: int) -> DataFrame:
        is_removed = F.col(_IS_REMOVED) if _IS_REMOVED in rows.columns else F.lit(False)
        return rows.withColumns(
            {_BATCH: F.lit(batch_id).cast(LONG), _IS_REMOVED: is_removed}
        )

    def _open(self) -> PartitionedTable:
        table = self._table(
            int(files.read_text(self.spark, self._width_path) or WIDEST_RANGE)
        )
        table.create_if_missing()
        table.recover()
        return table

    def _table(self, width: int) -> PartitionedTable:
        schema = schema_of(self.schema, **{_BATCH: LONG, _IS_REMOVED: BOOLEAN})
        return PartitionedTable(
            self.spark, self.path, schema, by_id_range(self.key, width)
        )

    @property
    def _width_path(self) -> str:
        return f"{self.path}/_ids_per_range"


@dataclass(frozen=True)
class KeyedTable(RangeLog):
    """A merge-on-read table that upserts rows by ``key`` and ``further_keys``.

    Its files also contain superseded rows and tombstones, so read it through `rows` or `near`. Rows
    with a null key are allowed in the initial load, but cannot be inserted or updated later.
    """

    further_keys: Sequence[str] = ()

    def rows(self) -> DataFrame:
        """Return all current rows, merging only the keys that have uncompacted changes."""
        entries = self._open().read()
        changed_keys = entries.filter(F.col(_BATCH) > _COMPACTED_BATCH_ID).select(
            self.key
        )
        changed_keys = broadcast_if_small(changed_keys)
        unchanged = anti_join(
            entries.filter(F.col(_BATCH) == _COMPACTED_BATCH_ID),
            changed_keys,
            [self.key],
        )
        merged = self._current(semi_join(entries, changed_keys, [self.key]))
        return union_by_name([unchanged.select(*merged.columns), merged])

    def change(
        self, rows: DataFrame, deletes: DataFrame, batch_id: int | None = None
    ) -> None:
        """Upsert ``rows`` and delete the keys in ``deletes`` in a single batch."""
        upserts = rows.withColumn(_IS_REMOVED, F.lit(False))
        self.add(
            union_by_name([upserts, deletes.withColumn(_IS_REMOVED, F.lit(True))]),
            batch_id,
        )

    def remove(self, rows: DataFrame) -> None:
        self.change(rows.limit(0), rows)

    def _current(self, entries: DataFrame) -> DataFrame:
        latest = F.max_by(
            F.struct(*self.schema.fieldNames(), _IS_REMOVED), _BATCH
        ).alias("latest")
        rows = (
            entries.groupBy(self.key, *self.further_keys).agg(latest).select("latest.*")
        )
        return rows.filter(~F.col(_IS_REMOVED)).drop(_IS_REMOVED)


def _range_width(initial_df: DataFrame) -> int:
    return min(
        max(initial_df.count() // INITIAL_RANGE_COUNT, NARROWEST_RANGE), WIDEST_RANGE
    )


def _in_any_range(key: Column, spans: Sequence[Row]) -> Column:
    """Build a balanced OR tree of range filters; Parquet pushdown reduces an IN list to min/max."""
    if len(spans) == 1:
        return key.between(*spans[0])
    return _in_any_range(key, spans[::2]) | _in_any_range(key, spans[1::2])
