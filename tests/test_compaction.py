"""Tests that compaction rewrites a table's files without changing its rows."""

from collections import Counter, defaultdict
from pathlib import Path
from unittest import mock

import pyarrow.parquet
import pytest

from tests.support import Stopped, data_files, create_df, collect_sorted_rows, settings
from tillworks.plans.enrichment import enriched_orders
from tillworks.sources.schemas import TEXT, schema_of
from tillworks.storage.compaction import RowCountMismatchError, compact
from tillworks.storage.partitioned import PartitionedTable, by_month

SCHEMA = schema_of(order_id=TEXT, order_date=TEXT)
LIMIT = 10
# January and the null partition have small files, February has an oversized file, and March is already compact.
INPUT_BATCHES = [
    *([("A", f"2024-01-0{day}")] * 4 + [(None, None)] for day in range(1, 8)),
    [("B", "2024-02-01")] * 35 + [("C", "2024-03-01")] * 6,
    [("D", "2024-03-02")] * 6,
]
EXPECTED_ROW_COUNTS = Counter(row for batch in INPUT_BATCHES for row in batch)


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, by_month())
    for batch in INPUT_BATCHES:
        table.append(create_df(spark, batch, SCHEMA))
    return table


def assert_compacted_without_data_loss(table):
    row_counts_by_partition = defaultdict(list)
    for name in data_files(Path(table.path)):
        metadata = pyarrow.parquet.read_metadata(Path(table.path, name))
        row_counts_by_partition[Path(name).parent].append(metadata.num_rows)
    for counts in row_counts_by_partition.values():
        assert (
            len(counts) < 2 * -(-sum(counts) // LIMIT)
            and 0 < min(counts)
            and max(counts) <= LIMIT
        )
    assert Counter(collect_sorted_rows(table.rows())) == EXPECTED_ROW_COUNTS


def test_compaction_skips_compact_partitions_and_is_idempotent(table, tmp_path):
    files_before = data_files(tmp_path)
    with settings(
        table.spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        report = {
            row[:2]: row[2:] for row in collect_sorted_rows(compact(table, LIMIT, 2))
        }
    assert_compacted_without_data_loss(table)
    assert (report[2024, 3], report[None, None], report[2024, 1][0]) == (
        (2, 2),
        (7, 1),
        7,
    )

    files_after = data_files(tmp_path)
    assert {
        str(Path(name).parent) for name, _ in files_before.items() & files_after.items()
    } == {"year=2024/month=3"}
    assert all(
        row.files_before == row.files_after for row in compact(table, LIMIT).collect()
    )
    assert data_files(tmp_path) == files_after


def test_empty_file_is_counted_and_removed(spark, table, tmp_path):
    create_df(spark, [], SCHEMA).write.mode("append").parquet(
        f"{tmp_path}/year=2024/month=3"
    )
    assert {row[:2]: row[2] for row in collect_sorted_rows(compact(table, LIMIT))}[
        2024, 3
    ] == 3
    assert_compacted_without_data_loss(table)


def test_recovers_from_crash_after_original_files_are_deleted(spark, table, tmp_path):
    def truncate_january_and_crash(*_):
        create_df(spark, [], SCHEMA).write.mode("overwrite").parquet(
            f"{tmp_path}/year=2024/month=1"
        )
        raise Stopped

    with mock.patch.object(
        PartitionedTable, "_copy_into_place", truncate_january_and_crash
    ):
        with pytest.raises(Stopped):
            compact(table, LIMIT)
    compact(table, LIMIT)
    assert_compacted_without_data_loss(table)


def test_row_count_mismatch_preserves_original_files(table, tmp_path):
    files_before = data_files(tmp_path)
    with mock.patch.object(
        PartitionedTable, "stage_copy", return_value=table.read().limit(50)
    ):
        with pytest.raises(RowCountMismatchError):
            compact(table, LIMIT)
    table.recover()
    assert data_files(tmp_path) == files_before


def test_rejects_table_partitioned_by_micro_batch(spark, tmp_path):
    for batch_id, batch in enumerate(INPUT_BATCHES[:2]):
        create_df(spark, batch, SCHEMA).write.parquet(
            f"{tmp_path}/year=2024/month=1/batch={batch_id}"
        )
    with pytest.raises(ValueError, match="batch"):
        compact(PartitionedTable(spark, str(tmp_path), SCHEMA, by_month()))
