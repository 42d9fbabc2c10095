"""Tables partitioned by ID range return the same rows after compaction, replays and failures."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from tests.support import (
    Stopped,
    data_files,
    get_final_plan,
    create_df,
    collect_sorted_rows,
    settings,
)
from tillworks.sources.schemas import LONG, TEXT, schema_of
from tillworks.storage import keyed
from tillworks.storage.partitioned import PartitionedTable

SCHEMA = schema_of(customer_id=TEXT, points=LONG)
INITIAL_ROWS = [("C1", 0), ("C2", 0), ("C9000", 0), ("guest", 0), (None, 0)]


@pytest.fixture
def table(spark, tmp_path):
    table = keyed.KeyedTable(spark, str(tmp_path), SCHEMA, "customer_id")
    table.start(create_df(spark, INITIAL_ROWS, SCHEMA))
    with mock.patch.object(keyed, "COMPACT_AT_BATCHES", 3):
        yield table


def test_lookup_prunes_partitions_by_key_range(spark, table):
    result_df = table.near(
        create_df(spark, [("C9000", 1), ("C9001", 1), ("C777777", 1)], SCHEMA)
    )
    assert collect_sorted_rows(result_df) == [("C9000", 0)]
    assert [file.split("/")[-2] for file in result_df.inputFiles()] == ["id_range=1"]


def test_lookup_pushes_down_sparse_keys_and_scans_dense_range(spark, tmp_path):
    customer_id = F.format_string("C%05d", "id").alias("customer_id")
    df = spark.range(20_000).select(customer_id, F.col("id").alias("points"))
    log = keyed.RangeLog(spark, str(tmp_path), SCHEMA, "customer_id")
    log.start(df)
    batch_df = df.filter("points >= 15000 OR points IN (7, 6000)")
    with mock.patch.object(keyed, "_MOST_SPANS", 10):
        result_df = log.near(batch_df)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(batch_df)
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "LessThanOrEqual(customer_id,C06000)" in get_final_plan(result_df)


def test_compaction_rewrites_only_frequently_updated_range(spark, table, tmp_path):
    other_files = {
        name: mtime
        for name, mtime in data_files(tmp_path).items()
        if "id_range=0" not in name
    }
    table.remove(create_df(spark, [("C2", 0)], SCHEMA))
    for points in range(1, 7):
        table.add(create_df(spark, [("C1", points)], SCHEMA))
    assert collect_sorted_rows(table.rows()) == [("C1", 6), *INITIAL_ROWS[2:]]
    assert other_files.items() < data_files(tmp_path).items()
    assert len(data_files(tmp_path / "id_range=0")) <= 3


def test_replayed_batch_reads_prior_state_even_after_failure(spark, table):
    for batch_id in range(4):
        batch_df = create_df(spark, [("C1", batch_id + 1)], SCHEMA)
        table.add(batch_df, batch_id)
        if batch_id == 1:
            with mock.patch.object(
                PartitionedTable, "_copy_into_place", side_effect=Stopped
            ):
                with pytest.raises(Stopped):
                    table.add(batch_df, batch_id)
        assert collect_sorted_rows(table.near(batch_df, before=batch_id)) == [
            ("C1", batch_id)
        ]
        table.add(batch_df, batch_id)
    assert collect_sorted_rows(table.rows()) == [("C1", 4), *INITIAL_ROWS[1:]]
