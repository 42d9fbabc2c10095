from pathlib import Path
from unittest import mock

import pytest

from tests.support import Stopped, data_files, create_df, collect_sorted_rows, settings
from tillworks.sources.schemas import TEXT, schema_of
from tillworks.storage import files, scratch
from tillworks.storage.outputs import write_summary
from tillworks.storage.partitioned import PartitionedTable, by_month

SCHEMA = schema_of(order_id=TEXT, order_date=TEXT)
INITIAL_ROWS = [
    ("A", "2024-01-05"),
    ("B", "2024-01-06"),
    ("C", "2024-02-01"),
    ("D", "2024-03-01"),
    ("E", None),
]
UPDATED_ROWS = [("A", "2024-04-01"), ("B", "2024-01-06"), ("D", "2024-03-01")]


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable(spark, str(tmp_path), SCHEMA, by_month())
    table.overwrite(create_df(spark, INITIAL_ROWS, SCHEMA))
    return table


def move_one_and_delete_two(table):
    keys_df = create_df(
        table.spark, [("A",), ("C",), ("E",), ("unknown",)], "order_id string"
    )
    return table.replace_keys(
        keys_df, create_df(table.spark, UPDATED_ROWS[:1], SCHEMA), batch_id=7
    )


def test_overwrite_drops_stale_partitions_even_in_dynamic_mode(spark, table, tmp_path):
    assert (
        tmp_path / "year=__HIVE_DEFAULT_PARTITION__/month=__HIVE_DEFAULT_PARTITION__"
    ).is_dir()
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.overwrite(create_df(spark, INITIAL_ROWS[:1], SCHEMA))
    assert collect_sorted_rows(table.read()) == [("A", "2024-01-05", 2024, 1)]


def test_replace_keys_rewrites_only_affected_partitions_and_clears_emptied_ones(
    spark, table, tmp_path
):
    before = data_files(tmp_path)
    assert move_one_and_delete_two(table) == [
        (2024, 1),
        (2024, 2),
        (2024, 4),
        (None, None),
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path)).drop("year", "month"))
        == UPDATED_ROWS
    )
    unchanged_files = before.items() & data_files(tmp_path).items()
    assert [str(Path(name).parent) for name, _ in unchanged_files] == [
        "year=2024/month=3"
    ]


def test_recovery_after_failed_copy_restores_unrelated_rows(spark, table):
    def truncate_january_and_fail(*_):
        january_path = f"{table.path}/year=2024/month=1"
        create_df(spark, [], SCHEMA).write.mode("overwrite").parquet(january_path)
        raise Stopped

    with mock.patch.object(
        PartitionedTable, "_copy_into_place", truncate_january_and_fail
    ):
        with pytest.raises(Stopped):
            move_one_and_delete_two(table)
    assert ("B", "2024-01-06") not in collect_sorted_rows(table.rows())
    assert table.recover() == 7
    assert collect_sorted_rows(table.rows()) == UPDATED_ROWS


def test_failure_during_manifest_write_leaves_table_unchanged(table):
    original_write_text = files.write_text

    def write_partial_and_fail(spark, path, text):
        original_write_text(spark, path, text[:20])
        raise Stopped

    with mock.patch.object(files, "write_text", write_partial_and_fail), pytest.raises(
        Stopped
    ):
        move_one_and_delete_two(table)
    assert table.recover() is None
    assert collect_sorted_rows(table.rows()) == INITIAL_ROWS
    move_one_and_delete_two(table)
    assert collect_sorted_rows(table.rows()) == UPDATED_ROWS


def test_summary_is_single_ordered_csv_with_header(spark, tmp_path):
    for _ in range(2):
        write_summary(
            spark.range(100).orderBy("id", ascending=False).limit(3), str(tmp_path)
        )
    (file,) = tmp_path.glob("*.csv")
    assert file.read_text() == "id\n99\n98\n97\n"


def test_replace_materialized_deletes_only_superseded_scratch_files(spark, table):
    first_df = scratch.replace_materialized(table.rows(), table.rows())
    first_files = first_df.inputFiles()
    assert (
        collect_sorted_rows(scratch.replace_materialized(first_df, first_df))
        == collect_sorted_rows(table.rows())
        == INITIAL_ROWS
    )
    assert first_files and not any(files.exists(spark, file) for file in first_files)


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.sparkContext.getCheckpointDir.return_value = None

    mock_spark.conf.get = {"spark.checkpoint.dir": "hdfs:///shared/"}.get
    assert scratch.scratch_path(mock_spark, "step").startswith(
        "hdfs:///shared/tillworks-"
    )
    mock_spark.conf.get = {}.get
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_path(mock_spark, "step")
