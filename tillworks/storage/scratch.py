"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A written table outlives any executor, cuts the lineage of iterative jobs, and gives later joins
a measured size to plan with.
"""

import tempfile
import uuid
from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillworks.storage.files import resolve_hadoop_path
from tillworks.storage.outputs import write_table

# Writes a DataFrame and reads it back. Streaming jobs pass one that reuses a path across batches.
Store = Callable[[DataFrame], DataFrame]

_RUN_FOLDER = f"tillworks-{uuid.uuid4().hex}"
_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this run's scratch directory."""
    return f"{_run_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly write ``df`` to scratch space and read it back for reuse without recomputation."""
    path = scratch_path(df.sparkSession, "step")
    materialized_df = write_table(df, path, compression)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize an iteration's next state, then delete the previous if `materialize` wrote it."""
    materialized_df = materialize(next_df)
    if path := _MATERIALIZED_PATHS.pop(previous_df, None):
        file_system, hadoop_path = resolve_hadoop_path(next_df.sparkSession, path)
        file_system.delete(hadoop_path, True)
    return materialized_df


def clear_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch directory, invalidating any DataFrames that read from it."""
    file_system, hadoop_path = resolve_hadoop_path(spark, _run_root(spark))
    file_system.delete(hadoop_path, True)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode falls back to the temp directory."""
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        shared_dir = tempfile.gettempdir()
    return shared_dir.rstrip("/")


def _run_root(spark: SparkSession) -> str:
    return f"{shared_folder(spark)}/{_RUN_FOLDER}"
