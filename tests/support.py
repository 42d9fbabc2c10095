"""Helpers for building small tables and comparing results."""

import io
import math
import os
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow
import pyarrow.parquet
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillworks.plans.catalog import with_shared_views
from tillworks.session import local_settings
from tillworks.sources import schemas

TABLE_SCHEMAS = {feed.table: feed.schema for feed in schemas.FEEDS} | {
    "csv_lines": schemas.CSV_LINES,
    "order_updates": schemas.ORDER_UPDATES,
    "customer_updates": schemas.CUSTOMER_UPDATES,
}
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "VARCHAR[]": "array<string>"}
_SESSION_SETTINGS = local_settings(cores=8) | {
    "spark.master": "local[*]",
    "spark.driver.memory": "4g",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Use a zone with DST to verify that results do not depend on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    # Test tables are tiny, so code compilation and file creation dominate the runtime.
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    ),
    "spark.sql.files.openCostInBytes": "4m",
    "spark.sql.ui.explainMode": "simple",
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "1",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


class Stopped(Exception):
    """Raised to simulate a job being killed at a specific point."""


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Get or create a local session, using ``checkpoint_dir`` unless one is already configured."""
    spark = SparkSession.builder.config(map=_SESSION_SETTINGS).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        spark.sparkContext.setCheckpointDir(str(checkpoint_dir))
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session configuration, restoring it on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def started_ahead(
    request: pytest.FixtureRequest, check: Callable[..., None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` with the parameters of each selected test that uses the calling fixture.

    Checks run concurrently because one small query leaves cores idle. Yields futures keyed by test name.
    """
    selected_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(8)
    try:
        yield {
            item.name: pool.submit(check, **item.callspec.params)
            for item in selected_tests
        }
    finally:
        pool.shutdown(cancel_futures=True)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def data_files(directory: Path) -> dict[str, int]:
    """Return the modification times of non-hidden Parquet files, keyed by path relative to ``directory``."""
    files = {
        str(path.relative_to(directory)): path for path in directory.rglob("*.parquet")
    }
    return {
        name: path.stat().st_mtime_ns
        for name, path in files.items()
        if name[0] not in "_."
    }


def write_part(
    data_dir: Path, table: str, rows: Iterable[Sequence], part: int = 0
) -> None:
    """Write one Parquet part file to a table under ``data_dir``."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it last, so a running stream never reads a partial file.
    temp_path = table_dir / f".part-{part}"
    # Parquet statistics exclude NaN, so omit them to keep predicate pushdown from skipping rows.
    arrow_table = _to_arrow_table(rows, TABLE_SCHEMAS[table])
    pyarrow.parquet.write_table(arrow_table, temp_path, write_statistics=False)
    # File streams read in modification time order. Offset the time to avoid ties on fast disks.
    os.utime(temp_path, (temp_path.stat().st_mtime + part,) * 2)
    temp_path.rename(table_dir / f"part-{part}.parquet")


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write all raw tables to ``data_dir``. Any missing from ``tables`` are written empty."""
    for table in TABLE_SCHEMAS:
        write_part(data_dir, table, tables.get(table, []))
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        path = Path(data_dir, f"{table}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {table} AS FROM read_parquet('{file_pattern}')"
        )
    return connection.sql(sql)


def fetch_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a DuckDB query with the shared views available and return its rows."""
    return run_sql(data_dir, with_shared_views(query)).fetchall()


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    columns = (column.to_pylist() for column in df.toArrow().columns)
    return sorted(zip(*columns), key=_sort_key)


def get_final_plan(df: DataFrame) -> str:
    """Execute the query and return its final physical plan, including AQE changes."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that rows match in any order, allowing for floating-point error from summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} is not {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match the DuckDB query result."""
    expected = run_sql(data_dir, sql)
    spark_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    expected_dtypes = list(zip(expected.columns, spark_types))
    assert df.dtypes == expected_dtypes, f"{df.dtypes} is not {expected_dtypes}"
    assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def _to_arrow_table(rows: Iterable[Sequence], schema: StructType) -> pyarrow.Table:
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return pyarrow.Table.from_pylist(records, to_arrow_schema(schema))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-11, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: Sequence) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        f"{value + 0.0:.6f}" if isinstance(value, float) else "" for value in row
    ]
