"""Run numpy code on Arrow batches in Spark's Python workers, one size-bounded slice at a time.

Worker memory scales with the slice size, or with the longest text, since texts are never split.
"""

import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillworks
from tillworks.llm.arrays import iter_bounded_slices, lengths_to_offsets
from tillworks.storage.files import write_bytes
from tillworks.storage.scratch import shared_folder

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**20

_SHIP_LOCK = threading.Lock()


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, so Python can decode it."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return iter_bounded_slices(
        lengths_to_offsets(pc.binary_length(texts).to_numpy()), slice_bytes
    )


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` as an Arrow UDF to the ``text`` column, cleaned with `sanitise_text`."""
    ship_library(spark)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = []
        for text_slice in text_slices(texts, slice_bytes):
            results.append(func(texts[text_slice]))
            # Arrow's pool would retain freed memory, which the worker shares with the executor.
            pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    return F.arrow_udf(process_batch, return_type)(sanitise_text("text"))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `DataFrame.mapInArrow` without requiring this library to be installed on executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on every executor, including replacements for lost ones.

    The archive is stored outside the scratch tables' directory, since executors that start after
    cleanup still fetch it. Does nothing if the library was already submitted as an archive.
    """
    context = spark.sparkContext
    package_dir = Path(tillworks.__file__).parent
    archive_name = f"tillworks-{context.applicationId}.zip"
    with _SHIP_LOCK:
        if package_dir.is_dir() and not any(
            path.endswith(archive_name) for path in context.listFiles
        ):
            path = f"{shared_folder(spark)}/{archive_name}"
            write_bytes(spark, path, _zip_package(package_dir))
            context.addPyFile(path)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    return buffer.getvalue()
