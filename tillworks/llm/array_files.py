"""Store arrays in a single Arrow IPC file on shared storage, so tasks can memory-map them."""

import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem


def save_arrays(uri: str, arrays: Sequence[np.ndarray | pa.Array]) -> None:
    """Write arrays via a temporary file, so failed or retried tasks never expose partial output."""
    columns = [
        pa.LargeListArray.from_arrays([0, len(array)], array) for array in arrays
    ]
    batch = pa.record_batch(
        columns, names=[str(index) for index in range(len(columns))]
    )
    file_system, path = _locate(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as sink:
        with pa.ipc.new_file(sink, batch.schema) as writer:
            writer.write_batch(batch)
    file_system.move(temp_path, path)


def open_arrays(uri: str) -> list[pa.Array]:
    """Load arrays by memory-mapping a local file or reading a remote file into memory."""
    file_system, path = _locate(uri)
    is_local = isinstance(file_system, LocalFileSystem)
    with (
        pa.memory_map(path) if is_local else file_system.open_input_file(path)
    ) as source:
        return [
            column.values for column in pa.ipc.open_file(source).get_batch(0).columns
        ]


def _locate(uri: str) -> tuple[FileSystem, str]:
    """Resolve a URI to a file system and path, mapping Hadoop's ``s3a`` to Arrow's ``s3``."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
