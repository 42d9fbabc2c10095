"""Helpers for embeddings stored as Spark arrays and numpy matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and contains no null, NaN or infinite values.

    Spark orders NaN above infinity, so a single comparison rejects both.
    """
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, n_dims: int, dtype: type
) -> np.ndarray:
    """Stack vectors into a matrix with one row each, zero-padded to ``n_dims`` columns."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = np.zeros((len(vectors), n_dims), dtype)
    has_value = np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix
