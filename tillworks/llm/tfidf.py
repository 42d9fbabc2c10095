"""Sparse TF-IDF vectors for batches of texts, using corpus-wide document frequencies."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.arrays import (
    to_list_array,
    to_struct_array,
    get_list_offsets,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    segment_sums,
)
from tillworks.llm.workers import Batches, map_batches, text_slices, sanitise_text

VECTOR_TYPE = "struct<features: array<int>, values: array<float>>"


@dataclass(frozen=True)
class SparseRows:
    """A compressed sparse row (CSR) matrix with feature indices sorted within each row."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def count(
        cls, flat_indices: np.ndarray, n_rows: int, n_features: int
    ) -> "SparseRows":
        """Build a count matrix from occurrences encoded as ``row * n_features + feature``."""
        flat_indices = np.sort(flat_indices)
        run_offsets = find_run_offsets(flat_indices)
        distinct_indices = flat_indices[run_offsets[:-1]]
        row_starts = np.arange(n_rows + 1, dtype=flat_indices.dtype) * n_features
        offsets = np.searchsorted(distinct_indices, row_starts)
        features = distinct_indices - np.repeat(row_starts[:-1], np.diff(offsets))
        return cls(offsets, features.astype(np.int32), np.diff(run_offsets))

    @classmethod
    def from_arrow(cls, vectors: pa.ChunkedArray) -> "SparseRows":
        features, values = vectors.combine_chunks().flatten()
        offsets = get_list_offsets(features)
        return cls(offsets, features.flatten().to_numpy(), values.flatten().to_numpy())

    def to_arrow(self) -> pa.StructArray:
        """Convert the rows to an Arrow array of `VECTOR_TYPE`."""
        return to_struct_array(
            features=to_list_array(self.offsets, self.features),
            values=to_list_array(self.offsets, self.values),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = concat_ranges(self.offsets[row_indices], lengths)
        return SparseRows(
            lengths_to_offsets(lengths),
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def tf_idf(self, idf: np.ndarray) -> "SparseRows":
        """Convert counts to ``(1 + ln count) * idf`` weights and L2-normalise each row."""
        values = (1 + np.log(self.values, dtype=np.float32)) * idf.take(self.features)
        norms = np.sqrt(segment_sums(values * values, self.offsets)).astype(np.float32)
        values /= np.repeat(norms, np.diff(self.offsets))
        return SparseRows(self.offsets, self.features, values)

    def times(self, vectors: np.ndarray) -> np.ndarray:
        """Return the inner products with dense vectors, with shape ``(n_rows, n_vectors)``."""
        products = np.zeros((len(self), len(vectors)))
        for column, vector in enumerate(vectors):
            products[:, column] = segment_sums(
                vector.take(self.features) * self.values, self.offsets
            )
        return products


def inverse_document_frequencies(
    docs: DataFrame, count_features: Callable[[pa.Array], SparseRows], n_features: int
) -> np.ndarray:
    """Compute smoothed IDF over ``docs``: ``1 + ln((1 + n_docs) / (1 + document frequency))``."""

    def count_document_frequencies(batches: Batches) -> Batches:
        # The extra last element holds the total document count.
        doc_counts = np.zeros(n_features + 1, np.int64)
        for batch in batches:
            doc_counts[n_features] += len(batch)
            for text_slice in text_slices(batch[0]):
                doc_counts += np.bincount(
                    count_features(batch[0][text_slice]).features,
                    minlength=n_features + 1,
                )
        nonzero_indices = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"feature": nonzero_indices, "documents": doc_counts[nonzero_indices]}
        )

    partial_counts = map_batches(
        docs.select(sanitise_text("text")),
        count_document_frequencies,
        "feature long, documents long",
    )
    total_counts = (
        partial_counts.groupBy("feature")
        .agg(F.sum("documents").alias("documents"))
        .toArrow()
    )
    doc_counts = np.zeros(n_features + 1)
    doc_counts[total_counts["feature"].to_numpy()] = total_counts[
        "documents"
    ].to_numpy()
    return (
        1 + np.log((1 + doc_counts[n_features]) / (1 + doc_counts[:n_features]))
    ).astype(np.float32)
