"""Ragged arrays stored as flat values plus offsets, for fast processing in NumPy and Arrow."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment using a 64-bit dtype. Empty segments sum to zero."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def iter_bounded_slices(offsets: np.ndarray, max_elements: int) -> Iterator[slice]:
    """Yield slices of consecutive segments, each spanning at most ``max_elements`` elements.

    A segment that exceeds the limit gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_elements, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def get_list_offsets(list_array: pa.ListArray) -> np.ndarray:
    """Return offsets into ``list_array.flatten()``, treating null lists as empty."""
    return lengths_to_offsets(list_array.value_lengths().fill_null(0).to_numpy())


class TopKAccumulator:
    """Track the top ``k`` scores for each query, breaking ties by the smaller ID."""

    VACANT = np.iinfo(np.int64).max

    def __init__(self, num_queries: int, k: int, no_score: np.number) -> None:
        self.scores = np.full((num_queries, k), no_score)
        self.ids = np.full((num_queries, k), self.VACANT)
        self.no_score = no_score

    @property
    def kth_scores(self) -> np.ndarray:
        return self.scores[:, -1]

    @property
    def filled(self) -> np.ndarray:
        return self.scores > self.no_score

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        """Merge one row of scores per query into the top k; ``ids`` labels the score columns."""
        max_scores = scores.max(axis=1)
        can_improve = (max_scores >= self.kth_scores[query_indices]) & (
            max_scores > self.no_score
        )
        query_indices = query_indices[can_improve]
        scores = scores[can_improve]
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, scores.shape)])
        scores = np.hstack([self.scores[query_indices], scores])
        top_k_indices = np.lexsort((ids, -scores))[:, : self.scores.shape[1]]
        self.scores[query_indices] = np.take_along_axis(scores, top_k_indices, axis=1)
        self.ids[query_indices] = np.take_along_axis(ids, top_k_indices, axis=1)
