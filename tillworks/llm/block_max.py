"""Exact top-k inner product search on sparse, non-negative vectors with a block-max inverted index.

All posting lists are split at the same example boundaries, and each block stores its maximum
weight (Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", 2011). These
maxima bound a query's score within a block, so blocks that cannot reach its kth score are pruned.
"""

import numpy as np

from tillworks.llm.arrays import (
    TopKAccumulator,
    iter_bounded_slices,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tillworks.llm.tfidf import SparseRows

_EXAMPLES_PER_BLOCK = 128
_POSTINGS_PER_BATCH = 2**21
# Bounds and scores sum their terms in different orders, so a bound may round slightly lower.
_BOUND_SAFETY_FACTOR = 1 + 1e-9


class BlockMaxIndex:
    """Inverted index sorted by block and feature. Groups similar examples to tighten bounds."""

    def __init__(
        self,
        examples: SparseRows,
        num_features: int,
        block_examples: int = _EXAMPLES_PER_BLOCK,
    ):
        self._width = num_features
        self._block_examples = block_examples
        self._order = np.argsort(_argmax_features(examples), kind="stable")
        examples = examples.take(self._order)
        num_blocks = -(-len(examples) // block_examples)
        block_ids, local_ids = np.divmod(
            offsets_to_segment_ids(examples.offsets), block_examples
        )
        list_ids = block_ids.astype(np.int64) * num_features + examples.features
        posting_order = np.argsort(list_ids, kind="stable")
        self._offsets = lengths_to_offsets(
            np.bincount(list_ids, minlength=num_blocks * num_features)
        )
        self._members = local_ids[posting_order].astype(
            np.min_scalar_type(block_examples)
        )
        self._weights = examples.values[posting_order]
        self._maxima = np.zeros((num_blocks, num_features))
        np.maximum.at(self._maxima.reshape(-1), list_ids, examples.values)
        self.postings_read = 0

    def search(self, queries: SparseRows, k: int) -> TopKAccumulator:
        """Return each query's top ``k`` examples among those that share a feature with it.

        Examples are identified by index, with ties broken by lowest index. Each query scores the
        block with the highest upper bound first; the resulting kth score usually prunes most others.
        """
        top_k = TopKAccumulator(len(queries), k, np.float64(0))
        bounds = queries.times(self._maxima) * _BOUND_SAFETY_FACTOR
        is_best = bounds == bounds.max(axis=1, keepdims=True, initial=0)
        for is_candidate in (is_best & (bounds > 0), ~is_best & (bounds > 0)):
            for block_id in np.flatnonzero(is_candidate.any(axis=0)):
                query_ids = np.flatnonzero(
                    is_candidate[:, block_id]
                    & (bounds[:, block_id] >= top_k.kth_scores)
                )
                max_postings = (
                    np.diff(queries.offsets)[query_ids] * self._block_examples
                )
                for batch in iter_bounded_slices(
                    lengths_to_offsets(max_postings), _POSTINGS_PER_BATCH
                ):
                    top_k.offer(
                        query_ids[batch],
                        *self._score(queries.take(query_ids[batch]), block_id)
                    )
        return top_k

    def _score(
        self, queries: SparseRows, block_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the exact scores against one block and the indices of its examples."""
        example_ids = self._order[block_id * self._block_examples :][
            : self._block_examples
        ]
        list_ids = block_id * self._width + queries.features
        lengths = self._offsets[list_ids + 1] - self._offsets[list_ids]
        postings = concat_ranges(self._offsets[list_ids], lengths)
        query_ids = np.repeat(offsets_to_segment_ids(queries.offsets), lengths)
        flat_indices = query_ids * len(example_ids) + self._members[postings]
        products = (
            np.repeat(queries.values.astype(np.float64), lengths)
            * self._weights[postings]
        )
        self.postings_read += len(postings)
        scores = np.bincount(
            flat_indices, products, minlength=len(queries) * len(example_ids)
        )
        return scores.reshape(len(queries), len(example_ids)), example_ids


def _argmax_features(rows: SparseRows) -> np.ndarray:
    """Return the feature with the largest value in each row, or -1 for an empty row."""
    value_order = np.lexsort((rows.values, offsets_to_segment_ids(rows.offsets)))
    top_features = np.append(-1, rows.features[value_order])[rows.offsets[1:]]
    return np.where(np.diff(rows.offsets) > 0, top_features, -1)
