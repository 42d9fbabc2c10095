"""Group near-duplicate documents by the SimHash fingerprints of their word shingles.

If two fingerprints within Hamming distance ``d`` are split into ``d // 2 + 1`` segments, at least
one segment differs in at most one bit. Each segment is therefore indexed once per bit position,
with that bit as a wildcard, and an equi-join produces candidate pairs to verify. This needs half as
many segments as exact matching, and segments twice as long produce far fewer false positives.

Duplicates share a fingerprint and fingerprints share segments, so each step processes only distinct
values. To handle skew, segments shared by many fingerprints are verified in tiles across tasks.
"""

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tillworks.llm.arrays import (
    iter_bounded_slices,
    get_list_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
)
from tillworks.llm.components import EDGE_SCHEMA, UnionFind, label_components
from tillworks.llm.workers import Batches, map_batches, apply_text_udf
from tillworks.operators.joins import never_broadcast, splittable_join, union_by_name
from tillworks.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_FINGERPRINT_BITS = 64
_SEED = 42
# A segment is packed into a long, with its bits in the lower half and its index in the upper half.
_NUMBER_SHIFT = 32
_TILE_SIZE = 512
_COMPARISONS_PER_BATCH = 2**20


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``docs``.

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component
    is labelled with its smallest ``doc_id``. See `compute_fingerprint` for short texts; null text is
    treated as empty. Duplicate rows are preserved. Rows with a null id are included, and a component
    with only null ids has a null label. Empty input produces empty output.
    """
    fingerprints = docs.select("doc_id", _simhash_column(docs, shingle_words))
    return _add_component_ids(fingerprints, F.col("doc_id"), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with null ids ordered last. Ties between rows with the
    same id are broken by content alone, so reruns are deterministic.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )
    fingerprints = docs.select(
        row_key.alias("identity"), _simhash_column(docs, shingle_words)
    )
    groups = _add_component_ids(fingerprints, F.col("identity"), max_distance)
    keys_to_keep = groups.select(F.col("component_id").alias("identity")).distinct()

    # Cast to the stored type up front, so the join needs no cast and reuses the aggregation's shuffle.
    join_key = row_key.cast(keys_to_keep.schema["identity"].dataType)
    rows = docs.select(join_key.alias("identity"), F.struct("*").alias("row"))
    first_row = F.min_by("row", F.to_json(F.col("row").dropFields("text"))).alias("row")
    deduplicated = rows.groupBy("identity").agg(first_row)
    return deduplicated.join(never_broadcast(keys_to_keep), "identity", "semi").select(
        "row.*"
    )


def compute_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash of a text as a signed long: the bits set in over half of its shingle hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle, and a text with no words has fingerprint zero.
    """
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _FINGERPRINT_BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def link_fingerprints(nodes: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Return edges between the distinct fingerprints in ``node``.

    The edges give the same connected components as linking every pair within ``max_distance``.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(
            f"The distance must be from 0 to {_FINGERPRINT_BITS - 1} bits, not {max_distance}."
        )
    n_segments = max(2, max_distance // 2 + 1)
    node_segments = nodes.select(
        "node",
        F.explode(_split_into_segments(F.col("node"), n_segments)).alias("segment"),
    )
    segments = materialize(
        node_segments.groupBy("segment").agg(F.count("*").alias("members"))
    )

    salt = F.pmod(F.xxhash64("node"), F.ceil(F.col("members") / _TILE_SIZE)).alias(
        "part"
    )
    buckets = splittable_join(node_segments, never_broadcast(segments), ["segment"])
    buckets = buckets.groupBy("segment", salt).agg(
        F.collect_list("node").alias("nodes")
    )
    other_buckets = buckets.toDF("other", "other_part", "other_nodes")

    exact_matches = segments.filter(F.col("members") > 1).select(
        "segment", F.col("segment").alias("other")
    )
    matches = union_by_name(
        [
            exact_matches,
            _one_bit_segment_pairs(segments, -(-_FINGERPRINT_BITS // n_segments)),
        ]
    )
    tiles = splittable_join(matches, never_broadcast(buckets), ["segment"])
    tiles = splittable_join(tiles, never_broadcast(other_buckets), ["other"])
    is_symmetric_duplicate = (F.col("segment") == F.col("other")) & (
        F.col("part") > F.col("other_part")
    )
    tiles = tiles.filter(~is_symmetric_duplicate).repartition(
        "segment", "other", "part", "other_part"
    )
    verify = partial(_verify_candidates, max_distance=max_distance)
    return map_batches(tiles.select("nodes", "other_nodes"), verify, EDGE_SCHEMA)


def _simhash_column(docs: DataFrame, shingle_words: int) -> Column:
    def compute(texts: pa.Array) -> pa.Array:
        raw_texts = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [compute_fingerprint(text, shingle_words) for text in raw_texts], pa.int64()
        )

    return apply_text_udf(docs.sparkSession, compute, "long").alias("fingerprint")


def _add_component_ids(
    fingerprints: DataFrame, name: Column, max_distance: int
) -> DataFrame:
    """Add ``component_id``, the minimum ``name`` in each fingerprint's connected component."""
    fingerprints = materialize(fingerprints)
    nodes = fingerprints.groupBy(F.col("fingerprint").alias("node")).agg(
        F.min(name).alias("first_id")
    )
    nodes = materialize(nodes)
    labels = label_components(
        nodes, materialize(link_fingerprints(nodes, max_distance))
    )
    labels = never_broadcast(
        labels.select(F.col("node").alias("fingerprint"), "component_id")
    )
    return splittable_join(fingerprints, labels, ["fingerprint"]).select(
        *fingerprints.columns, "component_id"
    )


def _split_into_segments(fingerprint: Column, n_segments: int) -> Column:
    def extract_segment(index: int) -> Column:
        start = _FINGERPRINT_BITS * index // n_segments
        stop = _FINGERPRINT_BITS * (index + 1) // n_segments
        segment_bits = F.shiftrightunsigned(fingerprint, start).bitwiseAND(
            2 ** (stop - start) - 1
        )
        return segment_bits + (index << _NUMBER_SHIFT)

    return F.array(*map(extract_segment, range(n_segments)))


def _one_bit_segment_pairs(segments: DataFrame, bit_width: int) -> DataFrame:
    """Return (``segment``, ``other``) pairs that differ in one bit, by joining on wildcard variants.

    The wildcard masks a zero in one segment and a one in the other, so each join key has at most
    one row on either side, however skewed the fingerprints are.
    """
    wildcards = F.explode(F.sequence(F.lit(0), F.lit(bit_width - 1))).alias("wildcard")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("wildcard"))
    variants = segments.select("segment", wildcards).select(
        "wildcard",
        F.col("segment").bitwiseOR(bit_mask).alias("variant"),
        (F.col("segment").bitwiseAND(bit_mask) != 0).alias("hides_one"),
    )
    ones = variants.filter("hides_one")
    zeros = variants.filter(~F.col("hides_one"))
    return ones.join(never_broadcast(zeros), ["variant", "wildcard"], "semi").select(
        (F.col("variant") - bit_mask).alias("segment"), F.col("variant").alias("other")
    )


def _verify_candidates(tiles: Batches, max_distance: int) -> Batches:
    union_find = UnionFind()
    for batch in tiles:
        left_nodes, right_nodes = (
            column.flatten().to_numpy() for column in batch.columns
        )
        tile_ids = offsets_to_segment_ids(get_list_offsets(batch[0]))
        right_offsets = get_list_offsets(batch[1])
        starts = right_offsets[tile_ids]
        candidate_counts = np.diff(right_offsets)[tile_ids]
        for chunk in iter_bounded_slices(
            lengths_to_offsets(candidate_counts), _COMPARISONS_PER_BATCH
        ):
            left = np.repeat(left_nodes[chunk], candidate_counts[chunk])
            right = right_nodes[concat_ranges(starts[chunk], candidate_counts[chunk])]
            within_distance = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            )
            union_find.link(left[within_distance], right[within_distance])
    yield union_find.as_batch()
