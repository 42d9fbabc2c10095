"""Bounded, deterministic sampling of labelled rows for classifier training."""

from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.ordering import top_n_per_group

MAX_LABELS = 500

# Oversample in the prefilter, so that sampling variance rarely leaves a quota unfilled.
_OVERSAMPLING_FACTOR = 1.5


class Sample(NamedTuple):
    """Sampled rows with their ``draw`` value, and per-label weights (input rows per sampled row)."""

    rows: DataFrame
    weights: dict[Any, float]


def balanced_sample(
    df: DataFrame, label_column: str, key_column: str, max_rows: int
) -> Sample:
    """Sample up to ``max_rows`` distinct (label, key) pairs, with an equal quota per label.

    Selects the pairs with the smallest key hashes and drops rows with a null label or key. A
    prefilter ensures that only candidate rows are shuffled.
    """
    df = df.select(label_column, key_column).dropna()
    label_counts = dict(df.groupBy(label_column).count().take(MAX_LABELS + 1))
    if len(label_counts) > MAX_LABELS:
        raise ValueError(
            f"The column {label_column} has more than {MAX_LABELS} values to learn."
        )
    quota = max(1, max_rows // max(1, len(label_counts)))
    fractions = (
        F.when(F.col(label_column) == label, _OVERSAMPLING_FACTOR * quota / count)
        for label, count in label_counts.items()
    )
    hashed = df.withColumn("draw", F.xxhash64(key_column) / 2.0**64 + 0.5)
    candidates = hashed.filter(
        F.col("draw") <= F.coalesce(*fractions, F.lit(0.0))
    ).distinct()
    sampled = top_n_per_group(
        candidates, [label_column], ["draw", key_column], quota, "turn"
    ).drop("turn")
    return Sample(
        sampled,
        {label: max(1.0, count / quota) for label, count in label_counts.items()},
    )
