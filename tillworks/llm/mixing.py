"""Mix sources to target weights with hash thresholds, in built-in functions only.

Each document draws a number from a hash of its id and text. A source is taken whole as often as
its target allows, and once more for the documents that draw below a threshold. The threshold is
found in a histogram of words by the draw's leading bits; only the bucket in which the target falls
is refined by further bits. Documents are never sorted.

Thresholds for several budgets are found together. They nest: a smaller mix is part of a larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.operators.joins import broadcast_if_small, null_safe_join, union_by_name
from tillworks.operators.ordering import running_totals
from tillworks.storage.scratch import materialize

# Adds the column ``weight`` to a table with one row for each ``source`` and its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 12


def fixed_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """The weights given by name, and ``default`` for any other source."""
    if min([default, *weights.values()]) < 0:
        raise ValueError("A weight cannot be negative.")

    def weigh(sources: DataFrame) -> DataFrame:
        named = (
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*named, F.lit(float(default))))

    return weigh


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Deal the weights out again and again, to the sources in order of code point, null last."""

    def weigh(sources: DataFrame) -> DataFrame:
        numbered = running_totals(
            sources, [], [F.asc_nulls_last("source")], {"sources": F.lit(1)}
        )
        turn = ((F.col("running_sources") - 1) % len(cycle)).cast("int")
        weight = F.get(F.lit([float(weight) for weight in cycle]), turn)
        return numbered.select(*sources.columns, weight.alias("weight"))

    return weigh


@dataclass(frozen=True)
class MixPlan:
    """The outcome of `plan_mix`. ``thresholds`` has one row for each budget and source."""

    sizes: DataFrame
    thresholds: DataFrame
    budgets: tuple[float, ...]
    seed: int

    def allocation(self, budget: float = 1.0) -> DataFrame:
        """For each planned document, its ``size``, its ``copies`` and the words ``taken``."""
        planned = null_safe_join(self.sizes, self._thresholds_for(budget), ["source"])
        copies = _num_copies()
        taken = (copies * F.col("size")).alias("taken")
        return planned.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            taken,
            "source",
            copies.alias("copies"),
        )

    def sample(self, docs: DataFrame, budget: float = 1.0) -> DataFrame:
        """The rows of ``docs``, each as often as the mix takes it."""
        rows = docs.select(
            "source", _sampling_hash(self.seed), F.struct("*").alias("row")
        )
        planned = null_safe_join(rows, self._thresholds_for(budget), ["source"])
        return planned.select(
            F.inline(F.array_repeat("row", _num_copies().cast("int")))
        )

    def _thresholds_for(self, budget: float) -> DataFrame:
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for the budgets {self.budgets}, not {budget}."
            )
        return broadcast_if_small(self.thresholds.filter(F.col("budget") == budget))


def plan_mix(
    docs: DataFrame,
    weigh: WeightFunction,
    budgets: Sequence[float] = (1.0,),
    max_repeats: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan mixes of ``docs`` by their ``source``. A budget is a fraction of all their words.

    Sources share a budget by weight, but none gives more than ``max_repeats`` times its size; the
    others share what it cannot give. Each source misses its target by half a document at most.

    A null source is a source of its own, and a null or blank text has size zero. A source without
    words or weight gives nothing. Rows with the same id and text draw the same number, so they
    count as one large document. No rows give an empty mix.
    """
    size = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)).cast(
        "long"
    )
    sizes = materialize(
        docs.select("doc_id", "source", size.alias("size"), _sampling_hash(seed))
    )
    sources = materialize(
        weigh(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    budgets = tuple(dict.fromkeys(map(float, budgets)))
    targets = union_by_name(
        _allocate_source_targets(sources, budget, max_repeats) for budget in budgets
    )

    wanted = F.round("target").cast("long")
    whole = F.greatest("source_size", F.lit(1))
    remainders = targets.select("budget", "source", (wanted % whole).alias("wanted"))
    found = _find_thresholds(sizes, remainders.filter(F.col("wanted") > 0))
    thresholds = null_safe_join(targets, found, ["budget", "source"], "left").select(
        *targets.columns,
        F.call_function("div", wanted, whole).alias("repeats"),
        F.coalesce("threshold", F.lit(0)).alias("threshold"),
    )
    return MixPlan(sizes, materialize(thresholds), budgets, seed)


def _sampling_hash(seed: int) -> Column:
    hashed = F.xxhash64(F.lit(seed), "doc_id", "text")
    return F.shiftrightunsigned(hashed, 64 - _SAMPLE_HASH_BITS).alias("draw")


def _num_copies() -> Column:
    return F.col("repeats") + (F.col("draw") < F.col("threshold")).cast("long")


def _allocate_source_targets(
    sources: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Raise the words per unit of weight until no further source reaches its limit."""
    limit = F.col("source_size") * max_repeats
    level = 0.0
    while True:
        is_full = limit < F.col("weight") * level
        words, from_full, open_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_full, limit).otherwise(0)),
            F.sum(F.when(~is_full, F.col("weight"))),
        ).first()
        raised = (budget * words - from_full) / open_weight if open_weight else level
        if raised <= level:
            break
        level = raised
    target = F.least(F.col("weight") * level, limit).cast("double").alias("target")
    return sources.select(
        F.lit(budget).alias("budget"), "source", "source_size", target
    )


def _find_thresholds(sizes: DataFrame, remainders: DataFrame) -> DataFrame:
    """For each budget and source, the draw below which the words come nearest to ``wanted``."""
    boundaries = remainders.withColumn("bucket", F.lit(0).cast("long"))
    for shift in range(_SAMPLE_HASH_BITS, 0, -_BUCKET_BITS):
        boundaries = materialize(_refine_boundary_buckets(sizes, boundaries, shift))
        if boundaries.filter(F.col("least_draw") < F.col("greatest_draw")).isEmpty():
            break
    is_nearer_with_it = (2 * F.col("wanted") > F.col("words")).cast("long")
    threshold = (F.col("least_draw") + is_nearer_with_it).alias("threshold")
    return boundaries.select("budget", "source", threshold)


def _refine_boundary_buckets(
    sizes: DataFrame, boundaries: DataFrame, shift: int
) -> DataFrame:
    """Split each boundary bucket by the draw's next bits, and keep the part with the boundary."""
    keys = ["source", "bucket"]
    bucketed = sizes.withColumn("bucket", F.shiftright("draw", shift))
    inside = null_safe_join(
        bucketed, broadcast_if_small(boundaries.select(*keys)), keys, "semi"
    )
    part = F.shiftright("draw", shift - _BUCKET_BITS).alias("part")
    histogram = inside.groupBy(*keys, part).agg(
        F.sum("size").alias("words"),
        F.min("draw").alias("least_draw"),
        F.max("draw").alias("greatest_draw"),
    )
    along_parts = Window.partitionBy("budget", "source").orderBy("part")
    words_before = F.sum("words").over(along_parts) - F.col("words")
    return (
        null_safe_join(histogram, boundaries.select("budget", "wanted", *keys), keys)
        .withColumns(
            {"wanted": F.col("wanted") - words_before, "bucket": F.col("part")}
        )
        .filter((F.col("wanted") >= 0) & (F.col("wanted") < F.col("words")))
        .drop("part")
    )
