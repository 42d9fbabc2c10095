"""Join helpers that handle data skew."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 2**20
_BYTES_PER_FIELD = 16
_SALT_COLUMN = "_route"

# With few rows on one side, a key's join output stays proportional to the input that Spark splits.
SKEW_ROW_THRESHOLD = 32
_PAIRS_PER_SALT = 50_000
_MAX_SKEWED_KEYS = 1_000
# Maximum size, in longs, of the bitmap that `split_by_possible_match` broadcasts (one bit per key).
_SIEVE_WORDS = 2**20


def splittable_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split hot keys across tasks.

    Spark splits a skewed join only if each side comes directly from its own shuffle and nothing
    downstream relies on the join's partitioning. A hot key therefore stays in one task whenever
    an input, or the result, is grouped by the join key. Adding a join column derived from the
    keys matches the same rows and avoids both cases. Small sides are still broadcast.

    Only the left side of an outer, semi or anti join can be split. Prefer a plain join when both
    sides have one row per key. Spark detects skew by compressed size, so near-identical rows
    should be aggregated into counts before the join.
    """
    salt = F.hash(*keys) > 0
    return _join_on_salt(left, salt, right, salt, keys, how)


def find_skewed_keys(
    key: str, smaller: DataFrame, larger: DataFrame
) -> dict[object, int]:
    """Find keys with many rows in both tables, and return their salt counts for `salted_join`.

    AQE only looks at task input size, so it misses skew caused by join fan-out. The larger table
    is read only if the smaller one has candidate keys, and is filtered to those keys.
    """
    smaller_counts = smaller.filter(F.col(key).isNotNull()).groupBy(key).count()
    candidate_counts = _collect_top_counts(smaller_counts, over=SKEW_ROW_THRESHOLD)
    if not candidate_counts:
        return {}
    larger_counts = (
        larger.filter(F.col(key).isin(list(candidate_counts))).groupBy(key).count()
    )
    return compute_salt_counts(
        larger_counts.withColumn("other_count", _look_up(candidate_counts, key))
    )


def compute_salt_counts(key_counts: DataFrame) -> dict[object, int]:
    """Compute the salt count for each skewed key from its row counts on both sides of a join.

    The salt count is capped at either side's row count, so replicated rows never outnumber the
    key's output rows.
    """
    key, left_count, right_count = map(F.col, key_counts.columns)
    max_salts = F.lit(4 * shuffle_partitions(key_counts.sparkSession))
    salt_count = F.least(
        F.floor(left_count / _PAIRS_PER_SALT * right_count),
        left_count,
        right_count,
        max_salts,
    )
    return _collect_top_counts(
        key_counts.select(key, salt_count.alias("count")), over=1
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_counts: Mapping[object, int],
    how: str = "inner",
) -> DataFrame:
    """Perform an inner or left join, salting the skewed keys listed in ``salt_counts``."""
    default_join = splittable_join if how == "inner" else _join_salting_nulls
    if not salt_counts:
        return default_join(left, right, [key], how)
    is_skewed = F.col(key).isin(list(salt_counts))
    is_regular = F.col(key).isNull() | ~is_skewed
    skewed_df = _join_with_salt_counts(
        left.filter(is_skewed), right.filter(is_skewed), key, salt_counts, how
    )
    regular_df = default_join(
        left.filter(is_regular), right.filter(is_regular), [key], how
    )
    return union_by_name([regular_df, skewed_df])


def shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def semi_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``lookup``."""
    return splittable_join(rows, lookup.select(*keys).distinct(), keys, "semi").select(
        rows.columns
    )


def anti_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys do not occur in ``lookup``, including rows with a null key."""
    return _join_salting_nulls(
        rows, lookup.select(*keys).distinct(), keys, "anti"
    ).select(rows.columns)


def flag_match(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean column indicating whether each row's keys occur in ``lookup``."""
    lookup_keys = lookup.select(*keys).distinct().withColumn(flag_column, F.lit(True))
    return _join_salting_nulls(rows, lookup_keys, keys, "left").withColumn(
        flag_column, F.col(flag_column).isNotNull()
    )


def split_by_possible_match(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split materialized rows into possible matches in ``lookup`` and definite non-matches.

    ``rows`` is not shuffled, and only the possible matches need an exact join. Key hashes are
    broadcast as a bounded bitmap (a single-hash Bloom filter); more keys mean more false positives.
    """
    key_hash = F.xxhash64(*(F.col(key).cast(rows.schema[key].dataType) for key in keys))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_SIEVE_WORDS)).alias("_word")
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(word_index).agg(F.bit_or(bit_mask).alias("_bits"))
    joined = rows.select("*", word_index).join(F.broadcast(bitmap), "_word", "left")
    may_match = F.ifnull("_bits", F.lit(0)).bitwiseAND(bit_mask) != 0
    return tuple(
        joined.filter(condition).select(rows.columns)
        for condition in (may_match, ~may_match)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows to their group aggregates using null-safe equality, so null keys also match.

    Spark shuffles null-safe joins on derived expressions, so hot keys are split here too.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_aliases), join_conditions, how
    ).drop(*right_aliases.values())


def filter_to_key_range(rows: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is between the minimum and maximum key of a materialized batch.

    The filter is pushed down to the scan, so when ids increase over time, Parquet statistics skip
    much of a large table. Use `tillworks.storage.keyed` for tables that are looked up repeatedly.
    """
    return rows.filter(F.col(key).between(*batch.agg(F.min(key), F.max(key)).first()))


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to materialized rows if their estimated size is within ``limit_bytes``.

    AQE would detect this too, but only after shuffling the large side of the join.
    """
    row_text = F.concat_ws("", *(F.col(name).cast("string") for name in rows.columns))
    row_bytes = F.octet_length(row_text) + _BYTES_PER_FIELD * len(rows.columns)
    total_bytes = rows.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(rows) if total_bytes <= limit_bytes else rows


def never_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge hint so the next join shuffles both sides regardless of estimated size.

    Spark estimates table size from file size, even if the files are highly compressed or the rows
    are exploded. The broadcast hash table built on the driver can be hundreds of times larger.
    """
    return rows.hint("merge")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _join_with_salt_counts(
    left: DataFrame,
    right: DataFrame,
    key: str,
    salt_counts: Mapping[object, int],
    how: str = "inner",
) -> DataFrame:
    """Hash each key's left rows into salt buckets, replicate its right rows to each, and join."""
    salt_count = _look_up(salt_counts, key)

    def repartition_by_salt(rows: DataFrame, salt: Column) -> DataFrame:
        # Spark would otherwise coalesce or broadcast so few rows, which defeats the salting.
        num_partitions = shuffle_partitions(rows.sparkSession)
        return (
            rows.withColumn(_SALT_COLUMN, salt)
            .repartition(num_partitions, key, _SALT_COLUMN)
            .hint("merge")
        )

    salted = repartition_by_salt(left, F.pmod(F.hash(*left.columns), salt_count))
    replicated = repartition_by_salt(
        right, F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted.join(replicated, [key, _SALT_COLUMN], how).drop(_SALT_COLUMN)


def _collect_top_counts(counts: DataFrame, over: int) -> dict[object, int]:
    sorted_counts = counts.filter(F.col("count") > over).orderBy(F.desc("count"))
    return dict(sorted_counts.limit(_MAX_SKEWED_KEYS).collect())


def _look_up(counts: Mapping[object, int], key: str) -> Column:
    return F.map_from_arrays(F.lit(list(counts)), F.lit(list(counts.values())))[
        F.col(key)
    ]


def _join_salting_nulls(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join like `splittable_join`, spreading null-key rows across tasks since they never match."""
    salt = (F.hash(*keys) > 0).cast("int")
    null_key_salts = (F.when(F.isnull(key), F.hash(*left.columns)) for key in keys)
    return _join_on_salt(
        left, F.coalesce(*null_key_salts, salt), right, salt, keys, how
    )


def _join_on_salt(
    left: DataFrame,
    left_salt: Column,
    right: DataFrame,
    right_salt: Column,
    keys: Sequence[str],
    how: str,
) -> DataFrame:
    left = left.withColumn(_SALT_COLUMN, left_salt)
    right = right.withColumn(_SALT_COLUMN, right_salt)
    return left.join(right, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)
