"""Skew-aware deduplication, aggregation and joins that share one shuffle on a key.

Deduplicating items, aggregating them per order and joining them to orders would each shuffle all
items. One shuffle by order serves all three, but it sends each order to a single task. Hot keys
are therefore detected by sampling and handled by a separate strategy, in which every step
aggregates before it shuffles and every join can be split across tasks.

Both strategies are exact: sampling only decides which one handles a key. Both drop null keys.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.concurrency import run_concurrently
from tillworks.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    shuffle_partitions,
    splittable_join,
    union_by_name,
)
from tillworks.storage.scratch import materialize

# A task sorts its whole partition, so larger tables get more partitions instead of larger ones.
_ROWS_PER_PARTITION = 1_000_000
_SAMPLE_FRACTION = 0.002
# A key is hot if it would fill a quarter of a shuffle partition and is sampled often enough to
# rule out noise.
_KEYS_PER_PARTITION = 4
_MIN_SAMPLED_ROWS = 10
# Hot keys are inlined in the query plan. Keys beyond this limit are too infrequent to matter.
_MAX_HOT_KEYS = 10_000


@dataclass(frozen=True)
class KeyStrategy(ABC):
    """Execution strategy for the values of column ``key`` that satisfy the ``takes`` predicate.

    Each entry in ``aggregates`` must be a single aggregate function, such as a sum or a count.
    """

    key: str
    takes: Column

    def own(self, rows: DataFrame) -> DataFrame:
        """Filter to the rows handled by this strategy."""
        return rows.filter(self.takes)

    @abstractmethod
    def matching(self, rows: DataFrame, other: DataFrame) -> DataFrame:
        """Semi-join this strategy's rows to ``other`` on the key."""

    @abstractmethod
    def distinct(self, rows: DataFrame) -> DataFrame:
        """Return this strategy's rows, deduplicated."""

    @abstractmethod
    def distinct_with_firsts(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Return the `distinct` rows, flagging the first of each group in ``flag_col``.

        Rows are grouped by all columns but the last and ordered by the last, which must not be null.
        """

    @abstractmethod
    def grouped(
        self, rows: DataFrame, columns: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        """Aggregate this strategy's rows by ``columns``, which must include the key."""

    @abstractmethod
    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        """Join two inputs, already filtered to this strategy's rows, on the key.

        For an inner join, pass the smaller table as ``left``.
        """

    @abstractmethod
    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        """Add per-key aggregate columns to rows already filtered for this strategy."""


@dataclass(frozen=True)
class RegularKeyStrategy(KeyStrategy):
    """Strategy that shuffles and sorts each table by the key once, for all later steps to reuse.

    ``partitions`` sets the number of shuffle partitions and defaults to the session configuration.
    """

    partitions: int | None = None

    def matching(self, rows: DataFrame, other: DataFrame) -> DataFrame:
        # No join hint: with few keys, Spark broadcasts them and filters before the shuffle.
        # Otherwise the rows are co-partitioned with the keys, as later steps require.
        keys = self._spread(other.select(self.key).distinct())
        return self.own(rows).join(keys, self.key, "semi")

    def distinct(self, rows: DataFrame) -> DataFrame:
        if rows.columns == [self.key]:
            return self.own(rows).distinct()
        return self.grouped(rows, rows.columns)

    def distinct_with_firsts(self, rows: DataFrame, flag_col: str) -> DataFrame:
        group = F.struct(*rows.columns[:-1])
        previous_group = F.lag(group).over(
            Window.partitionBy(self.key).orderBy(*rows.columns)
        )
        return self.distinct(rows).withColumn(
            flag_col, ~group.eqNullSafe(previous_group)
        )

    def grouped(
        self, rows: DataFrame, columns: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        key_window = Window.partitionBy(self.key).orderBy(*columns)
        peer_window = key_window.rangeBetween(Window.currentRow, Window.currentRow)
        agg_exprs = (
            agg.over(peer_window).alias(name) for name, agg in aggregates.items()
        )
        # Tied rows share a rank, so row_number equals rank only for the first row of each group.
        is_first = F.row_number().over(key_window) == F.rank().over(key_window)
        flagged = self._spread(self.own(rows)).select(
            *columns, *agg_exprs, is_first.alias("_is_first")
        )
        return flagged.filter("_is_first").drop("_is_first")

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        return left.join(right.hint("merge"), self.key, how)

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        key_window = Window.partitionBy(self.key)
        return rows.withColumns(
            {name: agg.over(key_window) for name, agg in aggregates.items()}
        )

    def _spread(self, rows: DataFrame) -> DataFrame:
        # Spark skips this shuffle if an earlier step already produced the same partitioning.
        return rows.repartition(self.partitions, self.key) if self.partitions else rows


class HotKeyStrategy(KeyStrategy):
    """Strategy that never sends all rows of a key to one task, so it handles keys of any size."""

    def matching(self, rows: DataFrame, other: DataFrame) -> DataFrame:
        keys = broadcast_if_small(materialize(self.distinct(other.select(self.key))))
        return splittable_join(self.own(rows), keys, [self.key], "semi")

    def distinct(self, rows: DataFrame) -> DataFrame:
        return self.own(rows).distinct()

    def distinct_with_firsts(self, rows: DataFrame, flag_col: str) -> DataFrame:
        *group_cols, order_col = rows.columns
        rows = self.distinct(rows)
        with_min = null_safe_join(
            rows, self.grouped(rows, group_cols, _least=F.min(order_col)), group_cols
        )
        return with_min.withColumn(flag_col, F.col(order_col) == F.col("_least")).drop(
            "_least"
        )

    def grouped(
        self, rows: DataFrame, columns: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        agg_exprs = (agg.alias(name) for name, agg in aggregates.items())
        return self.own(rows).groupBy(*columns).agg(*agg_exprs)

    def join(self, left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
        # A key is usually hot on one side only. Broadcast the other side if it is small, to avoid
        # shuffling the large one.
        prepared_left = (
            broadcast_if_small(materialize(left)) if how == "inner" else left
        )
        return splittable_join(prepared_left, right, [self.key], how)

    def with_totals(self, rows: DataFrame, **aggregates: Column) -> DataFrame:
        return splittable_join(
            rows, self.grouped(rows, [self.key], **aggregates), [self.key]
        )


def apply_key_strategies(
    key: str, tables: Sequence[DataFrame], transform: Callable[[KeyStrategy], DataFrame]
) -> DataFrame:
    """Call ``transform`` with each strategy from `choose_key_strategies` and union the results."""
    return union_by_name(map(transform, choose_key_strategies(key, tables)))


def distinct_join(smaller: DataFrame, larger: DataFrame, key: str) -> DataFrame:
    """Deduplicate and inner-join two tables, shuffling each only once."""

    def join(strategy: KeyStrategy) -> DataFrame:
        return strategy.join(strategy.distinct(smaller), strategy.distinct(larger))

    return apply_key_strategies(key, [smaller, larger], join)


def deduplicate_hot_keys(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate only the rows whose string ``key`` is hot. Null can also be a hot key.

    Use this before a join whose small result is deduplicated afterwards. Duplicates compress so
    well that Spark would not detect a partition full of them as skewed.
    """
    filled_key = F.ifnull(key, F.lit(""))
    hot_values = hot_keys(key, [rows.withColumn(key, filled_key)])
    if not hot_values:
        return rows
    return union_by_name(
        [
            rows.filter(~filled_key.isin(hot_values)),
            rows.filter(filled_key.isin(hot_values)).distinct(),
        ]
    )


def choose_key_strategies(key: str, tables: Sequence[DataFrame]) -> list[KeyStrategy]:
    """Return a regular strategy sized for the tables, plus a hot-key strategy if any key is hot."""
    spark = tables[0].sparkSession
    keys = union_by_name(table.select(key) for table in tables)
    hot_values, row_count = run_concurrently(
        spark, lambda: hot_keys(key, tables), keys.count
    )
    required_partitions = math.ceil(row_count / _ROWS_PER_PARTITION)
    partitions = (
        required_partitions if required_partitions > shuffle_partitions(spark) else None
    )
    if not hot_values:
        return [RegularKeyStrategy(key, F.col(key).isNotNull(), partitions)]
    is_hot = F.col(key).isin(hot_values)
    return [RegularKeyStrategy(key, ~is_hot, partitions), HotKeyStrategy(key, is_hot)]


def hot_keys(key: str, tables: Sequence[DataFrame]) -> list:
    """Return the key values that would overload a task if the tables were shuffled by ``key``.

    This scans the key column, so pass materialized tables or simple filters on them.
    Key frequencies sum to one, which bounds the number of hot keys regardless of table size.
    """
    keys = union_by_name(table.select(key) for table in tables).filter(
        F.col(key).isNotNull()
    )
    counts = keys.sample(_SAMPLE_FRACTION, seed=0).rollup(key).count()
    frequent_keys = counts.filter(F.col("count") >= _MIN_SAMPLED_ROWS)
    sample_counts = dict(
        frequent_keys.orderBy(F.desc("count")).limit(_MAX_HOT_KEYS + 1).collect()
    )
    # The rollup's grand total row has a null key and holds the sample size.
    sample_size = sample_counts.pop(None, 0)
    required_partitions = sample_size / _SAMPLE_FRACTION / _ROWS_PER_PARTITION
    partitions = max(required_partitions, shuffle_partitions(tables[0].sparkSession))
    max_keys = min(_KEYS_PER_PARTITION * partitions, _MAX_HOT_KEYS)
    return sorted(
        value
        for value, count in sample_counts.items()
        if count * max_keys >= sample_size
    )
