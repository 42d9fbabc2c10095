"""Ranks and running totals over groups too large to sort in one task.

A window partitioned by ``country`` would send a third of all customers to a single task. Instead,
rows are range-partitioned on the sort order. Window functions run within each range, and a summary
with one row per range and group supplies the offset from the preceding ranges.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.money import zero_if_null
from tillworks.operators.joins import null_safe_join
from tillworks.storage.scratch import materialize

_RANGE_ID_COLUMN = "_slice"


def dense_rank_descending(
    df: DataFrame, group_col: str, value_col: str, key_col: str, rank_col: str
) -> DataFrame:
    """Add the dense rank of ``value_col`` within ``group_col``, descending with nulls last.

    ``key_col`` distinguishes tied rows, so a very frequent value can span several partitions.
    """
    range_window = Window.partitionBy(_RANGE_ID_COLUMN, group_col).orderBy(
        F.desc(value_col)
    )
    partitioned = _range_partition(
        df,
        [group_col, F.desc(value_col), key_col],
        {rank_col: F.dense_rank().over(range_window)},
    )
    # Wrap the value in a struct so that min, max and equality include nulls.
    summary = partitioned.groupBy(_RANGE_ID_COLUMN, group_col).agg(
        F.max(rank_col).alias("values"),
        F.max(F.struct(value_col)).alias("first"),
        F.min(F.struct(value_col)).alias("last"),
    )
    group_window = Window.partitionBy(group_col).orderBy(_RANGE_ID_COLUMN)
    has_boundary_tie = F.col("first").eqNullSafe(F.lag("last").over(group_window))
    summary = summary.withColumn(
        "new_values", F.col("values") - has_boundary_tie.cast("int")
    )
    offset = F.sum("new_values").over(group_window) - F.col("values")
    offsets = summary.select(_RANGE_ID_COLUMN, group_col, offset.alias("_offset"))
    return null_safe_join(partitioned, offsets, [_RANGE_ID_COLUMN, group_col]).select(
        *df.columns, (F.col(rank_col) + F.col("_offset")).cast("int").alias(rank_col)
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: Mapping[str, Column],
) -> DataFrame:
    """Add cumulative sums ordered by ``order_by``, which must have no ties within a group.

    For each name in ``amounts`` this adds ``running_<name>``, the sum up to and including the row,
    and ``total_<name>``, the sum over its whole group.
    """
    keys = [_RANGE_ID_COLUMN, *group_cols]
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = {
        f"_own_{name}": F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    partitioned = _range_partition(df, [*group_cols, *order_by], local_sums)

    summary = partitioned.groupBy(*keys).agg(
        *(F.sum(x).alias(name) for name, x in amounts.items())
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(_RANGE_ID_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = summary.select(
        *keys,
        *(
            zero_if_null(F.sum(name).over(preceding_window)).alias(f"_before_{name}")
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"total_{name}") for name in amounts),
    )
    running_sums = {
        name: F.col(f"_before_{name}") + F.col(f"_own_{name}") for name in amounts
    }
    return null_safe_join(partitioned, offsets, keys).select(
        *df.columns,
        *(total.alias(f"running_{name}") for name, total in running_sums.items()),
        *(f"total_{name}" for name in amounts),
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark limits each group to ``n`` rows per task before the shuffle, as long as ``n`` is at most
    ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)


def _range_partition(
    df: DataFrame, order_by: Sequence[Column | str], window_exprs: Mapping[str, Column]
) -> DataFrame:
    """Range-partition by ``order_by``, then add the range ID and the per-range ``window_exprs``.

    Range boundaries are sampled, so the result must be materialized before it is read twice.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        _RANGE_ID_COLUMN, F.spark_partition_id()
    )
    return materialize(partitioned.withColumns(dict(window_exprs)))
