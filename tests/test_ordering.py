"""Range-partitioned ranks and totals match a plain window, regardless of partition boundaries."""

import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import assert_same_rows, create_df, collect_sorted_rows, settings
from tillworks.operators.ordering import dense_rank_descending, running_totals


@pytest.fixture(params=["1", "5", "37"])
def rows(spark, request):
    rng = random.Random(request.param)
    values = (
        [5.0] * 20
        + [None] * 8
        + [math.nan, math.inf, 0.0, -0.0]
        + list(map(float, range(30)))
    )
    teams = ["a", "a", "b", None]
    records = [(rng.choice(teams), rng.choice(values), key) for key in range(600)]
    partition_conf = {
        "spark.sql.shuffle.partitions": request.param,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, partition_conf):
        yield create_df(
            spark, [*records, ("lone", None, 600)], "team string, value double, key int"
        )


def test_dense_rank_with_ties_across_partitions(rows):
    expected_rank = F.dense_rank().over(
        Window.partitionBy("team").orderBy(F.desc("value"))
    )
    ranked_df = dense_rank_descending(rows, "team", "value", "key", "rank")
    assert_same_rows(
        collect_sorted_rows(ranked_df),
        collect_sorted_rows(rows.withColumn("rank", expected_rank)),
    )


@pytest.mark.parametrize("groups", [[], ["team"]])
def test_running_totals(rows, groups):
    order_by = [F.desc("value"), "key"]
    window = Window.partitionBy(*groups)
    expected_df = rows.select(
        "*", F.sum("key").over(window.orderBy(*order_by)), F.sum("key").over(window)
    )
    result_df = running_totals(rows, groups, order_by, {"key": F.col("key")})
    assert_same_rows(collect_sorted_rows(result_df), collect_sorted_rows(expected_df))
