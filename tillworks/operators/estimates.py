"""Approximate aggregates using sketches: fixed-size summaries built per task and then merged."""

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.dates import year_month
from tillworks.operators import entities
from tillworks.operators.cleaning import drop_nulls
from tillworks.operators.joins import null_safe_join, splittable_join
from tillworks.storage.scratch import materialize

# 2**14 registers take 16 kB at most and have a standard error of 0.8%.
_BUYER_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Customers are bucketed into 2**8 quantiles, giving a resolution of 0.004.
_PERCENTILE_BITS = 8
# Per-task item sketches are merged in this many groups, so no single task has to merge them all.
_MERGE_GROUPS = 64


def buyer_sketches(enriched: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers for each month and category."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("customer_id"), _BUYER_SKETCH_BITS)
    month = year_month("order_date").alias("year_month")
    return enriched.groupBy(month, "category").agg(sketch.alias("buyers"))


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers, including all subtotals, using only `buyer_sketches`.

    ``rolled_up`` is the grouping id: 1 if category is rolled up, 2 if month is, and 3 if both are.
    """
    estimates = sketches.cube("year_month", "category").agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("approx_buyers"),
    )
    return estimates.select("rolled_up", "year_month", "category", "approx_buyers")


def order_value_quantiles(
    orders: DataFrame, customers: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate net order value percentiles per country; each is an actual order's value."""
    countries = entities.customer_profiles(customers).select("customer_id", "country")
    orders_with_amount = drop_nulls(entities.order_versions(orders), "net_amount")
    quantiles = _quantiles(
        "net_amount", [percentile / 100 for percentile in percentiles]
    )
    return (
        splittable_join(orders_with_amount, countries, ["customer_id"], "left")
        .groupBy("country")
        .agg(F.count("*").alias("order_count"), quantiles.alias("quantiles"))
        .select(
            "country",
            "order_count",
            F.posexplode("quantiles").alias("place", "quantile"),
        )
        .select(
            "country",
            F.get(F.lit(list(percentiles)), "place").alias("percentile"),
            "order_count",
            _decode_non_finite(F.col("quantile")).alias("approx_net_amount"),
        )
    )


def spend_percentiles(spend: DataFrame) -> DataFrame:
    """Add each customer's approximate ``cume_dist`` of spend within their country, with no sort."""
    spend = materialize(drop_nulls(spend, "lifetime_net_spend"))
    num_buckets = 2**_PERCENTILE_BITS
    quantiles = _quantiles(
        "lifetime_net_spend",
        [bucket / num_buckets for bucket in range(1, num_buckets + 1)],
    )
    country_quantiles = spend.groupBy("country").agg(quantiles.alias("ladder"))

    def binary_search_step(position: Column, stride: Column) -> Column:
        boundary = F.get("ladder", position + stride - 1)
        meets_boundary = boundary <= _encode_non_finite(F.col("lifetime_net_spend"))
        return F.when(meets_boundary, position + stride).otherwise(position)

    strides = F.lit([2**bit for bit in range(_PERCENTILE_BITS, -1, -1)])
    percentile = F.aggregate(strides, F.lit(0), binary_search_step) / num_buckets
    return null_safe_join(spend, country_quantiles, ["country"]).select(
        *spend.columns, percentile.alias("spend_percentile")
    )


def frequent_products(items: DataFrame, min_share: float) -> DataFrame:
    """Return all products with at least ``min_share`` of raw item rows, and none below half that.

    The sketches track enough products to keep the error under a quarter of ``min_share``, so a
    threshold at three quarters separates the two groups.
    """
    max_tracked = math.ceil(20 / min_share)
    top_products = F.expr(f"approx_top_k(product_id, {max_tracked}, {max_tracked})")
    sketches = materialize(
        drop_nulls(items, "product_id")
        .withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(F.count("*").alias("rows"), top_products.alias("heaviest"))
    )
    total_rows = sketches.agg(F.sum("rows")).first()[0] or 0
    return (
        sketches.select(F.inline("heaviest"))
        .groupBy(F.col("item").alias("product_id"))
        .agg(F.sum("count").alias("approx_rows"))
        .filter(F.col("approx_rows") >= 0.75 * min_share * total_rows)
        .withColumn("total_rows", F.lit(total_rows).cast("long"))
    )


def _quantiles(column: str, probabilities: Sequence[float]) -> Column:
    return F.percentile_approx(
        _encode_non_finite(F.col(column)), list(probabilities), _QUANTILE_ACCURACY
    )


def _encode_non_finite(amount: Column) -> Column:
    """Map NaN to infinity and infinity to the max float, as the sketch cannot order NaN."""
    return F.when(F.isnan(amount), math.inf).otherwise(
        F.least(amount, F.lit(sys.float_info.max))
    )


def _decode_non_finite(amount: Column) -> Column:
    decoded = F.when(amount == math.inf, math.nan).when(
        amount == sys.float_info.max, math.inf
    )
    return decoded.otherwise(amount)
