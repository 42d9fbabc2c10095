"""Next-purchase product recommendations.

A product's score for a customer is the probability that their next purchase is in its category,
times the product's share of that category's buyers. The ranking within a category is the same for
all customers, so the best candidates are near the top of a few popularity rankings (``shelf``):
one per category the customer has bought from, plus a global one. Only those top ranks are scored,
which gives the same result as scoring the full cross join of customers and products.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.money import zero_if_null
from tillworks.operators import entities
from tillworks.operators.cleaning import drop_nulls
from tillworks.operators.joins import splittable_join, union_by_name
from tillworks.operators.lanes import distinct_join
from tillworks.operators.ordering import top_n_per_group, running_totals
from tillworks.storage.scratch import materialize

# Pseudo-count that smooths a customer's category affinity towards the overall distribution.
PRIOR_PURCHASES = 10

_PURCHASE_KEYS = ["customer_id", "product_id"]
# Rankings are keyed by category hash; this key identifies the global ranking.
_ALL_CATEGORIES = 0
_RANKS_PER_ROW = 1024


def purchases_before(orders: DataFrame, items: DataFrame, cutoff: date) -> DataFrame:
    """Return distinct customer-product purchases before ``cutoff``, with a hashed category."""
    past_orders = entities.valid_orders(orders).filter(F.col("day") < cutoff)
    lines = drop_nulls(items, "item_id", "product_id").select(
        "order_id", "product_id", "category"
    )
    purchases = distinct_join(
        past_orders.select("order_id", "customer_id"), lines, "order_id"
    )
    return purchases.groupBy(*_PURCHASE_KEYS).agg(
        F.min(F.xxhash64("category")).alias("category")
    )


def recommend(purchases: DataFrame, top_n: int) -> DataFrame:
    """Return each customer's ``top_n`` products not yet purchased, ranked by descending score.

    ``purchases`` has one row per ``customer_id`` and ``product_id``, with a ``category``.
    """
    purchases = materialize(purchases)
    rankings = materialize(_rank_by_popularity(purchases))
    score = F.col("interest") * F.col("buyers")

    # Each ranking has enough new products within its depth, so lower scores can be pruned.
    depths = rankings.select("shelf", F.col("place").alias("depth"), "buyers")
    affinities = splittable_join(
        _category_affinities(purchases, rankings, top_n),
        depths,
        ["shelf", "depth"],
        "left",
    )
    score_threshold = zero_if_null(F.max(score).over(Window.partitionBy("customer_id")))
    affinities = affinities.withColumn("needed", score_threshold).drop("buyers")

    candidates = splittable_join(
        _explode_candidate_ranks(affinities), rankings, ["shelf", "place"]
    )
    candidates = candidates.filter(score >= F.col("needed")).select(
        *_PURCHASE_KEYS, score.alias("score")
    )
    new_products = (
        union_by_name([candidates, purchases.select(*_PURCHASE_KEYS)])
        .groupBy(*_PURCHASE_KEYS)
        .agg(
            F.max("score").alias("score"),
            F.bool_and(F.col("score").isNotNull()).alias("is_new"),
        )
        .filter("is_new")
    )
    sort_order = [F.desc("score"), "product_id"]
    top_products = top_n_per_group(
        new_products, ["customer_id"], sort_order, top_n, "rec_rank"
    )
    return top_products.select("customer_id", "rec_rank", "product_id")


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank each product by buyer count, both within its most common category and globally."""
    primary_category = F.max(F.struct("count", "shelf"))["shelf"]
    buyer_counts = (
        purchases.groupBy("product_id", F.xxhash64("category").alias("shelf"))
        .count()
        .groupBy("product_id")
        .agg(F.sum("count").alias("buyers"), primary_category.alias("shelf"))
        .withColumn("shelf", F.explode(F.array("shelf", F.lit(_ALL_CATEGORIES))))
    )
    amounts = {"products": F.lit(1), "buyers": F.col("buyers")}
    return running_totals(
        buyer_counts, ["shelf"], [F.desc("buyers"), "product_id"], amounts
    ).select(
        *buyer_counts.columns,
        F.col("running_products").alias("place"),
        F.col("total_buyers").alias("shelf_buyers"),
    )


def _category_affinities(
    purchases: DataFrame, rankings: DataFrame, top_n: int
) -> DataFrame:
    """Compute each customer's affinity per ranking and a depth covering ``top_n`` new products."""
    purchase_count = F.count("*")
    raw_affinity = F.when(
        F.col("shelf") != _ALL_CATEGORIES, purchase_count / F.col("shelf_buyers")
    )
    affinity = raw_affinity.otherwise(0) + PRIOR_PURCHASES / max(purchases.count(), 1)
    return (
        splittable_join(purchases, rankings, ["product_id"])
        .groupBy("customer_id", "shelf", "shelf_buyers")
        .agg(affinity.alias("interest"), (purchase_count + top_n).alias("depth"))
    )


def _explode_candidate_ranks(affinities: DataFrame) -> DataFrame:
    """Explode to one row per rank (``place``) up to ``depth``, which allows for past purchases.

    A guest account has bought most of the catalogue, so ranks are chunked to avoid one huge array.
    """
    chunk_starts = F.sequence(F.lit(1), "depth", F.lit(_RANKS_PER_ROW))
    ranks = F.sequence("start", F.least("depth", F.col("start") + _RANKS_PER_ROW - 1))
    chunks = affinities.withColumn("start", F.explode(chunk_starts)).repartition(
        "customer_id", "start"
    )
    return chunks.withColumn("place", F.explode(ranks))
