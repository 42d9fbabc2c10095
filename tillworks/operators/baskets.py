"""Market basket analysis. A basket is the set of distinct products in one order.

Counts are exact for baskets of any size, but no task holds an entire large basket and pairs are
never enumerated for the very largest. ``lines`` arguments always come from `basket_lines`.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.operators.cleaning import drop_nulls
from tillworks.operators.graphs import page_rank
from tillworks.operators.joins import (
    flag_match,
    splittable_join,
    union_by_name,
    semi_join,
)
from tillworks.operators.lanes import KeyStrategy, apply_key_strategies
from tillworks.operators.ordering import top_n_per_group
from tillworks.storage.scratch import materialize

BLOCK_SIZE = 256
_MAX_DEFERRED = 8
_LINE_KEYS = ["order_id", "product_id"]
_PAIR_KEYS = ["product_a", "product_b"]
_MAY_GAIN = "may_gain"


def basket_lines(items: DataFrame) -> DataFrame:
    """Materialize the distinct order-product pairs in the raw items with their basket ``size``."""
    lines = drop_nulls(items, "item_id", *_LINE_KEYS).select(*_LINE_KEYS)

    def add_basket_size(strategy: KeyStrategy) -> DataFrame:
        return strategy.with_totals(strategy.distinct(lines), size=F.count("*"))

    return materialize(apply_key_strategies("order_id", [items], add_basket_size))


def product_pairs(lines: DataFrame, min_orders: int) -> DataFrame:
    """Return pairs in at least ``min_orders`` baskets, with their lift (1 means independence)."""
    pairs = pair_counts(lines, min_orders)
    for side in "ab":
        order_counts = _product_orders(lines).toDF(f"product_{side}", f"orders_{side}")
        pairs = splittable_join(pairs, order_counts, [f"product_{side}"])
    lift_denominator = F.col("orders_a").cast("double") * F.col("orders_b")
    lift = F.col("pair_orders").cast("double") * _basket_count(lines) / lift_denominator
    return pairs.select(
        *_PAIR_KEYS, "pair_orders", "orders_a", "orders_b", lift.alias("lift")
    )


def product_centrality(lines: DataFrame, min_orders: int) -> DataFrame:
    """Run PageRank over pairs in at least ``min_orders`` baskets, weighted by basket count."""
    ranks = page_rank(pair_counts(lines, min_orders), *_PAIR_KEYS, "pair_orders")
    return ranks.toDF("product_id", "neighbour_count", "centrality")


def pair_counts(
    lines: DataFrame, min_orders: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Count co-occurrences of product pairs that share at least ``min_orders`` baskets.

    Pairs are enumerated directly for baskets of up to ``block_size`` products. For larger (bulk)
    baskets, each product defers its largest few, always fewer than ``min_orders``. Neither product
    then defers a qualifying pair's smallest basket, so every such pair is found, and its deferred
    baskets are added by lookup. This only affects pairs whose products both occur in bulk baskets,
    so all other pairs below the threshold are pruned before materializing.
    """
    small_lines = lines.filter(F.col("size").between(2, block_size))
    bulk_lines = lines.filter(F.col("size") > block_size)
    if bulk_lines.isEmpty():
        counts = _count_pairs(_small_basket_pairs(small_lines))
    else:
        max_deferred = min(min_orders - 1, _MAX_DEFERRED)
        largest_first = [F.desc("size"), "order_id"]
        deferred = top_n_per_group(
            bulk_lines, ["product_id"], largest_first, max_deferred, "place"
        )
        deferred = materialize(deferred.select(*_LINE_KEYS))
        bulk_pairs = _blockwise_pairs(
            bulk_lines.join(deferred, _LINE_KEYS, "anti"), block_size
        )
        pairs = union_by_name(
            [
                _flag_small_basket_pairs(small_lines, bulk_lines),
                bulk_pairs.withColumn(_MAY_GAIN, F.lit(True)),
            ]
        )
        candidates = pairs.groupBy(*_PAIR_KEYS, _MAY_GAIN).agg(
            F.count("*").alias("pair_orders")
        )
        candidates = materialize(
            candidates.filter(F.col(_MAY_GAIN) | (F.col("pair_orders") >= min_orders))
        )
        deferred_counts = _count_pairs(
            _deferred_pairs(candidates.filter(_MAY_GAIN), deferred, bulk_lines)
        )
        counts = union_by_name([candidates, deferred_counts])
        counts = counts.groupBy(*_PAIR_KEYS).agg(
            F.sum("pair_orders").alias("pair_orders")
        )
    return counts.filter(F.col("pair_orders") >= min_orders)


def frequent_itemsets(
    lines: DataFrame, max_size: int, min_orders: int, inverse_min_support: int
) -> DataFrame:
    """Find itemsets of 2 to ``max_size`` products that meet ``min_orders`` and the minimum support.

    Minimum support is ``1 / inverse_min_support``. As in Apriori, itemsets grow one product at a
    time, and only if all their subsets are frequent. Candidates are looked up in baskets rather
    than enumerated from them. Putting the rarest product first reduces the number of lookups.
    """
    basket_count = _basket_count(lines)
    threshold = max(min_orders, math.ceil(basket_count / inverse_min_support))
    frequent_products = materialize(
        _product_orders(lines).filter(F.col("orders") >= threshold)
    )
    lines = materialize(semi_join(lines, frequent_products, ["product_id"]))

    pairs = materialize(
        _pairs_to_itemsets(pair_counts(lines, threshold), frequent_products)
    )
    singletons = lines.select("order_id", F.array("product_id").alias("products"))
    occurrences = _occurrences(pairs, singletons, lines)
    levels = [pairs]
    for size in range(3, max_size + 1):
        occurrences = _occurrences(
            _generate_candidates(levels[-1], pairs, size), occurrences, lines
        )
        occurrences = materialize(occurrences)
        counts = occurrences.groupBy("products").agg(F.count("*").alias("order_count"))
        levels.append(materialize(counts.filter(F.col("order_count") >= threshold)))
    return union_by_name(levels).select(
        F.sort_array("products").alias("products"),
        F.size("products").alias("set_size"),
        "order_count",
        (F.col("order_count") / basket_count).alias("support"),
    )


def _basket_count(lines: DataFrame) -> int:
    lines_by_size = lines.groupBy("size").agg(F.count("*").alias("lines"))
    return lines_by_size.agg(F.sum(F.expr("lines div size"))).first()[0] or 0


def _product_orders(lines: DataFrame) -> DataFrame:
    return lines.groupBy("product_id").agg(F.count("*").alias("orders"))


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_KEYS).agg(F.count("*").alias("pair_orders"))


def _small_basket_pairs(lines: DataFrame) -> DataFrame:
    baskets = lines.groupBy("order_id").agg(
        F.sort_array(F.collect_list("product_id")).alias("all")
    )
    exploded = baskets.select("all", F.posexplode("all").alias("place", "product_a"))
    remaining_products = F.slice("all", F.col("place") + 2, F.size("all"))
    return exploded.select(
        "product_a", F.explode(remaining_products).alias("product_b")
    )


def _flag_small_basket_pairs(
    small_lines: DataFrame, bulk_lines: DataFrame
) -> DataFrame:
    """Return small-basket pairs, flagging those whose products both also occur in bulk baskets."""
    lines = flag_match(
        small_lines.select(*_LINE_KEYS), bulk_lines, ["product_id"], "in_bulk"
    )
    pairs = _small_basket_pairs(
        lines.withColumn("product_id", F.struct("product_id", "in_bulk"))
    )
    both_in_bulk = (F.col("product_a.in_bulk") & F.col("product_b.in_bulk")).alias(
        _MAY_GAIN
    )
    return pairs.select(
        *(F.col(key)["product_id"].alias(key) for key in _PAIR_KEYS), both_in_bulk
    )


def _blockwise_pairs(bulk_lines: DataFrame, block_size: int) -> DataFrame:
    """Generate bulk-basket pairs across tasks by self-joining each basket's hashed blocks."""
    blocks = (
        bulk_lines.withColumn("blocks", F.ceil(F.col("size") / block_size))
        .groupBy(
            "order_id",
            "blocks",
            F.pmod(F.xxhash64("product_id"), "blocks").alias("block"),
        )
        .agg(F.collect_list("product_id").alias("hosts"))
    )
    replicated_blocks = blocks.select(
        "order_id",
        F.col("block").alias("home"),
        F.col("hosts").alias("guests"),
        F.explode(F.sequence("block", F.col("blocks") - 1)).alias("block"),
    )
    return (
        splittable_join(replicated_blocks, blocks, ["order_id", "block"])
        .withColumn("guest", F.explode("guests"))
        .withColumn("host", F.explode("hosts"))
        .filter((F.col("home") != F.col("block")) | (F.col("guest") < F.col("host")))
        .select(F.least("guest", "host"), F.greatest("guest", "host"))
        .toDF(*_PAIR_KEYS)
    )


def _deferred_pairs(
    candidates: DataFrame, deferred: DataFrame, bulk_lines: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and shared basket that either product deferred."""

    def match_deferred(product_col: str, partner_col: str) -> DataFrame:
        baskets = splittable_join(
            candidates, deferred.toDF("order_id", product_col), [product_col]
        )
        partners = bulk_lines.select("order_id", F.col("product_id").alias(partner_col))
        return semi_join(baskets, partners, ["order_id", partner_col]).select(
            *_PAIR_KEYS, "order_id"
        )

    return union_by_name(
        [match_deferred(*_PAIR_KEYS), match_deferred(*reversed(_PAIR_KEYS))]
    ).distinct()


def _pairs_to_itemsets(pairs: DataFrame, product_orders: DataFrame) -> DataFrame:
    for side in "ab":
        order_counts = product_orders.toDF(f"product_{side}", f"orders_{side}")
        pairs = splittable_join(pairs, order_counts, [f"product_{side}"])
    products = F.when(F.col("orders_a") <= F.col("orders_b"), F.array(*_PAIR_KEYS))
    products = products.otherwise(F.array(*reversed(_PAIR_KEYS)))
    return pairs.select(
        products.alias("products"), F.col("pair_orders").alias("order_count")
    )


def _generate_candidates(
    prev_itemsets: DataFrame, pairs: DataFrame, size: int
) -> DataFrame:
    """Return itemsets of ``size`` products whose immediate subsets are all in ``prev_itemsets``."""
    extensions = pairs.select(
        F.get("products", 0).alias("last"), F.get("products", 1).alias("next")
    )
    prefixes = prev_itemsets.select(
        "products", F.element_at("products", -1).alias("last")
    )
    candidates = splittable_join(prefixes, extensions, ["last"])
    candidates = candidates.select(
        F.array_append("products", F.col("next")).alias("longer")
    )
    for index in range(size - 1):
        subsets = candidates.withColumn(
            "products", F.array_remove("longer", F.get("longer", index))
        )
        candidates = splittable_join(subsets, prev_itemsets, ["products"], "semi")
    return candidates.select(F.col("longer").alias("products"))


def _occurrences(
    itemsets: DataFrame, prefix_occurrences: DataFrame, lines: DataFrame
) -> DataFrame:
    """Return one row per itemset and basket containing it, given the occurrences of its prefix."""
    extensions = itemsets.select(
        F.slice("products", 1, F.size("products") - 1).alias("products"),
        F.element_at("products", -1).alias("product_id"),
    )
    candidates = splittable_join(prefix_occurrences, extensions, ["products"])
    return splittable_join(candidates, lines, _LINE_KEYS, "semi").select(
        "order_id", F.array_append("products", F.col("product_id")).alias("products")
    )
