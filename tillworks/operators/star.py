"""Star schema with an item-level sales fact table and customer and product dimensions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import line_value, zero_if_null
from tillworks.operators.cleaning import drop_nulls
from tillworks.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    splittable_join,
    union_by_name,
    semi_join,
)
from tillworks.operators.ordering import running_totals
from tillworks.storage.scratch import materialize

# Key of each dimension's unknown member, an all-null row for facts that reference no member.
UNKNOWN_KEY = 0
# Assigned to facts that match several versions. No dimension has this key, so
# `count_unresolved_facts` counts them.
_AMBIGUOUS_KEY = -1
_POPULAR_MEMBERS = 200_000


def products(items: DataFrame) -> DataFrame:
    """Return each product in the clean items with its most frequent category (smallest on ties)."""
    category_counts = (
        drop_nulls(items, "product_id").groupBy("product_id", "category").count()
    )
    sort_key = F.when(
        F.col("category").isNotNull(), F.struct(-F.col("count"), "category")
    )
    return category_counts.groupBy("product_id").agg(
        F.min(sort_key)["category"].alias("category")
    )


def generate_surrogate_keys(
    members: DataFrame, existing_keys: DataFrame, natural_key: Sequence[str], key: str
) -> DataFrame:
    """Generate sequential surrogate keys for new members, starting after the current maximum."""
    max_key = existing_keys.agg(F.max(key)).first()[0] or UNKNOWN_KEY
    new_members = null_safe_join(
        members.select(*natural_key), existing_keys, natural_key, "anti"
    )
    numbered = running_totals(new_members, [], natural_key, {"members": F.lit(1)})
    return numbered.select(
        *natural_key, (F.col("running_members") + max_key).alias(key)
    )


def with_customer_keys(orders: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the key of the customer version that was valid on each materialized order's ``day``.

    The point-in-time join uses distinct customer-day pairs rather than orders, so the number of
    comparisons per version is bounded by the number of calendar days.
    """
    day = F.col("day")
    join_keys = ["customer_id", "day"]
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= day)
    not_expired = F.isnull("valid_to") | (day < F.col("valid_to"))
    customer_days = drop_nulls(orders, "day").select(*join_keys).distinct()
    matched_versions = customer_days.join(versions, "customer_id").filter(
        has_started & not_expired
    )
    resolved_key = F.when(F.count("*") == 1, F.min("customer_key")).otherwise(
        _AMBIGUOUS_KEY
    )
    key_lookup = matched_versions.groupBy(*join_keys).agg(
        resolved_key.alias("customer_key")
    )
    return splittable_join(orders, key_lookup, join_keys, "left").fillna(
        {"customer_key": UNKNOWN_KEY}
    )


def sales_facts(
    items: DataFrame, orders: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Build one fact row per clean item of ``orders``, with its customer and product keys.

    ``orders`` must come from `with_customer_keys`, and ``product_dim`` must be materialized.
    """
    keyed_items = join_dimension(
        items, product_dim.select("product_id", "product_key"), "left"
    )
    return splittable_join(keyed_items, orders, ["order_id"]).select(
        "item_id",
        "order_id",
        "customer_id",
        F.col("day").cast("string").alias("order_date"),
        "quantity",
        line_value().alias("line_amount"),
        "customer_key",
        F.nvl2("product_id", "product_key", F.lit(UNKNOWN_KEY)).alias("product_key"),
    )


def count_unresolved_facts(facts: DataFrame, dimension: DataFrame, key: str) -> int:
    """Count the facts whose key does not match exactly one dimension row."""
    unique_keys = dimension.groupBy(key).count().filter(F.col("count") == 1)
    unresolved = facts.groupBy(key).count().join(unique_keys.select(key), key, "anti")
    return unresolved.agg(zero_if_null(F.sum("count"))).first()[0]


def denormalise_sales(
    facts: DataFrame, versions: DataFrame, product_dim: DataFrame
) -> DataFrame:
    """Join the facts to their customer and product attributes, as a dashboard would read them."""
    customer_cols = ["customer_key", "version_no", "country", "customer_tier"]
    product_cols = ["product_key", "product_id", "category"]
    fact_cols = facts.drop("customer_key", "product_key").columns
    facts = join_dimension(facts, product_dim.select(*product_cols))
    facts = splittable_join(
        facts, broadcast_if_small(versions.select(*customer_cols)), customer_cols[:1]
    )
    return facts.select(*fact_cols, *customer_cols, *product_cols)


def join_dimension(
    rows: DataFrame, dimension: DataFrame, how: str = "inner"
) -> DataFrame:
    """Inner- or left-join rows to a dimension on its first column, which must be unique.

    Both inputs must be materialized. If the dimension is too large to broadcast, its most
    frequently referenced members are still broadcast, and only the remaining rows are shuffled.
    """
    key = dimension.columns[0]
    if (broadcast_dim := broadcast_if_small(dimension)) is not dimension:
        return rows.join(broadcast_dim, key, how)
    key_counts = (
        drop_nulls(rows, key).groupBy(key).count().orderBy(F.desc("count"), key)
    )
    hot_members = materialize(
        semi_join(dimension, key_counts.limit(_POPULAR_MEMBERS), [key])
    )
    hot_members = broadcast_if_small(hot_members.withColumn("_found", F.lit(True)))
    joined = splittable_join(rows, hot_members, [key], "left")
    remaining = joined.filter(F.isnull("_found")).select(rows.columns)
    remaining = splittable_join(remaining, dimension, [key], how)
    return union_by_name([joined.filter("_found").drop("_found"), remaining])
