"""Predict an order's return probability from its value, discount, main category and customer."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.concurrency import run_named_concurrently
from tillworks.functions.money import finite_or_null
from tillworks.models.logistic import fit_probability
from tillworks.operators import entities
from tillworks.operators.cleaning import drop_nulls
from tillworks.operators.joins import flag_match, null_safe_join, splittable_join
from tillworks.storage.scratch import materialize

_TARGET_ENCODED_KEYS = ("customer_id", "customer_tier", "main_category")
_FOLDS = 5
# Pseudo-count that smooths each key's return rate towards the overall rate.
_PRIOR_ORDERS = 10


def score_orders(
    orders: DataFrame,
    customers: DataFrame,
    items: DataFrame,
    returns: DataFrame,
    cutoff: date,
) -> DataFrame:
    """Train on orders before ``cutoff`` and score orders on or after it.

    Returns of scored orders are only used for ``was_returned`` and never leak into the features.
    """
    outcomes = _label_orders(orders, customers, returns, cutoff)
    outcomes = materialize(
        outcomes.join(entities.main_categories(items), "order_id", "left")
    )
    training = outcomes.filter("is_past")
    order_count, returned_count = training.agg(
        F.count("*"), F.count_if("was_returned")
    ).first()
    shop_rate = (returned_count + 1) / (order_count + 2)

    encoded = outcomes
    encoding_tasks = {
        key: partial(_out_of_fold_log_odds, outcomes, key, shop_rate)
        for key in _TARGET_ENCODED_KEYS
    }
    for key, log_odds in run_named_concurrently(
        orders.sparkSession, encoding_tasks
    ).items():
        encoded = null_safe_join(encoded, log_odds, [key, "fold"])

    order_value = F.coalesce(
        finite_or_null(F.col("total_amount")),
        finite_or_null(F.col("main_value")),
        F.lit(0),
    )
    discount = F.col("discount_pct")
    features = {
        "log_value": F.log1p(F.abs(order_value)),
        "discount": F.when(discount.between(0, 99), discount).otherwise(0),
    }
    feature_names = [*features, *(f"{key}_odds" for key in _TARGET_ENCODED_KEYS)]
    examples = encoded.withColumns(features).select(
        "order_id", "is_past", "was_returned", *feature_names
    )
    examples = materialize(examples)
    probability = fit_probability(
        examples.filter("is_past"), [*map(F.col, feature_names)], "was_returned"
    )
    return examples.filter(~F.col("is_past")).select(
        "order_id", probability.alias("return_probability"), "was_returned"
    )


def _label_orders(
    orders: DataFrame, customers: DataFrame, returns: DataFrame, cutoff: date
) -> DataFrame:
    """Return each dated order's earliest version with its customer tier, return label and fold."""
    version = F.struct("day", "customer_id", "total_amount", "discount_pct")
    first_versions = (
        drop_nulls(entities.valid_orders(orders), "day")
        .groupBy("order_id")
        .agg(F.min(version).alias("version"))
        .select("order_id", "version.*")
    )
    labelled = flag_match(
        first_versions, drop_nulls(returns, "return_id"), ["order_id"], "was_returned"
    )
    labelled = splittable_join(
        labelled, entities.customer_profiles(customers), ["customer_id"], "left"
    )
    is_past = F.col("day") < cutoff
    fold = F.when(is_past, F.pmod(F.xxhash64("order_id"), F.lit(_FOLDS)))
    return labelled.withColumns({"is_past": is_past, "fold": fold})


def _out_of_fold_log_odds(outcomes: DataFrame, key: str, shop_rate: float) -> DataFrame:
    """Target-encode ``key`` per fold as ``<key>_odds``, the smoothed log odds of a past return.

    Each training order's own fold is excluded to prevent target leakage.
    """
    fold_counts = outcomes.groupBy(key, "fold").agg(
        F.count_if(F.col("is_past") & F.col("was_returned")).alias("returned"),
        F.count_if(F.col("is_past") & ~F.col("was_returned")).alias("kept"),
    )

    def count_out_of_fold(count_col: str, prior_rate: float) -> Column:
        key_total = F.sum(count_col).over(Window.partitionBy(key))
        return key_total - F.col(count_col) + _PRIOR_ORDERS * prior_rate

    odds = count_out_of_fold("returned", shop_rate) / count_out_of_fold(
        "kept", 1 - shop_rate
    )
    return materialize(
        fold_counts.select(key, "fold", F.log(odds).alias(f"{key}_odds"))
    )
