"""Anomaly scores for customer returns and refunds, used to prioritise manual review.

Return rates vary by product and price regardless of the buyer, so each order is compared with its
peer group: orders of the same tier, main category and price band. A score is not proof of abuse.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import (
    ONE_CENT,
    finite_or_null,
    zero_if_null,
    round_money,
)
from tillworks.operators import entities
from tillworks.operators.joins import null_safe_join
from tillworks.storage.scratch import materialize

SIGNALS = ("returned", "over_refunded", "returned_twice")
# Pseudo-count added to the observed and expected counts to limit the effect of a single order.
_PRIOR_EVENTS = 2
_PEER_GROUP_COLUMNS = ["customer_tier", "main_category", "price_band"]


def score_customers(order_facts: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per customer with observed and expected order counts per signal and a score.

    ``abuse_score`` sums the smoothed log2(observed / expected) over signals that exceed their
    expected count. ``main_signal`` is the largest contributor, or null when the score is 0.
    """
    orders = materialize(_build_order_signals(order_facts, items))
    peer_rates = orders.groupBy(*_PEER_GROUP_COLUMNS).agg(
        *(F.avg(name).alias(f"{name}_rate") for name in SIGNALS)
    )
    customers = (
        null_safe_join(orders, materialize(peer_rates), _PEER_GROUP_COLUMNS)
        .groupBy("customer_id", "country", "customer_tier")
        .agg(
            F.count("*").alias("order_count"),
            *(F.sum(name).alias(f"{name}_orders") for name in SIGNALS),
            *(F.sum(f"{name}_rate").alias(f"{name}_expected") for name in SIGNALS),
            round_money(zero_if_null(F.sum("excess"))).alias("excess_refunds"),
        )
    )

    def score_signal(name: str) -> Column:
        observed = F.col(f"{name}_orders")
        expected = F.col(f"{name}_expected")
        ratio = (observed + _PRIOR_EVENTS) / (expected + _PRIOR_EVENTS)
        return F.round(F.greatest(F.log2(ratio), F.lit(0.0)), 4)

    score = F.round(sum(map(score_signal, SIGNALS)), 4)
    top_signal = F.greatest(
        *(
            F.struct(score_signal(name).alias("size"), F.lit(name).alias("name"))
            for name in SIGNALS
        )
    )
    return customers.withColumns(
        {"abuse_score": score, "main_signal": F.when(score > 0, top_signal["name"])}
    )


def _build_order_signals(order_facts: DataFrame, items: DataFrame) -> DataFrame:
    """Return each order's peer group columns and a 0/1 indicator for each signal."""
    is_returned = F.col("return_count") > 0
    # A negative order total is a data quality issue and should not count against the customer.
    balance = round_money(finite_or_null(F.col("refund_total") - F.abs("net_amount")))
    excess_refund = F.when(is_returned & (balance >= ONE_CENT), balance)
    return order_facts.join(entities.main_categories(items), "order_id", "left").select(
        "customer_id",
        "country",
        "customer_tier",
        "main_category",
        F.floor(F.log1p(F.abs(finite_or_null(F.col("net_amount"))))).alias(
            "price_band"
        ),
        is_returned.cast("int").alias("returned"),
        excess_refund.isNotNull().cast("int").alias("over_refunded"),
        (F.col("return_count") > 1).cast("int").alias("returned_twice"),
        excess_refund.alias("excess"),
    )
