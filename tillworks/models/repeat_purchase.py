"""Predict repeat purchase probability from a customer's order frequency and recency."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.models.logistic import fit_probability
from tillworks.operators import entities
from tillworks.storage.scratch import materialize

# Added to the order rate's denominator so that a first order does not imply daily ordering.
_SMOOTHING_DAYS = 90


def score_customers(orders: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """Predict whether each existing customer orders from ``start_date`` through ``end_date``.

    The model is trained on the preceding period of the same length, where labels are known.
    Orders from ``start_date`` onwards are only used for ``ordered_again``.
    """
    active_days = materialize(entities.active_days(orders))
    period = end_date - start_date + timedelta(days=1)
    training = materialize(
        _summarise_purchase_history(active_days, start_date - period, end_date - period)
    )
    probability = fit_probability(training, _features(), "ordered_again")
    return _summarise_purchase_history(active_days, start_date, end_date).select(
        "customer_id", probability.alias("repeat_probability"), "ordered_again"
    )


def _summarise_purchase_history(
    active_days: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Aggregate each customer's history before a period and label whether they order within it."""
    age = F.when(F.col("day") < start_date, F.datediff(F.lit(start_date), "day"))
    history = active_days.groupBy("customer_id").agg(
        F.count(age).alias("order_days"),
        F.count_if(age <= 91).alias("last_quarter"),
        F.count_if(age <= 365).alias("last_year"),
        F.min(age).alias("silence"),
        F.max(age).alias("tenure"),
        F.bool_or(F.col("day").between(start_date, end_date)).alias("ordered_again"),
    )
    return history.filter(F.col("order_days") > 0)


def _features() -> list[Column]:
    order_rate = F.col("order_days") / (
        F.col("tenure") - F.col("silence") + _SMOOTHING_DAYS
    )
    missed_orders = order_rate * F.col("silence")
    count_columns = ["order_days", "last_quarter", "last_year", "silence", "tenure"]
    return [*map(F.log1p, count_columns), F.log(order_rate), F.log1p(missed_orders)]
