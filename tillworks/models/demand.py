"""Top-down forecast of daily demand per category.

Weekly and yearly seasonality and sale days are shared across categories and are much less noisy
in aggregate, so the overall total is forecast first and then allocated by recent demand share.
"""

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.functions.money import zero_if_null
from tillworks.operators import entities
from tillworks.operators.cleaning import drop_nulls
from tillworks.operators.lanes import distinct_join
from tillworks.storage.scratch import materialize

_YEAR_DAYS = 365.25
_SAME_WEEKDAY_LAST_YEAR = 364
_LEVEL_DAYS = 56
_SHARE_HALF_LIFE_DAYS = 90
# A sale day exceeds baseline demand by both this factor and this many standard deviations.
_SALE_UPLIFT = 2
_SALE_DEVIATIONS = 5
# Ridge penalty: shrinks trend and seasonality on short histories, with less effect as data grows.
_TREND_SEASON_PENALTY = 3.0


def daily_demand(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Count distinct ``orders`` per item ``category`` and ``day``."""
    order_dates = drop_nulls(entities.valid_orders(orders), "day").select(
        "order_id", "day"
    )
    categories = drop_nulls(items, "item_id", "category").select("order_id", "category")
    joined = distinct_join(order_dates, categories, "order_id")
    return joined.groupBy("category", "day").agg(F.count("*").alias("orders"))


def forecast_demand(
    demand: DataFrame, start_date: date, end_date: date, horizon: int
) -> DataFrame:
    """Train on ``start_date`` through ``end_date`` and forecast the next ``horizon`` days.

    Later demand is only used for ``actual_orders``. The model is fitted on daily totals.
    """
    forecast_end = end_date + timedelta(days=horizon)
    demand = materialize(demand.filter(F.col("day").between(start_date, forecast_end)))
    training = demand.filter(F.col("day") <= end_date)
    age = F.datediff(F.lit(end_date), "day")

    by_age = np.zeros((end_date - start_date).days + 1)
    for days_ago, order_count in training.groupBy(age).agg(F.sum("orders")).collect():
        by_age[days_ago] = order_count
    totals = forecast_series(by_age[::-1], horizon)

    total_weight = float(
        by_age @ 0.5 ** (np.arange(len(by_age)) / _SHARE_HALF_LIFE_DAYS)
    )
    category_weight = F.sum(F.col("orders") * F.pow(0.5, age / _SHARE_HALF_LIFE_DAYS))
    forecasts = (
        training.groupBy("category")
        .agg(
            zero_if_null(F.try_divide(category_weight, F.lit(total_weight))).alias(
                "share"
            )
        )
        .select("*", F.posexplode(F.lit(totals.tolist())).alias("place", "total"))
        .withColumn("day", F.date_add(F.lit(end_date), F.col("place") + 1))
    )
    return forecasts.join(demand, ["category", "day"], "left").select(
        "category",
        F.col("day").alias("forecast_date"),
        F.round(F.col("share") * F.col("total"), 4).alias("forecast_orders"),
        zero_if_null("orders").alias("actual_orders"),
    )


def forecast_series(counts: np.ndarray, horizon: int) -> np.ndarray:
    """Forecast daily counts: the baseline scaled by recent level and last year's sale uplift."""
    counts = np.trim_zeros(counts, "f")
    n_days = len(counts)
    if n_days == 0:
        return np.zeros(horizon)

    initial_fit = _fit_baseline(counts, np.ones(n_days, bool), horizon)[:n_days]
    is_sale = counts > np.maximum(
        _SALE_UPLIFT * initial_fit,
        initial_fit + _SALE_DEVIATIONS * np.sqrt(initial_fit),
    )
    baseline = _fit_baseline(counts, ~is_sale, horizon)

    recent_days = np.flatnonzero(~is_sale)[-_LEVEL_DAYS:]
    level = counts[recent_days].sum() / baseline[recent_days].sum()
    uplift = np.ones(n_days + _SAME_WEEKDAY_LAST_YEAR + horizon)
    sale_days = np.flatnonzero(is_sale)
    uplift[sale_days + _SAME_WEEKDAY_LAST_YEAR] = (
        counts[sale_days] / baseline[sale_days]
    )
    return level * baseline[n_days:] * uplift[n_days : n_days + horizon]


def _fit_baseline(counts: np.ndarray, fit_mask: np.ndarray, horizon: int) -> np.ndarray:
    """Fit a log-linear model with weekday effects and ridge-penalised trend and seasonality."""
    days = np.arange(len(counts) + horizon)
    years = days / _YEAR_DAYS
    weekly_terms = [
        np.ones(len(days)),
        *(days % 7 == weekday for weekday in range(1, 7)),
    ]
    fourier_terms = (
        fn(2 * np.pi * freq * years) for freq in (1, 2) for fn in (np.sin, np.cos)
    )
    design = np.column_stack([*weekly_terms, years, *fourier_terms])
    penalties = (
        np.sqrt(_TREND_SEASON_PENALTY) * np.eye(design.shape[1])[len(weekly_terms) :]
    )
    targets = np.append(np.log(counts[fit_mask] + 0.5), np.zeros(len(penalties)))
    coefs, *_ = np.linalg.lstsq(
        np.vstack([design[: len(counts)][fit_mask], penalties]), targets
    )
    return np.exp(design @ coefs)
