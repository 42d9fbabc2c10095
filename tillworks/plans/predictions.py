"""Model scores and forecasts. By default, each holds out the latest period for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.models import (
    demand,
    recommendations,
    refund_abuse,
    repeat_purchase,
    return_risk,
    segments,
)
from tillworks.operators.customers import rfm_measures
from tillworks.operators.enrichment import order_facts
from tillworks.plans.inputs import REPORTING_DAY
from tillworks.sources.tables import Tables


def return_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 1, 1)
) -> DataFrame:
    """Train a return risk model on orders before the cutoff and score those on or after it."""
    tables = Tables(spark, data_dir)
    return return_risk.score_orders(
        tables.orders, tables.customers, tables.items, tables.returns, cutoff
    )


def repeat_purchase_model(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2026, 4, 1),
    last_day: date = date(2026, 6, 30),
) -> DataFrame:
    """Predict which customers will order again within a period, to identify churn risk."""
    return repeat_purchase.score_customers(
        Tables(spark, data_dir).orders, first_day, last_day
    )


def customer_segments(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY, count: int = 5
) -> DataFrame:
    """Cluster buyers into segments of similar recency, frequency and spend."""
    return segments.segment_customers(
        rfm_measures(Tables(spark, data_dir).orders, as_of), count
    )


def category_demand_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2026, 6, 2),
    horizon: int = 28,
) -> DataFrame:
    """Forecast each category's daily orders after the training period, alongside the actuals."""
    tables = Tables(spark, data_dir)
    history = demand.daily_demand(tables.orders, tables.items)
    return demand.forecast_demand(history, first_day, last_day, horizon)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 4, 1), count: int = 10
) -> DataFrame:
    """Recommend products to each buyer, excluding those they purchased before the cutoff."""
    tables = Tables(spark, data_dir)
    purchases = recommendations.purchases_before(tables.orders, tables.items, cutoff)
    return recommendations.recommend(purchases, count)


def refund_abuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers by how anomalous their returns and refunds are among comparable orders."""
    tables = Tables(spark, data_dir)
    facts = order_facts(tables.orders, tables.customers, tables.items, tables.returns)
    return refund_abuse.score_customers(facts, tables.items)
