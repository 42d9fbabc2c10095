"""Customer plans: spend ranks, rolling activity, profiles, scores, cohorts and linked accounts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import customers, rolling
from tillworks.operators.enrichment import preaggregate
from tillworks.plans.inputs import REPORTING_DAY, load_order_values, load_sales
from tillworks.sources.tables import Tables


def customer_lifetime_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers within their country by net spend, summed over enriched item rows."""
    enriched = preaggregate(
        load_sales(spark, data_dir), "country", "customer_id", "net_amount"
    )
    return customers.rank_by_spend(customers.lifetime_spend(enriched))


def customer_lifetime_rank_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers within their country by net spend, counting each order once."""
    columns = "country", "customer_id", "total_amount", "discount_pct"
    enriched = load_order_values(spark, data_dir, *columns)
    return customers.rank_by_spend(customers.lifetime_spend_by_order(enriched))


def top_customers_per_country(
    spark: SparkSession, data_dir: str, ranks: int = 3
) -> DataFrame:
    """Return each country's top-ranked customers by lifetime net spend."""
    enriched = preaggregate(
        load_sales(spark, data_dir), "country", "customer_id", "net_amount"
    )
    return customers.top_spenders(customers.lifetime_spend(enriched), ranks)


def rolling_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every enriched row with its customer's rolling seven-day count of enriched rows."""
    return rolling.enrich_with_rolling_counts(load_sales(spark, data_dir))


def rolling_order_counts_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every enriched order with its customer's rolling seven-day order count."""
    orders = load_order_values(spark, data_dir, "customer_id", "order_date")
    return rolling.with_rolling_counts(orders)


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct buyers per country, daily and over a rolling seven-day window."""
    tables = Tables(spark, data_dir)
    return rolling.rolling_active_customers(tables.orders, tables.customers)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one profile row per customer, including customers with no orders."""
    tables = Tables(spark, data_dir)
    return customers.customer_summary(
        tables.orders, tables.customers, tables.items, tables.returns
    )


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and spend, relative to other buyers."""
    return customers.rfm_scores(
        customers.rfm_measures(Tables(spark, data_dir).orders, as_of)
    )


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly signup cohort that orders in each subsequent month."""
    tables = Tables(spark, data_dir)
    return customers.cohort_retention(tables.orders, tables.customers)


def linked_customer_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by a current or past email address."""
    tables = Tables(spark, data_dir)
    return customers.linked_accounts(tables.customers, tables.customer_updates)
