"""Revenue by month, category, country and tier, and month-end close reports."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillworks.operators import changes, finance, revenue
from tillworks.operators.enrichment import preaggregate
from tillworks.plans.inputs import REPORTING_DAY, load_sales
from tillworks.sources.tables import Tables


def category_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each category's percentage of monthly revenue, summed over enriched item rows."""
    enriched = preaggregate(
        load_sales(spark, data_dir), "order_date", "category", "net_amount"
    )
    return revenue.revenue_shares(revenue.category_revenue(enriched))


def category_revenue_allocated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate order revenue to categories by item value, so that monthly totals reconcile."""
    tables = Tables(spark, data_dir)
    return revenue.allocated_revenue(tables.orders, tables.items)


def monthly_revenue_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly net revenue, refunds booked in the month, and the running balance."""
    tables = Tables(spark, data_dir)
    return revenue.revenue_after_refunds(tables.orders, tables.returns)


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, buyers and net revenue by month, country and tier, with all subtotals."""
    tables = Tables(spark, data_dir)
    return revenue.revenue_cube(tables.orders, tables.customers)


def revenue_by_tier_at_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly revenue by customer tier as of the order date."""
    tables = Tables(spark, data_dir)
    history = changes.build_history(tables.customers, tables.customer_updates)
    return revenue.revenue_by_tier_at_order(tables.orders, history)


def new_and_returning_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly buyers and net revenue for first-time and returning customers."""
    return revenue.new_and_returning(Tables(spark, data_dir).orders)


def discount_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue, discounts, refunds and return rate by discount band."""
    tables = Tables(spark, data_dir)
    return revenue.discount_bands(tables.orders, tables.returns)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly revenue between the raw orders and the enriched rows."""
    tables = Tables(spark, data_dir)
    return finance.revenue_bridge(tables.orders, tables.customers, tables.items)


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how merging the pending order updates would restate monthly revenue."""
    tables = Tables(spark, data_dir)
    return finance.restatements(tables.orders, tables.order_updates)


def refund_reserve(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DAY
) -> DataFrame:
    """Estimate future refunds for each month's orders from historical refund delays."""
    tables = Tables(spark, data_dir)
    return finance.refund_reserve(tables.orders, tables.returns, as_of)
