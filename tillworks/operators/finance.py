"""Financial close reports: the revenue bridge, restatements and the refund reserve.

These reports exclude NaN and infinite amounts, which would otherwise propagate through the sums.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworks.functions.dates import is_known_date, calendar_months_between, year_month
from tillworks.functions.money import (
    finite_or_null,
    net_amount,
    zero_if_null,
    round_money,
)
from tillworks.operators import changes, entities
from tillworks.operators.cleaning import (
    clean_customers,
    clean_orders,
    drop_nulls,
    normalise_formats,
)
from tillworks.operators.enrichment import item_counts
from tillworks.operators.joins import flag_match, splittable_join, union_by_name
from tillworks.sources.schemas import ORDERS
from tillworks.storage.scratch import materialize


def revenue_bridge(
    orders: DataFrame, customers: DataFrame, items: DataFrame
) -> DataFrame:
    """Reconcile the monthly net amount of the raw orders with that of the enriched rows.

    ``delivered`` and the six signed adjustments after it sum to ``enriched``. Four subtract the
    rows dropped by cleaning and joins. Two add the join fan-out from each additional customer row
    and each additional item of an order.
    """
    df = normalise_formats(
        orders.groupBy(*ORDERS.columns).agg(F.count("*").alias("copies")), ORDERS
    )
    account_counts = clean_customers(customers).groupBy("customer_id").count()
    df = splittable_join(df, account_counts, ["customer_id"], "left")
    df = splittable_join(df, item_counts(items), ["order_id"], "left")

    has_ids = F.col("order_id").isNotNull() & F.col("customer_id").isNotNull()
    copy_count, account_count, item_count = map(
        F.col, ["copies", "count", "item_count"]
    )
    multipliers = {
        "delivered": copy_count,
        "repeats": 1 - copy_count,
        "missing_ids": F.when(~has_ids, -1),
        "unknown_customers": F.when(has_ids & account_count.isNull(), -1),
        "no_items": F.when(
            has_ids & account_count.isNotNull() & item_count.isNull(), -1
        ),
        "further_accounts": F.when(item_count.isNotNull(), account_count - 1),
        "further_items": account_count * (item_count - 1),
        "enriched": account_count * item_count,
    }
    return df.groupBy(year_month("order_date").alias("year_month")).agg(
        *(
            _sum_finite(net_amount() * multiplier).alias(step)
            for step, multiplier in multipliers.items()
        )
    )


def restatements(orders: DataFrame, order_updates: DataFrame) -> DataFrame:
    """Report the monthly impact of merging the updates into the cleaned orders, as a dry run."""
    resolved_updates = materialize(changes.winning_updates(order_updates))
    existing = flag_match(
        clean_orders(orders), resolved_updates, ["order_id"], "is_removed"
    )
    added = changes.updated_orders(resolved_updates).withColumn("is_added", F.lit(True))

    exists_before = F.col("is_added").isNull()
    exists_after = ~F.col("is_removed").eqNullSafe(True)
    return (
        union_by_name([existing, added])
        .groupBy(year_month("order_date").alias("year_month"))
        .agg(
            F.count_if(exists_before).alias("rows_before"),
            F.count_if("is_removed").alias("rows_removed"),
            F.count_if("is_added").alias("rows_added"),
            _sum_finite(F.when(exists_before, net_amount())).alias("net_before"),
            _sum_finite(F.when(exists_after, net_amount())).alias("net_after"),
        )
        .withColumn("net_change", round_money(F.col("net_after") - F.col("net_before")))
    )


def refund_reserve(orders: DataFrame, returns: DataFrame, as_of: date) -> DataFrame:
    """Compute refunds to date and expected future refunds for each order month.

    Uses the additive method of loss reserving on the months before that of ``as_of``. For each
    delay in months, a refund rate is estimated from the order months old enough to have observed
    it, then applied to the revenue of the more recent months.

    Delays are not capped, and a refund dated before its order has a delay of zero. Orders and
    refunds with a missing or placeholder date are excluded because their delay is undefined.
    """
    open_month = F.lit(as_of.replace(day=1))
    is_booked = is_known_date("day") & (F.col("day") < open_month)
    sales = materialize(
        entities.latest_orders(orders)
        .filter(is_booked)
        .select("order_id", F.trunc("day", "month").alias("month"), "net_amount")
    )
    booked_refunds = drop_nulls(
        entities.dated_refunds(returns).filter(is_booked), "order_id"
    )
    refunds_by_delay = (
        splittable_join(booked_refunds, sales, ["order_id"])
        .groupBy(
            "month",
            F.greatest(calendar_months_between("month", "day"), F.lit(0)).alias(
                "delay"
            ),
        )
        .agg(_sum_finite(F.col("refund_amount")).alias("refunded"))
    )
    # Each month is assigned its first unobserved delay, so the exposure for a delay is all revenue
    # at greater delays. Both windows are unpartitioned but bounded by the number of months.
    monthly_revenue = sales.groupBy("month").agg(
        _sum_finite(F.col("net_amount")).alias("net_revenue")
    )
    monthly_revenue = monthly_revenue.withColumn(
        "delay", F.months_between(open_month, "month").cast("int")
    )
    delay_window = Window.orderBy(F.desc("delay"))
    exposure = F.sum("net_revenue").over(
        delay_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_by_name([monthly_revenue, refunds_by_delay])
        .withColumn("usual_part", F.try_divide("refunded", exposure))
        .withColumn(
            "expected", F.col("net_revenue") * F.sum("usual_part").over(delay_window)
        )
        .groupBy(year_month("month").alias("year_month"))
        .agg(
            F.max("net_revenue").alias("net_revenue"),
            _sum_finite(F.col("refunded")).alias("refunds_so_far"),
            _sum_finite(F.col("expected")).alias("reserve"),
        )
    )


def _sum_finite(amount: Column) -> Column:
    return round_money(zero_if_null(F.sum(finite_or_null(amount))))
