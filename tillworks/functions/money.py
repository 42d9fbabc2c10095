"""Column expressions for monetary amounts, stored as doubles to match the sources."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_DECIMALS = 4
ONE_CENT = 0.01


def net_amount() -> Column:
    """Return the order total after applying its discount percentage (0 to 100)."""
    return F.col("total_amount") * (1 - F.col("discount_pct") / 100)


def line_value() -> Column:
    """Return an order item's value before any discount."""
    return F.col("quantity") * F.col("unit_price")


def has_positive_quantity_and_price() -> Column:
    """Check that an order item has both a positive quantity and a positive price."""
    return (F.col("quantity") > 0) & (F.col("unit_price") > 0)


def round_money(amount: Column) -> Column:
    """Round an amount to remove floating-point error that depends on summation order.

    Sums are rounded before they are displayed, compared or ranked, so that equal totals tie.
    """
    return F.round(amount, MONEY_DECIMALS)


def zero_if_null(amount: Column | str) -> Column:
    """Replace a null amount or count with zero."""
    return F.coalesce(amount, F.lit(0))


def finite_or_null(amount: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(amount) < float("inf"), amount)
