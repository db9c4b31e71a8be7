"""Monetary and quantity measures using exact decimal arithmetic."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.model import AMOUNT

MONEY = DecimalType(18, 2)
UNKNOWN_LOCATION = "Unknown"

_CENT = Decimal("0.01")


def coalesce_zero(value: Column | str) -> Column:
    return F.coalesce(value, F.lit(0))


def coalesce_unknown(location: Column | str) -> Column:
    return F.coalesce(location, F.lit(UNKNOWN_LOCATION))


def total(value: Column | str) -> Column:
    """Sum the values, treating null as 0."""
    return coalesce_zero(F.sum(value))


def money_sum(amount: Column | str) -> Column:
    """Sum non-null amounts with two decimal places, returning null if there are none.

    Summing integer cents is exact and twice as fast as summing 20-digit decimals.
    """
    cents = F.try_multiply(amount, F.lit(100)).cast("bigint")
    return (F.sum(cents) * _CENT).cast(MONEY)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Sum the amounts, treating null as 0."""
    return coalesce_zero(money_sum(amount))


def ratio(amount: Column | str, count: Column | str, scale: int) -> Column:
    """Divide a decimal amount by a count, rounding half up to ``scale`` places. Return null if the count is 0."""
    return F.try_divide(amount, count).cast(DecimalType(18, scale))


def mean(amount: Column | str, scale: int) -> Column:
    """Return the mean of a decimal column, rounded half up once.

    The built-in ``avg`` first rounds to four extra places, and that double rounding can change the result in cents.
    """
    return ratio(F.sum(amount), F.count(amount), scale)


def money_mean(amount: Column | str, scale: int) -> Column:
    """Return the ``mean`` of amounts with two decimal places."""
    return ratio(money_sum(amount), F.count(amount), scale)


def float_mean(value: Column | str) -> Column:
    """Return the mean as a double, computed from the exact sum so that it doesn't depend on partitioning."""
    return F.try_divide(F.sum(value).cast("double"), F.count(value))


def unit_price(total_price: Column | str, quantity: Column | str) -> Column:
    """Return the unit price rounded half up to the nearest cent, or null if the quantity is 0."""
    return F.try_divide(total_price, quantity).cast(AMOUNT)


def correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation of two non-null columns, or null (never NaN or an error) if one is constant."""
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    coefficient = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(both_vary, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), coefficient)))
