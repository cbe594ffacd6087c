"""Monetary calculations using exact decimals. Half cents round away from zero."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from stallbook.schemas import MONEY, MONEY_TOTAL

# The platform's commission on every order.
PLATFORM_RATE = Decimal("0.1")


def total(amount: Column | str = "product_price") -> Column:
    """Return an aggregate that sums ``amount``, treating nulls as 0."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL)


def mean_price(turnover: Column, priced_order_count: Column) -> Column:
    """Return the mean price, rounded once; ``avg`` would first round to six decimal places."""
    return F.try_divide(turnover, priced_order_count).cast(MONEY)


def platform_revenue(turnover: Column) -> Column:
    """Return the platform's commission on ``turnover``."""
    return (turnover * F.lit(PLATFORM_RATE)).cast(MONEY_TOTAL)


def share(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
