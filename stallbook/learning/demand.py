"""Forecast daily orders per category as a recent level times weekly and annual seasonal factors.

Both factors are pooled across categories, since a single category has too few orders to estimate
them. A year is treated as 52 weeks so that year-over-year comparisons align by weekday.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.scratch import materialize
from stallbook.sources.warehouse import Warehouse

_WEEKS_PER_YEAR = 52
# A category's level is its mean daily order count over this many weeks before the forecast starts.
_LEVEL_WEEKS = 8
# Pseudocount that shrinks the seasonal factors toward 1 when history is sparse.
_PRIOR_ORDERS = 10


def _seasonal_factors(history: DataFrame, horizon_days: int) -> np.ndarray:
    """Return the seasonal multiplier of the level for each day in the forecast horizon."""
    # Week 0 is the first week of the level window, in the current year or an earlier one.
    day_of_year = F.pmod(F.col("day") + 7 * _LEVEL_WEEKS, F.lit(7 * _WEEKS_PER_YEAR))
    year_start = F.col("day") - day_of_year
    first_day = history.agg(F.min("day")).scalar()
    in_full_past_year = year_start.between(first_day, -7 * _WEEKS_PER_YEAR)

    weekday_counts = np.full(7, float(_PRIOR_ORDERS))
    week_counts = np.full(_WEEKS_PER_YEAR, float(_PRIOR_ORDERS))
    day_of_year_totals = (
        history.withColumn(
            "past_orders", F.when(in_full_past_year, F.col("orders")).otherwise(0)
        )
        .groupBy(day_of_year)
        .sum("orders", "past_orders")
    )
    for day, orders, past_orders in day_of_year_totals.collect():
        weekday_counts[day % 7] += orders
        week_counts[day // 7] += past_orders

    offsets = np.arange(horizon_days)
    weekday_factors = weekday_counts[offsets % 7] / weekday_counts.mean()
    annual_factors = (
        week_counts[_LEVEL_WEEKS + offsets // 7] / week_counts[:_LEVEL_WEEKS].mean()
    )
    return weekday_factors * annual_factors


def forecast_demand(warehouse: Warehouse, start: date, end: date) -> DataFrame:
    """Return forecast and actual daily orders per category from ``start`` to ``end`` (exclusive).

    The forecast uses only orders created before ``start`` and covers only their categories.
    """
    horizon_days = (end - start).days
    max_horizon_days = 7 * (_WEEKS_PER_YEAR - _LEVEL_WEEKS)
    if not 0 < horizon_days <= max_horizon_days:
        raise ValueError(f"a forecast covers 1 to {max_horizon_days} days")
    daily_counts = materialize(
        warehouse.created_before(end)
        .orders()
        .where(F.isnotnull("product_type"))
        .groupBy(
            "product_type", F.datediff("order_created_date", F.lit(start)).alias("day")
        )
        .agg(F.count("*").alias("orders"))
    )
    history = daily_counts.where(F.col("day") < 0)
    recent_orders = F.when(
        F.col("day") >= -7 * _LEVEL_WEEKS, F.col("orders")
    ).otherwise(0)
    return (
        history.groupBy("product_type")
        .agg((F.sum(recent_orders) / (7 * _LEVEL_WEEKS)).alias("level"))
        .select(
            "*",
            F.posexplode(F.lit(_seasonal_factors(history, horizon_days))).alias(
                "day", "scale"
            ),
        )
        .join(daily_counts, ["product_type", "day"], "left")
        .select(
            "product_type",
            F.date_add(F.lit(start), "day").alias("forecast_date"),
            F.coalesce("orders", F.lit(0)).alias("actual_orders"),
            (F.col("level") * F.col("scale")).alias("forecast_orders"),
        )
    )
