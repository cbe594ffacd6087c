"""Order fulfilment reports: lead times, backlog and overdue orders.

Lead times are whole days, so a group of any size can be pre-aggregated into a small histogram
that still yields exact percentiles.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import lead_days, order_month, report_period
from stallbook.functions.money import total
from stallbook.functions.status import UNFINISHED
from stallbook.operators.joins import lookup_join
from stallbook.schemas import MONEY_TOTAL
from stallbook.scratch import materialize
from stallbook.sources.warehouse import Warehouse

PERCENTILES = (50, 90, 99)


def compute_lead_time_distribution(warehouse: Warehouse) -> DataFrame:
    """Compute interpolated lead time percentiles and the maximum per month and category."""
    histogram = (
        warehouse.dated()
        .orders()
        .groupBy(order_month(), "product_type", lead_days().alias("days"))
        .agg(
            F.count("*").alias("orders"),
            F.count("order_completion_date").alias("completed"),
        )
    )
    percentiles = F.percentile(
        "days", [percent / 100 for percent in PERCENTILES], F.col("orders")
    )
    metrics = {
        "orders": F.sum("orders"),
        "completed_orders": F.sum("completed"),
        **{
            f"p{percent}_days": percentiles[index].cast("decimal(12,2)")
            for index, percent in enumerate(PERCENTILES)
        },
        "max_days": F.max("days"),
    }
    return (
        histogram.groupBy("month", "product_type")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select(report_period(), "product_type", *metrics)
    )


def compute_daily_backlog(warehouse: Warehouse, start: date, end: date) -> DataFrame:
    """Compute the daily count and value of open orders per category over ``[start, end)``.

    Each order emits a +1 delta on its creation date and a -1 delta on its completion date. A
    running total of the deltas gives the backlog without exploding each order into daily rows.
    """
    open_date = F.greatest("order_created_date", F.lit(start))
    close_date = F.least("order_completion_date", F.lit(end))

    def make_delta(day: Column, sign: int) -> Column:
        return F.struct(day.alias("day"), F.lit(sign).alias("sign"))

    daily_deltas = (
        warehouse.dated()
        .where(open_date < close_date)
        .orders()
        .select(
            "*", F.inline(F.array(make_delta(open_date, 1), make_delta(close_date, -1)))
        )
        .groupBy("product_type", "day")
        .agg(
            F.sum("sign").alias("orders"),
            total(F.col("sign") * F.col("product_price")).alias("value"),
        )
    )
    category_window = Window.partitionBy("product_type").orderBy("day")
    balances = daily_deltas.withColumns(
        {
            "last_day": F.date_sub(F.lead("day").over(category_window), 1),
            "open_orders": F.sum("orders").over(category_window),
            "open_value": F.sum("value").over(category_window).cast(MONEY_TOTAL),
        }
    )
    return balances.where(F.col("open_orders") > 0).select(
        F.explode(F.sequence("day", "last_day")).alias("backlog_date"),
        "product_type",
        "open_orders",
        "open_value",
    )


def find_overdue_orders(
    warehouse: Warehouse, report_date: date, percent: int = 90
) -> DataFrame:
    """Return open orders older than the ``percent``-th percentile lead time of their category."""
    histogram = (
        warehouse.where(lead_days() >= 0)
        .orders()
        .groupBy("product_type", lead_days().alias("days"))
        .count()
    )
    window = Window.partitionBy("product_type")
    cumulative = F.sum("count").over(window.orderBy("days"))
    completed = F.sum("count").over(window)
    thresholds = materialize(
        histogram.withColumn("enough", 100 * cumulative >= percent * completed)
        .where("enough")
        .groupBy("product_type")
        .agg(F.min("days").alias("limit_days"))
    )
    open_orders = warehouse.where(F.col("order_status").isin(UNFINISHED)).orders()
    return (
        lookup_join(open_orders, thresholds, ["product_type"])
        .select(
            "order_id",
            "craftsman_id",
            "customer_id",
            "product_type",
            "order_status",
            F.datediff(F.lit(report_date), "order_created_date").alias("age_days"),
            "limit_days",
        )
        .where(F.col("age_days") > F.col("limit_days"))
    )
