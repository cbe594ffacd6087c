"""Reports on customer spend over time. Undated orders are excluded and null prices count as 0.

Windows run over monthly aggregates, not orders, so the number of months bounds partition size.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallbook.functions.dates import (
    age_in_years,
    month_number,
    order_month,
    report_period,
)
from stallbook.functions.money import mean_price, share, total
from stallbook.operators.ordered import running_totals
from stallbook.operators.ranking import top_per_group
from stallbook.schemas import CUSTOMER, MONEY_TOTAL
from stallbook.scratch import materialize, materialize_in_small_tasks
from stallbook.sources.warehouse import Warehouse

# Inclusive minimum and maximum age of each band.
AGE_BANDS = ((0, 24), (25, 34), (35, 44), (45, 54), (55, 64), (65, 110))


def aggregate_customer_months(warehouse: Warehouse) -> DataFrame:
    """Aggregate ``orders`` and ``spend`` by customer and ``month``, keeping customer columns."""
    return warehouse.dated().per_member(
        CUSTOMER, [order_month()], F.count("*").alias("orders"), total().alias("spend")
    )


def compute_spend_trend(warehouse: Warehouse) -> DataFrame:
    """Compute monthly customer spend with previous-month, rolling 3-month and lifetime totals."""
    month_index = month_number("month")
    window = Window.partitionBy("customer_id").orderBy(month_index)

    def sum_spend_between(start: int, end: int) -> Column:
        spend = F.sum("spend").over(window.rangeBetween(start, end))
        return F.coalesce(spend, F.lit(0)).cast(MONEY_TOTAL)

    trend = aggregate_customer_months(warehouse).select(
        "customer_id",
        report_period(),
        "spend",
        sum_spend_between(-1, -1).alias("previous_spend"),
        sum_spend_between(-2, 0).alias("spend_3_months"),
        sum_spend_between(Window.unboundedPreceding, 0).alias("lifetime_spend"),
        (month_index - F.lag(month_index).over(window)).alias("months_since_last"),
    )
    return materialize_in_small_tasks(trend)


def compute_cohort_retention(warehouse: Warehouse) -> DataFrame:
    """Compute active customers, retention and spend by first-order month and month offset."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    offset = month_number("month") - month_number("first_month")
    activity = materialize_in_small_tasks(
        aggregate_customer_months(warehouse)
        .withColumn("first_month", first_month)
        .groupBy("first_month", offset.alias("month_offset"))
        .agg(F.count("*").alias("active_customers"), total("spend").alias("spend"))
    )
    cohort_window = Window.partitionBy("first_month").orderBy("month_offset")
    cohort_size = F.first_value("active_customers").over(cohort_window)
    return activity.select(
        report_period("first_month").alias("cohort"),
        "month_offset",
        cohort_size.alias("cohort_size"),
        "active_customers",
        share(F.col("active_customers"), cohort_size).alias("retention"),
        "spend",
    )


def compute_lifecycle_flows(warehouse: Warehouse) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month.

    A lapsed customer ordered in the previous month but not in the current one.
    """
    window = Window.partitionBy("customer_id").orderBy("month")
    prev_active_month = F.lag("month").over(window)
    next_active_month = F.lead("month").over(window)
    next_month = F.add_months("month", 1)
    customer_months = aggregate_customer_months(warehouse).select(
        "month",
        F.when(prev_active_month.isNull(), "new")
        .when(prev_active_month == F.add_months("month", -1), "retained")
        .otherwise("returning")
        .alias("flow"),
        F.when(~next_active_month.eqNullSafe(next_month), next_month).alias(
            "lapses_in"
        ),
    )
    return materialize_in_small_tasks(
        customer_months.selectExpr(
            "stack(2, month, flow, lapses_in, 'lapsed') AS (month, flow)"
        )
        .where(F.isnotnull("month"))
        .groupBy("month")
        .agg(
            report_period(),
            *(
                F.count_if(F.col("flow") == flow).alias(f"{flow}_customers")
                for flow in ("new", "retained", "returning", "lapsed")
            ),
        )
        .drop("month")
    )


def rfm_values(warehouse: Warehouse, report_date: date) -> DataFrame:
    """Return each customer's recency in days, order count and spend before ``report_date``."""
    customers = warehouse.created_before(report_date).per_member(
        CUSTOMER,
        [],
        F.datediff(F.lit(report_date), F.max("order_created_date")).alias(
            "recency_days"
        ),
        F.count("*").alias("orders"),
        total().alias("spend"),
    )
    return customers.select("customer_id", "recency_days", "orders", "spend")


def compute_rfm_scores(
    warehouse: Warehouse, report_date: date, levels: int = 5
) -> DataFrame:
    """Score each :func:`rfm_values` metric from 1 to ``levels`` by percentile rank.

    The rank is the share of customers with a strictly worse value. Only the lower bound of each
    score is collected to the driver, so customers are scored without a join.
    """
    customers = materialize(rfm_values(warehouse, report_date))
    metrics = {
        "r_score": F.negative("recency_days"),
        "f_score": F.col("orders"),
        "m_score": F.col("spend"),
    }
    value_counts = (
        customers.select(
            *(expr.cast(MONEY_TOTAL).alias(name) for name, expr in metrics.items())
        )
        .unpivot([], None, "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    thresholds = (
        running_totals(value_counts, ["merit"], {"up_to": F.col("count")}, ["name"])
        .groupBy(
            "name",
            F.expr(f"1 + {levels} * (up_to - count) div up_to_total").alias("score"),
        )
        .agg(F.min("merit").alias("lowest"))
        .collect()
    )

    def build_score(name: str) -> Column:
        score = F.lit(1)
        for row in thresholds:
            if row.name == name:
                score = F.greatest(
                    score, F.when(metrics[name] >= row.lowest, row.score)
                )
        return score

    return customers.withColumns({name: build_score(name) for name in metrics})


def get_top_spenders(warehouse: Warehouse, limit: int = 10) -> DataFrame:
    """Return each month's top ``limit`` customers by spend, with their share of its turnover."""
    columns = ["customer_id", "customer_name", "orders", "spend"]
    customer_months = materialize_in_small_tasks(
        aggregate_customer_months(warehouse).select("month", *columns)
    )
    turnover = customer_months.groupBy("month").agg(F.sum("spend").alias("turnover"))
    return materialize_in_small_tasks(
        top_per_group(
            customer_months, ["month"], [F.desc("spend"), "customer_id"], limit
        )
        .join(turnover, "month")
        .select(
            report_period(),
            "position",
            *columns,
            share(F.col("spend"), F.col("turnover")).alias("spend_share"),
        )
    )


def aggregate_spend_by_age_band(warehouse: Warehouse) -> DataFrame:
    """Aggregate orders, customers and spend by age band and product category.

    Age is taken at the order date. Null prices are excluded from spend and average price.
    """
    age = F.col("age")
    bands = (
        F.when(age.between(lower, upper), f"{lower}-{upper}")
        for lower, upper in AGE_BANDS
    )
    return (
        warehouse.dated()
        .orders()
        .withColumn("age", age_in_years("customer_birthday", "order_created_date"))
        .groupBy(F.coalesce(*bands, F.lit("unknown")).alias("age_band"), "product_type")
        .agg(
            F.count("*").alias("orders"),
            F.count_distinct("customer_id").alias("customers"),
            F.sum("product_price").alias("spend"),
            mean_price(F.sum("product_price"), F.count("product_price")).alias(
                "avg_price_order"
            ),
        )
    )
