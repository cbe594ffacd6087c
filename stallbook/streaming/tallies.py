"""Streaming aggregates. Each micro-batch is pre-aggregated, then merged into the stored totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stallbook.functions.dates import report_period
from stallbook.functions.money import platform_revenue, total
from stallbook.functions.status import progress, status_conditions
from stallbook.operators.intervals import merge_close_ranges
from stallbook.operators.merge import ACTION, UPDATED, build_replacement_changes
from stallbook.operators.ranking import max_row_per_key
from stallbook.schemas import (
    BIGINT,
    DATE,
    MONEY_TOTAL,
    STATUS_COUNTS,
    TEXT,
    TableSpec,
    optional,
    required,
)
from stallbook.scratch import staged
from stallbook.streaming.runner import StreamRunner

MONTHLY_STATUS_COUNTS = TableSpec(
    "monthly_status_counts",
    optional(report_period=TEXT)
    + required(count_order=BIGINT, **dict.fromkeys(STATUS_COUNTS, BIGINT)),
)
DAILY_REVENUE = TableSpec(
    "daily_revenue",
    required(order_created_date=DATE)
    + optional(product_type=TEXT)
    + required(orders=BIGINT, turnover=MONEY_TOTAL, platform_money=MONEY_TOTAL),
)
ORDER_BURSTS = TableSpec(
    "order_bursts",
    required(customer_id=BIGINT, first_date=DATE, last_date=DATE, orders=BIGINT),
    merge_key=("customer_id",),
)
_CURRENT_STATES = TableSpec(
    "current_order_states",
    required(order_id=BIGINT, progress=BIGINT)
    + optional(order_created_date=DATE, order_status=TEXT),
    merge_key=("order_id",),
)
TABLES = (MONTHLY_STATUS_COUNTS, DAILY_REVENUE, ORDER_BURSTS, _CURRENT_STATES)


def count_statuses(runner: StreamRunner, orders_df: DataFrame) -> StreamingQuery:
    """Count orders by month and current status (the most advanced status seen for each order).

    On a state transition, the old state's counts are decremented and the new state's incremented.
    """
    states_table = runner.table(_CURRENT_STATES)
    counts_table = runner.table(MONTHLY_STATUS_COUNTS)
    ranking_columns = _CURRENT_STATES.attributes

    def get_most_advanced_states(batch_df: DataFrame) -> DataFrame:
        ranked_df = batch_df.where(F.isnotnull("order_id")).withColumn(
            "progress", progress()
        )
        return max_row_per_key(ranked_df, ["order_id"], ranking_columns)

    def nest_state(df: DataFrame, alias: str) -> DataFrame:
        return df.select("order_id", F.struct(*ranking_columns).alias(alias))

    def update_counts(incoming_df: DataFrame, batch_tag: str) -> None:
        existing_df = states_table.read().join(incoming_df, "order_id", "left_semi")
        joined_df = nest_state(incoming_df, "new").join(
            nest_state(existing_df, "old"), "order_id", "left"
        )
        with staged(joined_df.where("old IS NULL OR new > old")) as transitions_df:
            # Write the counts first: once states are merged, a replay cannot detect the transitions.
            counts_table.replace(
                _apply_status_deltas(counts_table.read(), transitions_df), batch_tag
            )
            states_table.merge(
                transitions_df.select(
                    "order_id", "new.*", F.lit(UPDATED).alias(ACTION)
                ),
                batch_tag,
            )

    status_events_df = orders_df.select(
        "order_id", "order_created_date", "order_status"
    )
    return runner.start(
        "statuses", status_events_df, update_counts, get_most_advanced_states
    )


def _apply_status_deltas(counts_df: DataFrame, transitions_df: DataFrame) -> DataFrame:
    conditions = {"count_order": F.lit(True), **status_conditions()}
    deltas_df = (
        transitions_df.selectExpr("stack(2, new, 1L, old, -1L) AS (state, step)")
        .where(F.isnotnull("state"))
        .select("state.*", "step")
        .select(
            report_period("order_created_date"),
            *(
                F.when(condition, F.col("step")).otherwise(0).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )
    return (
        counts_df.unionByName(deltas_df)
        .groupBy("report_period")
        .agg(*(F.sum(name).alias(name) for name in conditions))
        .where(F.col("count_order") > 0)
    )


def aggregate_daily_revenue(
    runner: StreamRunner, facts_df: DataFrame, products_df: DataFrame
) -> StreamingQuery:
    """Maintain order count, turnover and commission by order creation date and product type.

    Facts are aggregated by product and day before the join, so popular products do not cause skew.
    """
    revenue_table = runner.table(DAILY_REVENUE)
    group_keys = ["order_created_date", "product_type"]

    def aggregate_totals(df: DataFrame, amount: Column) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            F.sum("orders").alias("orders"),
            total(amount).alias("turnover"),
            platform_revenue(total(amount)).alias("platform_money"),
        )

    def compute_batch_revenue(batch_df: DataFrame) -> DataFrame:
        sales_df = (
            batch_df.where(F.isnotnull("order_created_date"))
            .groupBy("product_id", "order_created_date")
            .agg(F.count("*").alias("orders"))
        )
        return aggregate_totals(
            sales_df.join(products_df, "product_id"),
            F.col("orders") * F.col("product_price"),
        )

    def update_totals(incoming_df: DataFrame, batch_tag: str) -> None:
        revenue_table.replace(
            aggregate_totals(
                revenue_table.read().unionByName(incoming_df), F.col("turnover")
            ),
            batch_tag,
        )

    return runner.start(
        "revenue",
        facts_df.select("product_id", "order_created_date"),
        update_totals,
        compute_batch_revenue,
    )


def sessionize_orders(
    runner: StreamRunner, facts_df: DataFrame, max_gap_days: int = 7
) -> StreamingQuery:
    """Group each customer's orders into sessions separated by gaps of more than ``max_gap_days``.

    A late-arriving fact can merge two sessions. Without a watermark, Spark's session windows only
    support this by rewriting every session in each batch. This job recomputes sessions only for
    the customers in the batch.
    """
    sessions_table = runner.table(ORDER_BURSTS)

    def count_daily_orders(batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy(
                "customer_id", F.col("order_created_date").alias("first_date")
            )
            .agg(F.count("*").alias("orders"))
            .withColumn("last_date", F.col("first_date"))
        )

    def update_sessions(daily_counts_df: DataFrame, batch_tag: str) -> None:
        customer_ids_df = daily_counts_df.select("customer_id").distinct()
        existing_df = sessions_table.read().join(
            customer_ids_df, "customer_id", "left_semi"
        )
        merged_df = merge_close_ranges(
            existing_df.unionByName(daily_counts_df),
            "customer_id",
            max_gap_days,
            F.sum("orders").alias("orders"),
        )
        sessions_table.merge(
            build_replacement_changes(customer_ids_df, merged_df), batch_tag
        )

    order_dates_df = facts_df.select("customer_id", "order_created_date").dropna()
    return runner.start("bursts", order_dates_df, update_sessions, count_daily_orders)
