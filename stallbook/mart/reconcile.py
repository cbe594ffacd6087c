"""Reconcile a published mart against the warehouse and the output of the legacy SQL refresh.

The legacy refresh joined its per-category and per-craftsman counts to the monthly metrics without
reducing them to one row, and joined the history to a customer list containing duplicates. The two
``legacy_`` reports help a migrating team explain the resulting discrepancies.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import order_month, report_period
from stallbook.functions.money import total
from stallbook.mart.delta import get_delta_orders, mart_row_counts
from stallbook.mart.rows import preference_counts
from stallbook.operators.joins import lookup_join
from stallbook.schemas import CUSTOMER, MONEY_TOTAL
from stallbook.scratch import materialize
from stallbook.sources.warehouse import Warehouse


def month_totals(warehouse: Warehouse) -> DataFrame:
    """Return order count and spend per customer and period; null prices count as 0."""
    totals = warehouse.dated().per_member(
        CUSTOMER,
        [order_month()],
        F.count("*").alias("count_order"),
        total().alias("customer_money_spend"),
    )
    return totals.select(
        "customer_id", report_period(), "count_order", "customer_money_spend"
    )


def drift(warehouse: Warehouse, mart_df: DataFrame) -> DataFrame:
    """Return the warehouse's customer months that are 'missing' or 'stale' in ``mart_df``."""
    join_keys = ["customer_id", "report_period"]

    def select_metrics(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            *join_keys,
            F.col("count_order").alias(f"{prefix}_orders"),
            F.col("customer_money_spend").cast(MONEY_TOTAL).alias(f"{prefix}_spend"),
        )

    mart_cols = ["mart_orders", "mart_spend"]
    warehouse_cols = ["warehouse_orders", "warehouse_spend"]
    drift_type = F.when(F.isnull("mart_orders"), "missing").otherwise("stale")
    return (
        select_metrics(month_totals(warehouse), "warehouse")
        .join(select_metrics(mart_df, "mart"), join_keys, "left")
        .where(F.struct(*mart_cols) != F.struct(*warehouse_cols))
        .select(*join_keys, drift_type.alias("drift"), *mart_cols, *warehouse_cols)
    )


def legacy_inserts(
    warehouse: Warehouse, mart_df: DataFrame, watermark: date
) -> DataFrame:
    """Return the rows the legacy refresh inserts for customers not yet in ``mart_df``.

    Each period's metrics are repeated for every category and craftsman in the customer's delta.
    Periods and categories have low cardinality, so they are collected into arrays and joined to
    the customer's craftsmen, which can be numerous and stay distributed across the cluster.
    """
    delta_totals = materialize(
        lookup_join(
            get_delta_orders(warehouse, watermark),
            mart_row_counts(mart_df),
            ["customer_id"],
            "left_anti",
        )
        .groupBy("customer_id", order_month(), "product_type", "craftsman_id")
        .agg(F.count("*").alias("orders"), F.sum("product_price").alias("spend"))
    )
    # Wrap categories in a struct because collect_set drops nulls.
    monthly_df = delta_totals.groupBy("customer_id", report_period()).agg(
        F.sum("orders").alias("count_order"),
        F.sum("spend").cast(MONEY_TOTAL).alias("customer_money_spend"),
        F.collect_set(F.struct("product_type")).alias("types"),
    )
    metric_cols = ["count_order", "customer_money_spend"]
    customers = monthly_df.groupBy("customer_id").agg(
        F.collect_list(F.struct("report_period", *metric_cols)).alias("periods"),
        F.array_distinct(F.flatten(F.collect_list("types"))).alias("types"),
    )
    return (
        lookup_join(
            delta_totals.select("customer_id", "craftsman_id").distinct(),
            customers,
            ["customer_id"],
        )
        .select("*", F.inline("periods"))
        .select("*", F.inline("types"))
        .select(
            "customer_id",
            "report_period",
            F.col("product_type").alias("top_product_category"),
            F.col("craftsman_id").alias("top_craftsman"),
            *metric_cols,
        )
    )


def legacy_updates(
    warehouse: Warehouse, mart_df: DataFrame, watermark: date
) -> DataFrame:
    """Report how the legacy refresh inflates monthly metrics for changed customers in ``mart_df``.

    It counts each order once per delta order and mart row of its customer (``inflation``), and
    emits the result once per category and craftsman (``candidate_rows``). Both fan-out factors are
    computed here without generating the duplicate rows.
    """
    is_craftsman = F.isnotnull("craftsman_id")
    fanout_factors = (
        preference_counts(get_delta_orders(warehouse, watermark))
        .groupBy("customer_id")
        .agg(
            F.sum(F.when(is_craftsman, F.col("orders"))).alias("delta_orders"),
            (F.count_if(is_craftsman) * F.count_if(~is_craftsman)).alias(
                "candidate_rows"
            ),
        )
        .join(mart_row_counts(mart_df), "customer_id")
    )
    monthly_df = (
        warehouse.orders(without=CUSTOMER)
        .groupBy("customer_id", order_month())
        .agg(
            F.count("*").alias("true_orders"),
            F.sum("product_price").alias("true_spend"),
        )
    )
    return inflate_legacy_metrics(monthly_df.join(fanout_factors, "customer_id"))


def inflate_legacy_metrics(monthly_df: DataFrame) -> DataFrame:
    """Compute the legacy monthly metrics, which grow quadratically and can overflow a bigint."""
    inflation = F.col("delta_orders") * F.col("mart_rows")
    return monthly_df.select(
        "customer_id",
        report_period(),
        inflation.alias("inflation"),
        "true_orders",
        "true_spend",
        (F.col("true_orders").cast("decimal(38,0)") * inflation).alias("count_order"),
        (F.col("true_spend") * inflation)
        .cast("decimal(38,2)")
        .alias("customer_money_spend"),
        "candidate_rows",
    )


def with_bigint_counts(updates: DataFrame) -> DataFrame:
    """Cast ``count_order`` from :func:`legacy_updates` to the mart's bigint, raising on overflow."""
    overflow_error = F.raise_error(
        F.format_string("count_order %s outgrows a bigint", "count_order")
    )
    bigint_count = F.col("count_order").try_cast("long")
    return updates.withColumn("count_order", F.coalesce(bigint_count, overflow_error))
