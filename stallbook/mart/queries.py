"""Predefined mart queries over the warehouse in ``data_dir``."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.defaults import BACKFILL_DATES, LAST_WATERMARK, REFRESH_DATE
from stallbook.functions.dates import report_period
from stallbook.mart.delta import get_changed_customers, get_changed_orders
from stallbook.mart.favourites import favourites_with_ties, monthly_top_categories
from stallbook.mart.refresh import rebuild_mart, rebuild_mart_if_valid
from stallbook.mart.replay import replay_refreshes
from stallbook.mart.rows import MEMBER_LOAD_TIME, monthly_metrics
from stallbook.mart.store import MartStore
from stallbook.schemas import CUSTOMER, FACT
from stallbook.scratch import materialize_in_small_tasks, new_scratch_path
from stallbook.sources.warehouse import Warehouse


def _build_mart_store(
    spark: SparkSession, data_dir: str, output: str | None, run_date: date
) -> MartStore:
    warehouse = Warehouse.read(spark, data_dir)
    mart = MartStore(spark, output or new_scratch_path(spark, "mart"))
    mart.set_up()
    rebuild_mart(warehouse, mart, run_date)
    return mart


def mart_full_rebuild(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = REFRESH_DATE,
) -> DataFrame:
    """Recreate the mart and its load log, run a full load, and return the mart."""
    return _build_mart_store(spark, data_dir, output, run_date).rows.read()


def mart_quarantine(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = REFRESH_DATE,
) -> DataFrame:
    """Rebuild the mart and return the quarantined rows with the constraints they violate."""
    return _build_mart_store(spark, data_dir, output, run_date).quarantine.read()


def mart_constraint_violations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = REFRESH_DATE,
) -> DataFrame:
    """Publish the mart only if no row violates a constraint; return violation counts per rule."""
    mart = MartStore(spark, output or new_scratch_path(spark, "mart"))
    return rebuild_mart_if_valid(Warehouse.read(spark, data_dir), mart, run_date)


def mart_refresh_sequence(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_dates: Sequence[date] = BACKFILL_DATES,
) -> DataFrame:
    """Backfill the mart with one refresh per run date and return a summary of each run."""
    mart = MartStore(spark, output or new_scratch_path(spark, "mart"))
    return replay_refreshes(Warehouse.read(spark, data_dir), mart, run_dates)


def customer_month_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unvalidated mart metrics per customer and period, excluding personal data."""
    warehouse = Warehouse.read(spark, data_dir)
    return materialize_in_small_tasks(
        monthly_metrics(warehouse, CUSTOMER)
        .join(warehouse.dimensions[CUSTOMER], CUSTOMER.id, "left_semi")
        .withColumnRenamed("turnover", "customer_money_spend")
        .select("*", report_period())
        .drop("month", MEMBER_LOAD_TIME)
    )


def delta_orders(
    spark: SparkSession, data_dir: str, watermark: date = LAST_WATERMARK
) -> DataFrame:
    """Return orders whose fact or dimension rows changed since the start of ``watermark``."""
    return get_changed_orders(Warehouse.read(spark, data_dir), watermark)


def affected_customer_history(
    spark: SparkSession, data_dir: str, watermark: date = LAST_WATERMARK
) -> DataFrame:
    """Return all orders of customers changed since ``watermark``, which a refresh must aggregate."""
    warehouse = Warehouse.read(spark, data_dir)
    history = warehouse.of_customers(get_changed_customers(warehouse, watermark))
    return history.orders(without=CUSTOMER).select(
        *FACT.columns, "product_type", "product_price"
    )


def customer_favourites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most ordered category and craftsman, with tie counts."""
    return favourites_with_ties(Warehouse.read(spark, data_dir))


def top_product_category_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's most ordered category per month, with the previous top category."""
    return monthly_top_categories(Warehouse.read(spark, data_dir))
