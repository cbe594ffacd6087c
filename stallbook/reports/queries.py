"""Entry points for reports over the warehouse in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.defaults import HISTORY_START, REPORT_DATE
from stallbook.reports import craftsmen, customers, estimates, fulfilment, products
from stallbook.schemas import FACT, PRODUCT
from stallbook.scratch import new_scratch_path
from stallbook.sources.tables import publish, read_table
from stallbook.sources.warehouse import Warehouse


def customer_spend_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's monthly spend with prior-month, three-month and lifetime spend."""
    return customers.compute_spend_trend(Warehouse.read(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend for customer cohorts defined by first order month."""
    return customers.compute_cohort_retention(Warehouse.read(spark, data_dir))


def customer_lifecycle_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed customers per month."""
    return customers.compute_lifecycle_flows(Warehouse.read(spark, data_dir))


def customer_rfm_scores(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(Warehouse.read(spark, data_dir), report_date)


def top_customers_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top ten customers by spend, with their share of monthly turnover."""
    return customers.get_top_spenders(Warehouse.read(spark, data_dir))


def customer_age_band_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and spend by category and customer age band at order time."""
    return customers.aggregate_spend_by_age_band(Warehouse.read(spark, data_dir))


def craftsman_month_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the seller equivalent of the customer mart, with one row per craftsman and month."""
    report = craftsmen.month_report(Warehouse.read(spark, data_dir))
    return publish(
        report, output or new_scratch_path(spark, "reports"), "craftsman_month_report"
    )


def craftsman_revenue_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank craftsmen by turnover, with cumulative share and ABC classification."""
    return craftsmen.compute_abc_classes(Warehouse.read(spark, data_dir))


def craftsman_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute repeat customers, time to reorder and customer preference counts per craftsman."""
    return craftsmen.compute_loyalty_metrics(Warehouse.read(spark, data_dir))


def craftsman_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each craftsman's PageRank in the customer-craftsman graph."""
    return craftsmen.compute_craftsman_pagerank(read_table(spark, data_dir, FACT))


def platform_revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate turnover and commission by month and category, with subtotals and a grand total."""
    return products.compute_revenue_rollup(Warehouse.read(spark, data_dir))


def category_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most ordered products per category and year."""
    return products.get_bestsellers(Warehouse.read(spark, data_dir))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category pairs that customers buy from in the same month."""
    return products.compute_category_cooccurrence(Warehouse.read(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group products into listings by name and description, and return their price history."""
    product_dim, facts = (read_table(spark, data_dir, spec) for spec in (PRODUCT, FACT))
    return products.build_price_history(product_dim, facts)


def lead_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of order lead time in days, per month and category."""
    return fulfilment.compute_lead_time_distribution(Warehouse.read(spark, data_dir))


def open_order_backlog(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = REPORT_DATE,
) -> DataFrame:
    """Compute the count and value of open orders per day and category."""
    return fulfilment.compute_daily_backlog(Warehouse.read(spark, data_dir), start, end)


def overdue_open_orders(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return open orders older than the 90th percentile lead time of their category."""
    return fulfilment.find_overdue_orders(Warehouse.read(spark, data_dir), report_date)


def approx_active_customers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write monthly sketches and estimate distinct customers per month, per year and overall."""
    sketches = estimates.customer_sketches(Warehouse.read(spark, data_dir))
    published = publish(
        sketches, output or new_scratch_path(spark, "reports"), "customer_sketches"
    )
    return estimates.active_customers(published)


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of price and lead time, per month and overall."""
    return estimates.estimate_order_quantiles(Warehouse.read(spark, data_dir))


def heavy_hitter_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers, craftsmen and products that account for at least 1% of fact rows."""
    return estimates.find_heavy_hitters(read_table(spark, data_dir, FACT))


def order_audit_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible, weighted stratified sample of 20 fact rows per month and status."""
    return estimates.draw_stratified_sample(
        read_table(spark, data_dir, FACT), seed=seed
    )
