"""Entry points for data quality checks on the extracts and warehouse in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stallbook.defaults import REPORT_DATE
from stallbook.quality import extracts, feed, preview, stored
from stallbook.schemas import CRAFTSMAN, CUSTOMER, FACT, PRODUCT
from stallbook.scratch import new_scratch_path
from stallbook.sources.feeds import (
    SOURCES_WITH_LOOKUPS,
    read_extracts,
    union_sources,
    build_unified_feed,
)
from stallbook.sources.tables import publish, read_table
from stallbook.sources.warehouse import Warehouse, read_dimensions


def _read_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_sources(read_extracts(spark, data_dir))


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, distinct values, padding and length for every column of the eight extracts."""
    return extracts.profile_columns(read_extracts(spark, data_dir))


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source's row counts across joins, deduplication, rejection and fact keys."""
    return extracts.reconcile_row_counts(read_extracts(spark, data_dir))


def feed_orphan_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine the order rows whose product, craftsman or customer is missing from a lookup."""
    orphans = extracts.orphan_orders(
        read_extracts(spark, data_dir, SOURCES_WITH_LOOKUPS)
    )
    return publish(
        orphans, output or new_scratch_path(spark, "quality"), "orphan_orders"
    )


def lookup_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate lookup keys and the number of order rows that would fan out on them."""
    return extracts.find_duplicate_lookup_keys(
        read_extracts(spark, data_dir, SOURCES_WITH_LOOKUPS)
    )


def distinct_craftsmen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct craftsman records across all sources."""
    return feed.get_member_versions(_read_source_rows(spark, data_dir), CRAFTSMAN)


def distinct_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct product records across all sources."""
    return feed.get_member_versions(_read_source_rows(spark, data_dir), PRODUCT)


def distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct customer records across all sources."""
    return feed.get_member_versions(_read_source_rows(spark, data_dir), CUSTOMER)


def dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return business keys with conflicting addresses, birthdays or categories in the feed."""
    return feed.find_conflicting_members(
        build_unified_feed(read_extracts(spark, data_dir))
    )


def fact_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact keys shared by multiple feed rows, with the state kept after deduplication."""
    return feed.find_fact_key_collisions(
        build_unified_feed(read_extracts(spark, data_dir))
    )


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders, and those with conflicting states, for each combination of sources."""
    return feed.compute_source_overlap(_read_source_rows(spark, data_dir))


def source_id_crosswalk(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the crosswalk from source system member ids to warehouse surrogate keys."""
    crosswalk = preview.build_id_crosswalk(
        _read_source_rows(spark, data_dir), read_dimensions(spark, data_dir)
    )
    return publish(
        crosswalk, output or new_scratch_path(spark, "quality"), "source_id_crosswalk"
    )


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the order status transitions in the pending load, including regressions."""
    warehouse = Warehouse.read(spark, data_dir)
    return preview.count_status_transitions(
        _read_source_rows(spark, data_dir), warehouse
    )


def late_arriving_orders(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return the months before ``report_date`` that late-arriving orders would restate."""
    warehouse = Warehouse.read(spark, data_dir)
    return preview.late_orders(
        _read_source_rows(spark, data_dir), warehouse, report_date
    )


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows with missing members, duplicate or incomplete keys, or invalid states."""
    return stored.audit_integrity(Warehouse.read(spark, data_dir))


def product_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price outliers in each product category, with the spend they account for."""
    products, facts = (read_table(spark, data_dir, spec) for spec in (PRODUCT, FACT))
    return stored.find_price_outliers(products, facts)
