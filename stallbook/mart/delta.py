"""Change detection for orders whose fact row or dimension members changed since a watermark."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import (
    timestamp_literal,
    lead_days,
    order_month,
    report_period,
)
from stallbook.mart.rows import MEMBER_LOAD_TIME
from stallbook.operators.joins import lookup_join, union_all
from stallbook.schemas import CRAFTSMAN, CUSTOMER, DIMENSIONS, LOAD_TIME, PRODUCT
from stallbook.sources.warehouse import Warehouse

# As a hashed relation, this many ids take about 200 MB.
MAX_BROADCAST_IDS = 4_000_000


def in_delta(mark: date) -> Column:
    """Check if an order or any of its dimension members was loaded after the start of ``mark``."""
    return F.greatest(
        LOAD_TIME, *(spec.load_time for spec in DIMENSIONS)
    ) > timestamp_literal(mark)


def filter_changed_facts(warehouse: Warehouse, mark: date) -> DataFrame:
    """Return facts that were loaded after the start of ``mark`` or reference a member that was.

    Only the ids of changed dimension members are joined, and they are broadcast if there are few
    enough. If no members changed, the scan skips older files.
    """
    after_mark = F.col(LOAD_TIME) > timestamp_literal(mark)
    changed = {
        spec: warehouse.dimensions[spec].where(after_mark).select(spec.id)
        for spec in DIMENSIONS
    }
    names = union_all(
        ids.select(F.lit(spec.name).alias("name")) for spec, ids in changed.items()
    )
    counts = dict(names.groupBy("name").count().collect())

    facts = warehouse.facts
    flag_columns = sorted(counts)
    for spec, ids in changed.items():
        if spec.name in flag_columns:
            ids = ids.withColumn(spec.name, F.lit(True))
            ids = F.broadcast(ids) if sum(counts.values()) <= MAX_BROADCAST_IDS else ids
            facts = lookup_join(facts, ids, [spec.id], "left")
    return facts.where(F.coalesce(*flag_columns, after_mark)).drop(*flag_columns)


def get_delta_orders(warehouse: Warehouse, mark: date) -> DataFrame:
    """Return the orders that satisfy :func:`in_delta`.

    That predicate spans four tables, so Spark would join all facts to all dimensions to evaluate
    it. Instead, facts are filtered by id first and only the matches are joined to the dimensions.
    """
    return Warehouse(
        filter_changed_facts(warehouse, mark), warehouse.dimensions
    ).orders()


def get_candidate_customer_ids(warehouse: Warehouse, mark: date) -> DataFrame:
    """Return a superset of the customer ids in the delta, avoiding any wide join."""
    return (
        filter_changed_facts(warehouse.superset(), mark).select(CUSTOMER.id).distinct()
    )


def get_changed_orders(warehouse: Warehouse, mark: date) -> DataFrame:
    """Return one row per changed order, with the mart's input columns and all four load times."""
    return get_delta_orders(warehouse, mark).select(
        "order_id",
        *(column for column in CUSTOMER.columns if column != LOAD_TIME),
        "craftsman_id",
        "product_id",
        "product_price",
        "product_type",
        lead_days().alias("diff_order_date"),
        "order_status",
        report_period("order_created_date"),
        F.col(LOAD_TIME).alias("order_load_dttm"),
        CUSTOMER.load_time,
        CRAFTSMAN.load_time,
        F.col(PRODUCT.load_time).alias("products_load_dttm"),
    )


def get_changed_customers(warehouse: Warehouse, mark: date) -> DataFrame:
    """Aggregate the delta by customer into ``delta_orders`` and the latest member load time."""
    member_load_time = F.greatest(*(spec.load_time for spec in DIMENSIONS))
    return (
        get_delta_orders(warehouse, mark)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("delta_orders"),
            F.max(member_load_time).alias(MEMBER_LOAD_TIME),
        )
    )


def mart_row_counts(mart: DataFrame) -> DataFrame:
    """Count the rows in ``mart`` for each customer, as ``mart_rows``."""
    return mart.groupBy("customer_id").agg(F.count("*").alias("mart_rows"))


def plan_customer_refresh(
    warehouse: Warehouse, mart: DataFrame, mark: date
) -> DataFrame:
    """Classify each changed customer as new or existing in ``mart``, with order history counts."""
    customers = (
        warehouse.orders()
        .groupBy("customer_id", order_month())
        .agg(F.count_if(in_delta(mark)).alias("changed"), F.count("*").alias("orders"))
        .groupBy("customer_id")
        .agg(
            F.sum("changed").alias("delta_orders"),
            F.sum("orders").alias("history_orders"),
            F.count("month").alias("history_periods"),
        )
        .where(F.col("delta_orders") > 0)
    )
    return customers.join(mart_row_counts(mart), "customer_id", "left").select(
        "customer_id",
        F.when(F.isnull("mart_rows"), "new").otherwise("existing").alias("route"),
        F.coalesce("mart_rows", F.lit(0)).alias("mart_rows"),
        "delta_orders",
        "history_orders",
        "history_periods",
    )
