"""Dry-run checks that preview the effect of a pending load without modifying the warehouse."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import order_month, report_period
from stallbook.functions.keys import complete
from stallbook.functions.money import total
from stallbook.operators.joins import lookup_join, match_stored
from stallbook.operators.ranking import max_row_per_key
from stallbook.plans.members import resolve_surrogate_keys
from stallbook.schemas import CUSTOMER, DIMENSIONS, FACT, ORDER_KEY
from stallbook.scratch import materialize
from stallbook.sources.feeds import accepted
from stallbook.sources.warehouse import Dimensions, Warehouse


def _split_matched_and_new(
    feed: DataFrame, warehouse: Warehouse
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate orders and split them into matched (one row per ``stored`` fact) and new."""
    deduplicated = max_row_per_key(accepted(feed), ORDER_KEY, FACT.attributes)
    key = FACT.business_key
    columns = [*FACT.business_key, *FACT.attributes]
    resolved = resolve_surrogate_keys(deduplicated, warehouse.dimensions)
    staged = materialize(
        resolved.select(*columns, *CUSTOMER.business_key, "product_price")
    )
    matched, new = match_stored(
        staged.where(complete(key)), warehouse.facts.select(*columns), key
    )
    return matched, new.unionByName(staged.where(~complete(key)))


def count_status_transitions(feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Count orders by stored and incoming status, including new orders."""
    matched, new = _split_matched_and_new(feed, warehouse)
    is_new = F.isnull("stored")
    same_completion = F.equal_null(
        "stored.order_completion_date", "order_completion_date"
    )
    return (
        matched.unionByName(new, allowMissingColumns=True)
        .groupBy(
            is_new.alias("is_new"),
            F.col("stored.order_status").alias("old_status"),
            F.col("order_status").alias("new_status"),
        )
        .agg(
            F.count("*").alias("orders"),
            F.count_if(~is_new & ~same_completion).alias("completion_changed"),
        )
    )


def late_orders(
    feed: DataFrame, warehouse: Warehouse, reported_until: date
) -> DataFrame:
    """Aggregate by month the orders created before ``reported_until`` but not yet loaded."""
    _, new = _split_matched_and_new(
        feed.where(F.col("order_created_date") < reported_until), warehouse
    )
    late_totals = new.groupBy(order_month()).agg(
        F.count("*").alias("late_orders"),
        total().alias("late_spend"),
        F.count_distinct(*CUSTOMER.business_key).alias("late_customers"),
    )
    return late_totals.join(
        warehouse.facts.groupBy(order_month()).count(), "month", "left"
    ).select(
        report_period(),
        "late_orders",
        "late_spend",
        "late_customers",
        F.coalesce("count", F.lit(0)).alias("stored_orders"),
    )


def build_id_crosswalk(source_rows: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Map source system ids to warehouse surrogate keys. Requires a ``source`` column.

    A source id is ``ambiguous`` if it maps to more than one stored member.
    """
    id_structs = (
        F.struct(
            F.lit(spec.member).alias("dimension"),
            F.col(f"source_{spec.id}").alias("source_id"),
            F.col(spec.id).alias("warehouse_id"),
        )
        for spec in DIMENSIONS
    )
    key = ["source", "dimension", "source_id"]
    crosswalk = materialize(
        resolve_surrogate_keys(source_rows.distinct(), dimensions)
        .select("source", F.inline(F.array(*id_structs)))
        .where(F.isnotnull("source_id"))
        .groupBy(*key, "warehouse_id")
        .agg(F.count("*").alias("feed_rows"))
    )
    ambiguity_flags = crosswalk.groupBy(*key).agg(
        (F.count("warehouse_id") > 1).alias("ambiguous")
    )
    return lookup_join(crosswalk, ambiguity_flags, key)
