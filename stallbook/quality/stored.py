"""Data quality checks for the stored warehouse: keys, referential integrity and price outliers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import lead_days
from stallbook.functions.keys import complete
from stallbook.functions.status import DONE, progress
from stallbook.operators.joins import lookup_join, union_all
from stallbook.operators.ordered import exact_median
from stallbook.schemas import DIMENSIONS, FACT, MONEY_TOTAL, Dimension
from stallbook.scratch import materialize, materialize_in_small_tasks
from stallbook.sources.warehouse import Warehouse, get_referenced_ids

_MEDIAN_TYPE = "decimal(19,4)"


def _count_violations(
    table_name: str, df: DataFrame, key: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Count the rows that violate each of ``rules``, and duplicates of a complete ``key``."""
    key_counts = df.groupBy(*key).agg(
        F.count("*").alias("rows"),
        *(F.count_if(cond).alias(rule) for rule, cond in rules.items()),
    )
    violation_counts = {rule: F.col(rule) for rule in rules}
    violation_counts["repeated_key"] = F.when(complete(key), F.col("rows") - 1)
    findings = (
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(rule).alias("rule"),
            F.coalesce(F.sum(count), F.lit(0)).alias("bad_rows"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("total_rows"),
        )
        for rule, count in violation_counts.items()
    )
    return key_counts.agg(F.array(*findings).alias("findings")).select(
        F.inline("findings")
    )


def _audit_dimension(
    warehouse: Warehouse, spec: Dimension, used_ids: DataFrame
) -> DataFrame:
    rules = {"incomplete_key": ~complete(spec.business_key), "unused": F.isnull("used")}
    df = warehouse.dimensions[spec].join(
        used_ids.withColumn("used", F.lit(True)), spec.id, "left"
    )
    return _count_violations(spec.name, df, spec.business_key, rules)


def _audit_facts(warehouse: Warehouse) -> DataFrame:
    facts = warehouse.facts
    for spec in DIMENSIONS:
        member_ids = warehouse.dimensions[spec].select(
            spec.id, F.lit(True).alias(spec.name)
        )
        facts = lookup_join(facts, member_ids, [spec.id], "left")
    rules = {
        "orphan": ~complete([spec.name for spec in DIMENSIONS]),
        "undated": F.isnull("order_created_date"),
        "unknown_status": progress() < 1,
        "done_without_date": (F.col("order_status") == DONE)
        & F.isnull("order_completion_date"),
        "completed_before_created": lead_days() < 0,
    }
    return _count_violations(FACT.name, facts, FACT.business_key, rules)


def audit_integrity(warehouse: Warehouse) -> DataFrame:
    """Count key, referential integrity and order state violations per table and rule."""
    used_ids = get_referenced_ids(warehouse.facts)
    audits = [_audit_dimension(warehouse, spec, used_ids[spec]) for spec in DIMENSIONS]
    return materialize_in_small_tasks(union_all([*audits, _audit_facts(warehouse)]))


def find_price_outliers(
    products: DataFrame, facts: DataFrame, threshold: int = 10
) -> DataFrame:
    """Return products whose price is non-positive or an outlier within their category.

    An outlier is more than ``threshold`` median absolute deviations (MAD) from the category median.
    MAD is robust to a few extreme prices. ``spend`` is what the product's orders add to the mart.
    """
    category_key = ["product_type"]
    price = F.col("product_price")
    deviation = F.abs(price - F.col("median_price"))

    def with_median(df: DataFrame, value: Column, name: str) -> DataFrame:
        medians = exact_median(df, category_key, value, name)
        medians = materialize(medians.withColumn(name, F.col(name).cast(_MEDIAN_TYPE)))
        return lookup_join(df, medians, category_key, nulls_match=True)

    priced = products.where(price.isNotNull())
    stats = with_median(
        with_median(priced, price, "median_price"), deviation, "median_deviation"
    )
    reason = F.when(price <= 0, "not_positive").when(
        deviation > threshold * F.col("median_deviation"), "far_from_median"
    )
    order_count = F.coalesce("count", F.lit(0))
    return (
        stats.where(reason.isNotNull())
        .join(facts.groupBy("product_id").count(), "product_id", "left")
        .select(
            "product_id",
            "product_type",
            "product_price",
            "median_price",
            "median_deviation",
            reason.alias("reason"),
            order_count.alias("orders"),
            (order_count * price).cast(MONEY_TOTAL).alias("spend"),
        )
    )
