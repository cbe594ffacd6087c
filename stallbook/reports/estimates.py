"""Approximate reports with known error bounds, built from fixed-size sketches and samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import lead_days, order_month, report_period
from stallbook.operators.ranking import top_per_group
from stallbook.reports.fulfilment import PERCENTILES
from stallbook.schemas import DIMENSIONS, MONEY
from stallbook.sources.warehouse import Warehouse

ALL_TIME = "all"

# HyperLogLog with 2**15 registers has a standard error of about 0.6%.
_HLL_BITS = 15
# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
_KLL_SIZE = 4096
# A frequent-items sketch tracking this many ids has an error of at most 0.1% of the row count.
_TRACKED_IDS = 3000
# Per-task sketches are first merged into this many groups to avoid a single-task bottleneck.
_MERGE_GROUPS = 256


def _merge_group() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS)).alias("group")


def customer_sketches(warehouse: Warehouse) -> DataFrame:
    """Return the order count and a HyperLogLog sketch of customer ids per category and month."""
    key = ["product_type", "month"]
    return (
        warehouse.dated()
        .orders()
        .select("product_type", order_month(), "customer_id", _merge_group())
        .groupBy(*key, "group")
        .agg(
            F.count("*").alias("orders"),
            F.hll_sketch_agg("customer_id", _HLL_BITS).alias("part"),
        )
        .groupBy(*key)
        .agg(F.sum("orders").alias("orders"), F.hll_union_agg("part").alias("sketch"))
    )


def active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers per category by month, year and all time from ``sketches``."""
    periods = F.array(report_period(), F.date_format("month", "yyyy"), F.lit(ALL_TIME))
    return (
        sketches.withColumn("period", F.explode(periods))
        .groupBy("product_type", "period")
        .agg(
            F.sum("orders").alias("orders"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("est_customers"),
        )
    )


def estimate_order_quantiles(warehouse: Warehouse) -> DataFrame:
    """Estimate monthly and overall price and lead time percentiles from monthly KLL sketches."""
    scaled_measures = F.create_map(
        F.lit("price"),
        (F.col("product_price") * 100).cast("long"),
        F.lit("lead_days"),
        lead_days().cast("long") * 100,
    )
    sketches = (
        warehouse.dated()
        .orders()
        .select(
            order_month(),
            _merge_group(),
            F.explode(scaled_measures).alias("measure", "value"),
        )
        .where(F.isnotnull("value"))
        .groupBy("measure", "month", "group")
        .agg(
            F.count("*").alias("values"),
            F.kll_sketch_agg_bigint("value", _KLL_SIZE).alias("sketch"),
        )
        .withColumn("period", F.explode(F.array(report_period(), F.lit(ALL_TIME))))
        .groupBy("measure", "period")
        .agg(
            F.sum("values").alias("value_count"),
            F.kll_merge_agg_bigint("sketch", _KLL_SIZE).alias("sketch"),
        )
    )
    estimates = {
        f"p{percentile}": F.kll_sketch_get_quantile_bigint(
            "sketch", F.lit(percentile / 100)
        )
        for percentile in PERCENTILES
    }
    return sketches.withColumns(
        {
            name: (value.cast("decimal(20,0)") / 100).cast(MONEY)
            for name, value in estimates.items()
        }
    ).drop("sketch")


def find_heavy_hitters(facts: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find the members referenced by at least ``min_share`` of all facts, in a single pass.

    The estimation error is at most 0.1% of the fact count. The threshold is lowered by that margin
    to rule out false negatives, so members up to 0.2% below ``min_share`` may also be returned.
    """
    max_error = 0.001
    if min_share <= 2 * max_error:
        raise ValueError(f"the sketch cannot tell shares of {2 * max_error} or less")
    threshold = min_share - max_error
    salted_facts = facts.select("*", _merge_group())
    sketches = salted_facts.groupBy("group").agg(
        F.count("*").alias("facts"),
        *(
            F.expr(f"approx_top_k_accumulate({spec.id}, {_TRACKED_IDS})").alias(
                spec.member
            )
            for spec in DIMENSIONS
        ),
    )
    candidates = (
        sketches.unpivot(
            "facts", [spec.member for spec in DIMENSIONS], "dimension", "sketch"
        )
        .groupBy("dimension")
        .agg(
            F.sum("facts").alias("total_orders"),
            F.expr(f"approx_top_k_combine(sketch, {_TRACKED_IDS})").alias("sketch"),
        )
        .selectExpr(
            "dimension",
            f"inline(approx_top_k_estimate(sketch, {_TRACKED_IDS})) AS (member_id, est_orders)",
            "total_orders",
        )
    )
    return candidates.where(F.col("est_orders") >= threshold * F.col("total_orders"))


def draw_stratified_sample(
    facts: DataFrame, size: int = 20, seed: int = 0
) -> DataFrame:
    """Sample up to ``size`` facts per month and status, with inverse-probability weights.

    Facts are selected by a seeded hash of their id, so the sample is deterministic for a seed.
    """
    orders = facts.select(
        "order_id", F.struct(order_month(), "order_status").alias("stratum")
    )
    sort_keys = [F.xxhash64("order_id", F.lit(seed)), "order_id"]
    stratum_counts = orders.groupBy("stratum").agg(F.count("*").alias("stratum_orders"))
    return (
        top_per_group(orders, ["stratum"], sort_keys, size, "draw_no")
        .join(stratum_counts, "stratum")
        .select(
            report_period("stratum.month"),
            "stratum.order_status",
            "draw_no",
            "order_id",
            "stratum_orders",
            (F.col("stratum_orders") / F.least("stratum_orders", F.lit(size))).alias(
                "weight"
            ),
        )
    )
