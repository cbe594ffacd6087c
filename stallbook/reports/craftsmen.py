"""Craftsman reports: earnings, ABC classification, customer loyalty and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.functions.dates import report_period
from stallbook.functions.money import share, total
from stallbook.mart.rows import monthly_metrics_with_favourites, order_counts
from stallbook.operators.graphs import bipartite_page_rank
from stallbook.operators.ordered import histogram_median, running_totals
from stallbook.operators.ranking import most_frequent
from stallbook.schemas import CRAFTSMAN, DAYS, MONEY_TOTAL, STATUS_COUNTS
from stallbook.scratch import materialize
from stallbook.sources.warehouse import Warehouse

# Exclusive upper bounds per class on the percentage of turnover held by higher-ranked craftsmen.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def month_report(warehouse: Warehouse) -> DataFrame:
    """Report monthly earnings after commission, orders, lead time and top category by craftsman."""
    counts = order_counts(warehouse.dated(), CRAFTSMAN, ["month"])
    turnover, commission = (
        F.zeroifnull(column) for column in ("turnover", "platform_money")
    )
    return (
        monthly_metrics_with_favourites(counts, CRAFTSMAN, ["month"])
        .join(warehouse.members(CRAFTSMAN), "craftsman_id")
        .select(
            "craftsman_id",
            report_period(),
            "craftsman_name",
            (turnover - commission).cast(MONEY_TOTAL).alias("craftsman_money"),
            commission.alias("platform_money"),
            "count_order",
            F.col("partners").alias("customers"),
            "median_time_order_completed",
            "top_product_category",
            *STATUS_COUNTS,
        )
    )


def compute_abc_classes(warehouse: Warehouse) -> DataFrame:
    """Rank craftsmen by turnover and assign ABC classes, excluding non-positive turnover."""
    turnover = F.col("turnover")
    totals = (
        warehouse.per_member(CRAFTSMAN, [], total().alias("turnover"))
        .where(turnover > 0)
        .select("craftsman_id", "turnover")
    )
    ranked = running_totals(
        totals,
        [turnover.desc(), "craftsman_id"],
        {"position": F.lit(1), "so_far": turnover},
    )
    cumulative_turnover = F.col("so_far")
    total_turnover = F.col("so_far_total")
    scaled_preceding_turnover = 100 * (cumulative_turnover - turnover)
    return ranked.select(
        "craftsman_id",
        "turnover",
        "position",
        share(cumulative_turnover, total_turnover).alias("cumulative_share"),
        F.when(scaled_preceding_turnover < CLASS_A_PERCENT * total_turnover, "A")
        .when(scaled_preceding_turnover < CLASS_B_PERCENT * total_turnover, "B")
        .otherwise("C")
        .alias("revenue_class"),
    )


def compute_loyalty_metrics(warehouse: Warehouse) -> DataFrame:
    """Compute total and repeat customers and the median days to reorder for each craftsman.

    ``favourite_of`` counts the customers who order from that craftsman most often.
    """
    order_dates = F.sort_array(F.collect_set("order_created_date"))
    pair_stats = materialize(
        warehouse.dated()
        .orders()
        .groupBy("customer_id", "craftsman_id")
        .agg(
            F.count("*").alias("orders"),
            F.datediff(F.get(order_dates, 1), F.get(order_dates, 0)).alias(
                "return_days"
            ),
        )
    )
    favourite_counts = (
        pair_stats.groupBy("customer_id")
        .agg(most_frequent("craftsman_id", "orders").alias("craftsman_id"))
        .groupBy("craftsman_id")
        .agg(F.count("*").alias("favourite_of"))
    )
    craftsman_stats = histogram_median(
        pair_stats.groupBy("craftsman_id", "return_days").count(),
        ["craftsman_id"],
        "return_days",
        "count",
        F.sum("count").alias("customers"),
        F.sum(F.nvl2("return_days", "count", F.lit(0))).alias("repeat_customers"),
    )
    return craftsman_stats.join(favourite_counts, "craftsman_id", "left").select(
        "craftsman_id",
        "customers",
        "repeat_customers",
        F.col("median").cast(DAYS).alias("median_return_days"),
        F.zeroifnull("favourite_of").alias("favourite_of"),
    )


def compute_craftsman_pagerank(facts: DataFrame, iterations: int = 10) -> DataFrame:
    """Compute craftsman PageRank on the customer-craftsman graph, weighted by order count."""
    edges = facts.groupBy("craftsman_id", "customer_id").agg(
        F.count("*").alias("weight")
    )
    ranks = bipartite_page_rank(edges, "craftsman_id", "customer_id", iterations)
    return ranks.withColumnRenamed("neighbours", "customers")
