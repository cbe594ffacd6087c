"""Recommend new craftsmen to a customer based on orders by customers with the same favourite.

Customers are grouped into cohorts (the ``circle`` column) by their most ordered craftsman, and
craftsmen are ranked within each cohort. A global ranking, with a null ``circle``, is the fallback
when a cohort has too few candidates. Each customer contributes to only one cohort, so the cost
scales with the number of orders rather than with pairs of craftsmen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup_join
from stallbook.operators.ordered import explode_sequence, running_totals
from stallbook.operators.ranking import most_frequent, top_per_group
from stallbook.scratch import materialize

# Added to global ranks so that they sort after all cohort ranks.
_FALLBACK_RANK_OFFSET = 2**62


def _rank_craftsmen(order_counts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each craftsman's rank (``place``) within each cohort and globally.

    Repeat customers carry extra weight, and ties are broken by overall customer count.
    """
    popularity = order_counts.groupBy("craftsman_id").agg(F.count("*").alias("fans"))
    cohort_support = (
        lookup_join(order_counts, customers, ["customer_id"])
        .groupBy(F.col("favourite").alias("circle"), "craftsman_id")
        .agg(F.sum(1 + F.floor(F.log2("orders"))).alias("support"))
    )
    scores = lookup_join(cohort_support, popularity, ["craftsman_id"]).unionByName(
        popularity, allowMissingColumns=True
    )
    order_by = [F.desc("support"), F.desc("fans"), "craftsman_id"]
    ranked = running_totals(scores, order_by, {"place": F.lit(1)}, ["circle"])
    return ranked.select("circle", "place", "craftsman_id")


def recommend_craftsmen(orders: DataFrame, top_k: int = 5) -> DataFrame:
    """Return, for each customer in ``orders``, the ``top_k`` craftsmen they never ordered from.

    For a customer who has ordered from n craftsmen, the first n + ``top_k`` entries of a ranking
    contain enough candidates. Joining on only those ranks is equivalent to scoring every craftsman.
    """
    pair_key = ["customer_id", "craftsman_id"]
    order_counts = materialize(
        orders.groupBy(*pair_key).agg(F.count("*").alias("orders"))
    )
    customers = order_counts.groupBy("customer_id").agg(
        most_frequent("craftsman_id", "orders").alias("favourite"),
        (F.count("*") + top_k).alias("places"),
    )
    candidate_ranks = explode_sequence(customers, "places", "place").selectExpr(
        "customer_id", "place", "explode(array(favourite, NULL)) AS circle"
    )
    rank = F.col("place") + F.when(F.isnull("circle"), _FALLBACK_RANK_OFFSET).otherwise(
        0
    )
    # Craftsmen the customer has already ordered from get rank 0, so the filter excludes them.
    candidates = (
        lookup_join(
            candidate_ranks,
            _rank_craftsmen(order_counts, customers),
            ["circle", "place"],
            nulls_match=True,
        )
        .select(*pair_key, rank.alias("rank"))
        .union(order_counts.select(*pair_key, F.lit(0)))
        .groupBy(*pair_key)
        .agg(F.min("rank").alias("rank"))
        .where(F.col("rank") > 0)
    )
    recommendations = top_per_group(candidates, ["customer_id"], ["rank"], top_k)
    return recommendations.select("customer_id", "position", "craftsman_id")
