"""Graph algorithms on edge tables. Neighbours are aggregated, never collected into lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.joins import lookup_join
from stallbook.scratch import iterate_until, materialize

DAMPING = 0.85

# Iterations within one plan reuse the shuffled edges; lineage is truncated after this many.
_STEPS_PER_PLAN = 10


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns of node ids. Large-star and small-star steps alternate (Kiveris et
    al., "Connected Components in MapReduce and Beyond", 2014) until every component is a star.
    The number of iterations grows logarithmically with the length of the longest path.
    """
    endpoint_cols = edges.columns
    links = (
        edges.select(
            F.greatest(*endpoint_cols).alias("node"),
            F.least(*endpoint_cols).alias("root"),
        )
        .where("node != root")
        .distinct()
    )
    return iterate_until(
        links, lambda links: _small_star(_large_star(links)), until=_is_star_forest
    )


def _min_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if any."""
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "root")
    joined_df = lookup_join(links, min_neighbours, ["root"], "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    return (
        lookup_join(links, _min_neighbours(links), ["node"])
        .selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if every node with a lower neighbour has exactly one edge."""
    return (
        links.unpivot([], None, "end", "id")
        .groupBy("id")
        .agg(
            (F.bool_or(F.col("end") == "node") & (F.count("*") > 1)).alias("unsettled")
        )
        .where("unsettled")
        .isEmpty()
    )


def bipartite_page_rank(
    edges: DataFrame, node_col: str, neighbour_col: str, iterations: int
) -> DataFrame:
    """Compute the degree (``neighbours``) and weighted PageRank ``score`` of each ``node_col``.

    ``edges`` is a bipartite graph with one row and ``weight`` per pair of ``node_col`` and
    ``neighbour_col``. Scores start at 1. Each side's scores depend only on the other side's
    previous scores, so each iteration computes only the side needed for the final result.
    """
    edges = materialize(edges)
    degree_aggs = [F.count("*").alias("neighbours"), F.sum("weight").alias("strength")]
    src_col, dst_col = (
        (neighbour_col, node_col) if iterations % 2 else (node_col, neighbour_col)
    )
    nodes = edges.groupBy(src_col).agg(*degree_aggs, F.lit(1.0).alias("score"))
    for step in range(iterations):
        if step and step % _STEPS_PER_PLAN == 0:
            nodes = materialize(nodes)
        contributions = nodes.selectExpr(src_col, "score / strength AS offer")
        score = (1 - DAMPING) + DAMPING * F.sum(F.expr("offer * weight"))
        nodes = (
            lookup_join(edges, contributions, [src_col])
            .groupBy(dst_col)
            .agg(*degree_aggs, score.alias("score"))
        )
        src_col, dst_col = dst_col, src_col
    return nodes.drop("strength")
