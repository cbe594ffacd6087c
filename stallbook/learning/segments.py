"""Customer segmentation using k-means on log-transformed recency, order count and spend (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stallbook.scratch import materialize

_RFM_FEATURES = ("spend", "orders", "recency_days")
# Convergence tolerance for centroid movement, in standard deviations.
_TOLERANCE = 0.005


def _standardize_features(customers: DataFrame) -> list[Column]:
    """Log-transform each feature and scale it to mean 0, variance 1. Constant features become 0."""
    log_features = [F.log1p(F.greatest(name, F.lit(0))) for name in _RFM_FEATURES]
    stats = customers.agg(
        *(F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    return [
        (col - mean) / stddev if stddev > 1e-12 else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]


def _fit_centroids(cells: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit ``k`` centroids to the grid cells, or return the cell means if there are at most ``k``."""
    first_cells = cells.take(k + 1)
    if len(first_cells) <= k:
        return [cell.mean for cell in first_cells]
    kmeans = KMeans(
        k=k,
        weightCol="customers",
        initMode="random",
        maxIter=100,
        tol=_TOLERANCE,
        seed=seed,
    )
    model = kmeans.fit(cells.withColumn("features", array_to_vector("mean")))
    return [centroid.tolist() for centroid in model.clusterCenters()]


def _nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    distances = F.array(
        *(
            sum((col - value) ** 2 for col, value in zip(features, centroid))
            for centroid in centroids
        )
    )
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def segment_customers(
    customers: DataFrame, n_segments: int = 5, seed: int = 0, cell_width: float = 0.05
) -> DataFrame:
    """Add a ``segment`` column by clustering on ``recency_days``, ``orders`` and ``spend``.

    Segment 0 has the lowest spend. Centroids are fitted to the non-empty cells of a fine grid,
    weighted by customer count, so every customer contributes but the cost per iteration does not
    grow with the number of customers. ``cell_width`` is the grid step in standard deviations.
    """
    customers = materialize(customers)
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))

    features = _standardize_features(customers)
    cells = materialize(
        customers.groupBy(
            F.array(*(F.floor(col / cell_width) for col in features)).alias("cell")
        )
        .agg(
            F.array(*map(F.avg, features)).alias("mean"),
            F.count("*").alias("customers"),
        )
        .sortWithinPartitions("cell")
    )
    centroids = sorted(_fit_centroids(cells, n_segments, seed))
    return customers.withColumn("segment", _nearest_centroid(features, centroids))
