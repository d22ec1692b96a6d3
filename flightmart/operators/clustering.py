"""K-means clustering that always runs to convergence and leaves no cluster empty."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.execution import cached, run_concurrently

# K-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3, 4)
# The clustering has converged once every centroid moves less than this distance.
CONVERGENCE_TOLERANCE = 1e-5

Point = Sequence[float]


def k_means(points: DataFrame, feature_cols: Sequence[str], k: int) -> DataFrame:
    """Add a zero-based ``cluster`` label, with ``k`` clusters or one per distinct point if fewer.

    ``points`` is read several times, so it should be materialized. MLlib finds the initial
    centroids but may stop early or leave a cluster empty, so Lloyd iterations continue until the
    centroids converge and no cluster is empty.
    """
    if points.isEmpty():
        return points.withColumn("cluster", F.lit(0))
    centroids = _best_start(points, feature_cols, k)
    while True:
        assigned_df = points.withColumn("_nearest", _nearest(feature_cols, centroids))
        new_centroids = _update_centroids(assigned_df, feature_cols, k)
        if (
            len(new_centroids) == len(centroids)
            and max(map(math.dist, centroids, new_centroids)) < CONVERGENCE_TOLERANCE
        ):
            return assigned_df.select(*points.columns, "_nearest.cluster")
        centroids = new_centroids


def _best_start(points: DataFrame, feature_cols: Sequence[str], k: int) -> list[Point]:
    # The block solver, the default for dense vectors, fails with fewer than k distinct points.
    estimators = [
        KMeans(k=k, seed=seed, maxIter=100, tol=CONVERGENCE_TOLERANCE, solver="row")
        for seed in SEEDS
    ]
    with cached(
        points.select(array_to_vector(F.array(*feature_cols)).alias("features"))
    ) as vectors:
        models = run_concurrently(
            points.sparkSession, [partial(est.fit, vectors) for est in estimators]
        )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())


def _nearest(feature_cols: Sequence[str], centroids: Sequence[Point]) -> Column:
    def build_candidate(cluster_id: int, centroid: Point) -> Column:
        squared_distance = sum(
            (F.col(name) - value) ** 2 for name, value in zip(feature_cols, centroid)
        )
        return F.struct(
            squared_distance.alias("distance"), F.lit(cluster_id).alias("cluster")
        )

    return F.array_min(
        F.array(*[build_candidate(*pair) for pair in enumerate(centroids)])
    )


def _update_centroids(
    assigned_df: DataFrame, feature_cols: Sequence[str], k: int
) -> list[Point]:
    """Return the cluster means, adding the point farthest from its centroid if fewer than ``k``."""
    point = F.array(*feature_cols)
    cluster_stats = assigned_df.groupBy("_nearest.cluster").agg(
        F.array(*map(F.avg, feature_cols)).alias("mean"),
        F.max(F.struct("_nearest.distance", point.alias("point"))).alias("farthest"),
        (F.min(point) != F.max(point)).alias("mixed"),
    )
    rows = sorted(cluster_stats.collect())
    centroids = [row.mean if row.mixed else row.farthest.point for row in rows]
    outliers = [row.farthest for row in rows if row.mixed]
    if len(centroids) < k and outliers:
        centroids.append(max(outliers).point)
    return centroids
