"""Distributed k-means over all symbols, and point-to-centroid distances for local batches."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tickloom.models import ConvergenceError

MAX_CONCURRENT_FITS = 4


def fit_centroids(
    points_df: DataFrame,
    num_clusters: int,
    num_starts: int,
    tolerance: float,
    max_steps: int,
) -> np.ndarray:
    """Run k-means on the ``vector`` column with ``num_starts`` seeds and return the lowest-cost centroids.

    May return fewer than ``num_clusters`` centroids if there are too few points. A run has converged
    when no centroid moves by more than ``tolerance``. Raises ``ConvergenceError`` if any run has not
    converged after ``max_steps`` iterations.
    """
    features_df = points_df.select(
        array_to_vector("vector").alias("features")
    ).persist()

    def fit(seed: int) -> tuple[float, list]:
        model = KMeans(
            k=max(num_clusters, 2), seed=seed, tol=tolerance, maxIter=max_steps + 1
        ).fit(features_df)
        if model.summary.numIter > max_steps:
            raise ConvergenceError(f"k-means still moves after {max_steps} steps")
        return model.summary.trainingCost, model.clusterCenters()

    try:
        with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
            return np.array(
                min(pool.map(fit, range(num_starts)), key=lambda result: result[0])[1]
            )[:num_clusters]
    finally:
        features_df.unpersist()


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from every point to every centroid."""
    distances = (
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )
    return np.maximum(distances, 0.0)


def find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centroid."""
    return squared_distances(points, centroids).argmin(axis=1)
