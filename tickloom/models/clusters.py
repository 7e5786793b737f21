"""Cluster symbols with similar daily behaviour by running k-means on their unit-length return vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickloom.models.centres import fit_centroids, find_nearest_centroids
from tickloom.models.vectors import materialize_unit_vectors
from tickloom.operators.matrices import as_matrix, sum_over_batches
from tickloom.sources.appends import create_empty_df
from tickloom.sources.versioned import replace_table

# The vectors have unit length, so centroids that move less than this have converged.
CONVERGENCE_TOLERANCE = 1e-3

_RESULT_SCHEMA = "symbol string, cluster_no int, squared_distance double"
_MEANS_SCHEMA = "cluster_no int, session_date date, mean double"


def cluster_symbols(
    bars_df: DataFrame,
    means_table: str,
    num_clusters: int = 8,
    starts: int = 12,
    max_steps: int = 1000,
) -> DataFrame:
    """Return the cluster and squared distance to the cluster mean for each symbol with non-zero returns.

    The cluster means are written to ``means_table``. A single initialization often converges to a poor
    local optimum, so ``starts`` runs are fitted and scored, each on all symbols.
    """
    spark = bars_df.sparkSession
    vectors_df, calendar = materialize_unit_vectors(bars_df)
    if not len(calendar.days):
        replace_table(create_empty_df(spark, _MEANS_SCHEMA), means_table)
        return create_empty_df(spark, _RESULT_SCHEMA)

    centroids = fit_centroids(
        vectors_df, num_clusters, starts, CONVERGENCE_TOLERANCE, max_steps
    )
    means = _compute_cluster_means(vectors_df, centroids)
    replace_table(
        spark.createDataFrame(
            calendar.by_day(means, "cluster_no", "mean", first_no=0), _MEANS_SCHEMA
        ),
        means_table,
    )

    def assign_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch, "vector")
            labels = find_nearest_centroids(points, centroids)
            distances = ((points - means[labels]) ** 2).sum(axis=1)
            yield pa.record_batch(
                {
                    "symbol": batch["symbol"],
                    "cluster_no": labels.astype(np.int32),
                    "squared_distance": distances,
                }
            )

    return vectors_df.mapInArrow(assign_clusters, _RESULT_SCHEMA)


def _compute_cluster_means(vectors_df: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the exact mean of each cluster's points, falling back to the centroid for an empty cluster."""

    def compute_sums_and_counts(batch: pa.RecordBatch) -> np.ndarray:
        points = as_matrix(batch, "vector")
        labels = find_nearest_centroids(points, centroids)
        return np.column_stack(
            [
                np.bincount(labels, weights, len(centroids))
                for weights in (*points.T, None)
            ]
        )

    sums = sum_over_batches(
        vectors_df, compute_sums_and_counts, (len(centroids), centroids.shape[1] + 1)
    )
    return np.where(
        sums[:, -1:] > 0, sums[:, :-1] / np.maximum(sums[:, -1:], 1), centroids
    )
