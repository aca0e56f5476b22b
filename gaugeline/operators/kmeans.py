"""Deterministic k-means with multiple restarts for low-dimensional data.

A single random initialisation can converge to a poor local optimum, so MLlib is run with several
fixed seeds on a fixed partitioning and row order, and the lowest-cost model is selected.
"""

import logging
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.session import cached

logger = logging.getLogger(__name__)

Point = Sequence[float]

_POINTS_PER_TASK = 1_000_000
_RESTART_BATCH_SIZE = 4


class Clusters(NamedTuple):
    """Cluster ``centres`` and the ``means`` of the points nearest to each centre."""

    centres: list[Point]
    means: list[Point]


def squared_distances(feature_cols: Sequence[str], centres: Sequence[Point]) -> Column:
    """Return an array with a row's squared distance from each centre."""
    distances = (
        sum(
            (F.col(name) - value) ** 2
            for name, value in zip(feature_cols, centre, strict=True)
        )
        for centre in centres
    )
    return F.array(*distances).cast("array<double>")


def nearest_centre(feature_cols: Sequence[str], centres: Sequence[Point]) -> Column:
    """Return the zero-based index of a row's nearest centre."""
    distances = squared_distances(feature_cols, centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit_kmeans(
    points: DataFrame, num_clusters: int, num_restarts: int = 12, max_iter: int = 300
) -> Clusters:
    """Fit ``num_clusters`` clusters to standardised points with one column per feature.

    Returns fewer clusters only if there are fewer distinct points. ``points`` is read several times.
    """
    feature_cols = points.columns
    num_points = points.count()
    if not num_points:
        return Clusters([], [])
    partitioned_df = points.repartition(
        math.ceil(num_points / _POINTS_PER_TASK), *feature_cols
    )
    features = array_to_vector(F.array(*feature_cols)).alias("features")
    estimators = [
        KMeans(k=num_clusters, seed=seed, maxIter=max_iter, tol=0.01)
        for seed in range(num_restarts)
    ]
    with (
        cached(
            partitioned_df.sortWithinPartitions(*feature_cols).select(features)
        ) as vectors,
        ThreadPoolExecutor(_RESTART_BATCH_SIZE) as pool,
    ):
        vectors.count()
        # Compare costs as float32 so that rounding noise from parallel sums does not break ties.
        models = pool.map(lambda estimator: estimator.fit(vectors), estimators)
        best_model = min(
            models, key=lambda model: np.float32(model.summary.trainingCost)
        )
    if best_model.summary.numIter == max_iter:
        logger.warning("k-means had not settled after %d steps", max_iter)

    centres = sorted(centre.tolist() for centre in best_model.clusterCenters())
    cluster_means = sorted(
        points.groupBy(nearest_centre(feature_cols, centres))
        .avg(*feature_cols)
        .collect()
    )
    return Clusters(
        [centres[row[0]] for row in cluster_means], [row[1:] for row in cluster_means]
    )
