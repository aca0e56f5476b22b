"""Detect multivariate anomalies against per-host baselines of CPU, disk and memory usage."""

from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.groups import salted_join
from gaugeline.records.metrics import ALERT_MEASURES

# The 99.9th percentile of the chi-squared distribution with four degrees of freedom.
ANOMALY_THRESHOLD = 18.47

_NUM_MEASURES = len(ALERT_MEASURES)
_MEASURE_PAIRS = list(combinations_with_replacement(range(_NUM_MEASURES), 2))


def fit_host_baselines(
    samples: DataFrame, min_samples: int = 30, ridge: float = 0.01
) -> DataFrame:
    """Return the ``means``, ``deviations`` and ``precision`` of the alert measures for each host.

    ``precision`` is the inverse of the correlation matrix with ``ridge`` added to its diagonal,
    flattened in row-major order. A constant measure has a standard deviation of 0.
    """

    @F.pandas_udf("array<double>")
    def compute_precision(upper_triangles: pd.Series) -> pd.Series:
        matrices = np.zeros((len(upper_triangles), _NUM_MEASURES, _NUM_MEASURES))
        rows, columns = zip(*_MEASURE_PAIRS, strict=True)
        matrices[:, rows, columns] = matrices[:, columns, rows] = np.stack(
            upper_triangles
        )
        inverses = np.linalg.inv(matrices + ridge * np.eye(_NUM_MEASURES))
        return pd.Series(list(inverses.reshape(len(inverses), -1)))

    stddevs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0)
        for name in ALERT_MEASURES
    ]
    covariances = {
        (i, j): F.covar_pop(ALERT_MEASURES[i], ALERT_MEASURES[j])
        for i, j in _MEASURE_PAIRS
    }
    correlations = (
        F.zeroifnull(F.try_divide(covariance, stddevs[i] * stddevs[j]))
        for (i, j), covariance in covariances.items()
    )
    return (
        samples.groupBy("hostname")
        .agg(
            F.count("*").alias("samples"),
            F.array(*map(F.avg, ALERT_MEASURES)).alias("means"),
            F.array(*stddevs).alias("deviations"),
            F.array(*correlations).alias("correlations"),
        )
        .where(F.col("samples") >= min_samples)
        .withColumn("precision", compute_precision("correlations"))
        .drop("correlations")
    )


def with_anomaly_scores(
    samples: DataFrame, baselines: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Add ``score``, the squared Mahalanobis distance, to samples from hosts that have a baseline."""
    z_scores = [
        F.zeroifnull(
            F.try_divide(F.col(name) - F.get("means", i), F.get("deviations", i))
        )
        for i, name in enumerate(ALERT_MEASURES)
    ]
    score = sum(
        (1 if i == j else 2)
        * F.get("precision", i * _NUM_MEASURES + j)
        * z_scores[i]
        * z_scores[j]
        for i, j in _MEASURE_PAIRS
    )
    joined = salted_join(samples, baselines, ["hostname"], spread_by=samples.columns)
    scored = joined.select(*samples.columns, score.alias("score"))
    return scored.withColumn("is_anomaly", F.col("score") > threshold)
