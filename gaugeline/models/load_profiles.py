"""Cluster host metrics into load profiles and assign each host's windows to the nearest one."""

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.times import MINUTE, period_start
from gaugeline.operators.groups import alias_columns
from gaugeline.operators.kmeans import (
    Point,
    fit_kmeans,
    nearest_centre,
    squared_distances,
)
from gaugeline.records.metrics import ALERT_MEASURES, CPU_TOTAL, parse_complete_samples
from gaugeline.storage import Storage


def build_load_features(
    messages: DataFrame, window_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute mean CPU usage and the log-transformed means of other measures per host and window."""
    features = {
        name: F.avg(name) if name == CPU_TOTAL else F.log1p(F.avg(name))
        for name in ALERT_MEASURES
    }
    return (
        parse_complete_samples(messages, *ALERT_MEASURES)
        .filter(F.least(*ALERT_MEASURES) >= 0)
        .groupBy(
            "hostname", period_start("event_time", window_seconds).alias("window_start")
        )
        .agg(*alias_columns(features))
    )


@dataclass(frozen=True)
class LoadProfiles:
    """Clusters of :func:`build_load_features`, with each feature's scaling mean and stddev."""

    scaling: dict[str, Point]
    centres: list[Point]
    means: list[Point]

    @classmethod
    def fit(cls, features_df: DataFrame, num_clusters: int = 4) -> "LoadProfiles":
        """Fit ``num_clusters`` profiles. ``features_df`` is read several times."""
        scaling_stats = {
            name: F.array(
                F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name))
            )
            for name in ALERT_MEASURES
        }
        scaling = features_df.agg(*alias_columns(scaling_stats)).first().asDict()
        return cls(
            scaling,
            *fit_kmeans(
                _standardise(features_df, scaling).select(*scaling), num_clusters
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LoadProfiles":
        return cls(**json.loads(Storage(spark, path).read_text(path)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the profiles to a new JSON file."""
        Storage(spark, path).create_text(path, json.dumps(asdict(self)))

    def assign(self, features_df: DataFrame) -> DataFrame:
        """Replace each row's features with its ``cluster`` and ``distance`` to the cluster mean."""
        feature_cols = list(self.scaling)
        distance = F.sqrt(F.get(squared_distances(feature_cols, self.means), "cluster"))
        return (
            _standardise(features_df, self.scaling)
            .withColumn("cluster", nearest_centre(feature_cols, self.centres))
            .withColumn("distance", distance)
            .drop(*feature_cols)
        )


def _standardise(features_df: DataFrame, scaling: dict[str, Point]) -> DataFrame:
    return features_df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in scaling.items()
        }
    )
