"""Detect incidents per host and minute with a classifier trained on operator tickets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import DAY, HOUR, MINUTE, period_index
from gaugeline.models.linear import fit_linear_model, with_prediction
from gaugeline.operators.sequences import RangeAggregate, with_range_aggregates
from gaugeline.records.levels import LEVEL_COLUMNS, compute_minute_levels
from gaugeline.records.tickets import ticket_end_time

_FEATURES = (*LEVEL_COLUMNS, *(f"rise_{level}" for level in LEVEL_COLUMNS))
_MICROS_PER_SECOND = 1_000_000


def build_incident_features(messages: DataFrame) -> DataFrame:
    """Compute each host's per-minute levels and their increase over the trailing one-hour mean.

    Missing levels are imputed with that mean.
    """
    baselines = {
        f"usual_{level}": RangeAggregate(F.avg(level), MINUTE - HOUR)
        for level in LEVEL_COLUMNS
    }
    features = {}
    for level in LEVEL_COLUMNS:
        features[level] = F.coalesce(level, f"usual_{level}", F.lit(0))
        features[f"rise_{level}"] = F.greatest(
            F.col(level) - F.col(f"usual_{level}"), F.lit(0)
        )
    host_minutes = with_range_aggregates(
        compute_minute_levels(messages), ["hostname"], "minute_start", baselines
    )
    return host_minutes.withColumns(features).drop(*baselines)


def with_incident_labels(host_minutes: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``in_incident``, which is true if a ticket for the host overlaps the minute.

    Tickets are exploded into minutes only for days on which their host reported data, since a
    mistyped date can make a ticket span centuries. ``host_minutes`` is read twice.
    """
    start_micros = F.unix_micros("started_at")
    end_micros = F.unix_micros(ticket_end_time())
    first_minute = F.floor(start_micros / (MINUTE * _MICROS_PER_SECOND))
    last_minute = F.ceil(end_micros / (MINUTE * _MICROS_PER_SECOND)) - 1

    minutes_per_day = DAY // MINUTE
    days = F.sequence(
        F.floor(first_minute / minutes_per_day), F.floor(last_minute / minutes_per_day)
    )
    day_start = F.col("day") * minutes_per_day
    minute_range = F.sequence(
        F.greatest(first_minute, day_start),
        F.least(last_minute, day_start + minutes_per_day - 1),
    )
    host_days = host_minutes.select(
        "hostname", period_index("minute_start", DAY).alias("day")
    )
    incident_minutes = (
        incidents.filter(first_minute <= last_minute)
        .withColumn("day", F.explode(days))
        .join(host_days.distinct(), ["hostname", "day"])
        .select("hostname", F.explode(minute_range).alias("minute"))
        .select(
            "hostname",
            F.timestamp_seconds(F.col("minute") * MINUTE).alias("minute_start"),
        )
        .distinct()
        .withColumn("in_incident", F.lit(True))
    )
    return host_minutes.join(
        incident_minutes, ["hostname", "minute_start"], "left"
    ).fillna(False, "in_incident")


def train_incident_model(labelled: DataFrame, path: str) -> None:
    """Fit the model on features labelled by :func:`with_incident_labels` and save it to ``path``."""
    examples = labelled.withColumnRenamed("in_incident", "label")
    fit_linear_model(examples, _FEATURES, path, "binomial", penalty=0.1)


def score_incidents(features: DataFrame, path: str) -> DataFrame:
    """Replace the feature columns with ``score``, the saved model's incident probability."""
    passthrough_cols = [name for name in features.columns if name not in _FEATURES]
    return with_prediction(features, path).select(
        *passthrough_cols, F.col("prediction").alias("score")
    )
