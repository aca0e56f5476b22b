"""Forecast each host's CPU usage one minute ahead.

The model predicts the change from the previous minute. It learns the momentum from that minute's
last seconds and the strength of mean reversion towards the recent and hourly averages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import clamp
from gaugeline.functions.times import HOUR, MINUTE, period_start, add_seconds
from gaugeline.models.linear import fit_linear_model, with_prediction
from gaugeline.operators.sequences import RangeAggregate, with_range_aggregates
from gaugeline.records.metrics import CPU_TOTAL, parse_complete_samples

_FEATURES = ("closing_seconds", "recent_minutes", "past_hour")
_CLOSING_SECONDS = 20


def build_forecast_examples(messages: DataFrame) -> DataFrame:
    """Return a row of lagged features per host and minute whose previous minute also has data."""
    # Out-of-range readings are reported as is, but clamped here so they do not distort the model.
    load = clamp(CPU_TOTAL, 0, 100)
    is_end_of_minute = (
        F.pmod(F.unix_seconds("event_time"), F.lit(MINUTE)) >= MINUTE - _CLOSING_SECONDS
    )
    minute_stats = (
        parse_complete_samples(messages, CPU_TOTAL)
        .groupBy("hostname", period_start("event_time", MINUTE).alias("minute_before"))
        .agg(
            F.avg(CPU_TOTAL).alias("previous"),
            F.avg(load).alias("load"),
            F.avg(F.when(is_end_of_minute, load)).alias("closing_seconds"),
        )
    )
    window_aggregates = {
        "recent_minutes": RangeAggregate(F.avg("load"), -2 * MINUTE),
        "past_hour": RangeAggregate(F.avg("load"), MINUTE - HOUR),
        "actual": RangeAggregate(F.max("previous"), MINUTE, MINUTE),
    }
    return (
        with_range_aggregates(
            minute_stats, ["hostname"], "minute_before", window_aggregates
        )
        .filter(F.isnotnull("actual"))
        .withColumns(
            {name: F.zeroifnull(F.col(name) - F.col("load")) for name in _FEATURES}
        )
        .withColumn("minute_start", add_seconds("minute_before", MINUTE))
        .drop("minute_before")
    )


def train_forecast(examples: DataFrame, path: str) -> None:
    """Fit the model on the output of :func:`build_forecast_examples` and save it to ``path``."""
    load_delta = clamp("actual", 0, 100) - F.col("load")
    fit_linear_model(
        examples.withColumn("label", load_delta),
        _FEATURES,
        path,
        "gaussian",
        penalty=0.5,
    )


def forecast(examples: DataFrame, path: str) -> DataFrame:
    """Return the saved model's ``forecast`` with the previous and actual mean for each minute."""
    predicted = clamp(F.col("load") + F.col("prediction"), 0, 100).alias("forecast")
    columns = ["hostname", "minute_start", "previous", "actual", predicted]
    return with_prediction(examples, path).select(columns)
