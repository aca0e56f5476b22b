"""Event-time window aggregation for both batch and streaming DataFrames."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from gaugeline.operators.groups import alias_columns


@dataclass(frozen=True)
class TimeWindowSpec:
    """Windows of length ``size``: sliding if ``slide`` is set, otherwise tumbling.

    On a stream, ``lateness`` is the watermark delay. Once the watermark passes a window's end, late
    rows are dropped and its state is evicted. Without it, no rows are late and all state is retained.
    """

    size: str
    slide: str | None = None
    lateness: str | None = None

    def aggregate(
        self,
        df: DataFrame,
        time_col: str,
        keys: Sequence[str],
        aggregates: Mapping[str, Column],
        where: Column | None = None,
    ) -> DataFrame:
        """Return the keys, ``window_start``, ``window_end`` and the aggregates of each group.

        Only rows matching ``where`` are aggregated; the others still advance the watermark.
        """
        use_watermark = self.lateness and df.isStreaming
        if use_watermark:
            df = df.withWatermark(time_col, self.lateness)
        if where is not None:
            # Spark pushes a filter below the watermark unless it references the event-time column.
            df = df.filter(F.when(where, F.col(time_col)) == F.col(time_col))
        bounds = {
            "window_start": F.col("window.start"),
            "window_end": F.col("window.end"),
        }
        df = df.withColumn(
            "window", F.window(time_col, self.size, self.slide)
        ).withColumns(bounds)
        group_keys = [*keys, *bounds]
        if use_watermark:
            df = df.select("*", _window_expiry_time(df.schema[time_col]))
            group_keys.append("_expiry")
        return df.groupBy(group_keys).agg(*alias_columns(aggregates)).drop("_expiry")


def aggregate_host_means(
    samples: DataFrame,
    windows: TimeWindowSpec,
    measures: Sequence[str],
    **extra_aggregates: Column,
) -> DataFrame:
    """Count each host's samples per window and average the measures into ``avg_`` columns."""
    means = {f"avg_{measure}": F.avg(measure) for measure in measures}
    aggregates = {"samples": F.count("*"), **means, **extra_aggregates}
    return windows.aggregate(samples, "event_time", ["hostname"], aggregates)


def _window_expiry_time(event_time_field: StructField) -> Column:
    """Return the time at which the watermark closes a window, with event-time metadata.

    This is the window end, clamped to just after the Unix epoch. Spark's watermark starts at the
    epoch, so earlier windows would otherwise be dropped as late even in the first batch.
    """
    expiry_time = F.greatest("window_end", F.timestamp_seconds(F.lit(1)))
    return expiry_time.alias("_expiry", metadata=event_time_field.metadata)
