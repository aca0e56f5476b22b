"""Metrics as regular time series for charts and dashboards."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    calendar_periods,
    period_index,
    period_start,
    seconds_between,
    add_seconds,
)
from gaugeline.operators.groups import alias_columns
from gaugeline.operators.sequences import RangeAggregate, with_range_aggregates
from gaugeline.operators.windows import TimeWindowSpec, aggregate_host_means
from gaugeline.records.metrics import (
    ALERT_MEASURES,
    ALL_MEASURES,
    CPU_TOTAL,
    compute_minute_means,
    parse_samples_with_host,
    parse_samples,
)
from gaugeline.thresholds import METRIC_WINDOWS

# Within a block, weights grow to 2**256, well within the range of a double. After four blocks they
# have decayed to near underflow, so older blocks cannot affect the result.
_HALF_LIVES_PER_BLOCK = 256
_LOOKBACK_BLOCKS = 4


def compute_sliding_means(
    messages: DataFrame, windows: TimeWindowSpec = METRIC_WINDOWS
) -> DataFrame:
    """Recompute the alert job's window means over the full history, with no threshold filter."""
    return aggregate_host_means(parse_samples(messages), windows, ALERT_MEASURES)


def compute_rollups(messages: DataFrame) -> DataFrame:
    """Aggregate each measure by hour, day and month, per host and fleet-wide (null hostname)."""
    hour = period_start("event_time", HOUR).alias("hour")
    agg_funcs = {
        "value_count": F.count,
        "min_value": F.min,
        "max_value": F.max,
        "total": F.sum,
    }
    summaries = {
        measure: F.struct(
            *(func(measure).alias(name) for name, func in agg_funcs.items())
        )
        for measure in ALL_MEASURES
    }
    hourly = (
        parse_samples_with_host(messages, ALL_MEASURES)
        .groupBy("hostname", hour)
        .agg(*alias_columns(summaries))
    )
    return (
        hourly.unpivot(["hostname", "hour"], list(ALL_MEASURES), "measure", "summary")
        .select(_explode_host_and_fleet(), "hour", "measure", "summary.*")
        .filter(F.col("value_count") > 0)
        .select("*", F.inline(calendar_periods("hour")))
        .groupBy("grain", "period_start", "hostname", "measure")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.min("min_value").cast("double").alias("min_value"),
            F.max("max_value").cast("double").alias("max_value"),
            (F.sum("total") / F.sum("value_count")).alias("mean_value"),
        )
    )


def estimate_daily_percentiles(
    messages: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate the daily p50, p95 and p99 of each alert measure, per host and fleet-wide."""
    quantiles = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    group_keys = ["day_start", "hostname"]

    def build_summary(measure: str) -> Column:
        estimates = F.percentile_approx(
            measure, list(quantiles.values()), int(1 / rank_error)
        )
        values = (
            estimates[i].cast("double").alias(name) for i, name in enumerate(quantiles)
        )
        return F.struct(F.count(measure).alias("value_count"), *values).alias(measure)

    day = period_start("event_time", DAY).alias("day_start")
    return (
        parse_samples_with_host(messages)
        .select(day, _explode_host_and_fleet(), *ALERT_MEASURES)
        .groupBy(group_keys)
        .agg(*map(build_summary, ALERT_MEASURES))
        .unpivot(group_keys, list(ALERT_MEASURES), "measure", "summary")
        .select(*group_keys, "measure", "summary.*")
        .filter(F.col("value_count") > 0)
    )


def interpolate_gaps(
    messages: DataFrame, measure: str = CPU_TOTAL, max_gap_minutes: int = 10
) -> DataFrame:
    """Return per-host minute means, linearly interpolating gaps of up to ``max_gap_minutes``."""
    latest_point = F.max(F.struct("minute_start", "minute_mean"))
    range_aggs = {
        "previous": RangeAggregate(latest_point, -(max_gap_minutes + 1) * MINUTE, -1)
    }
    observed = with_range_aggregates(
        compute_minute_means(messages, measure),
        ["hostname"],
        "minute_start",
        range_aggs,
    )

    span_minutes = (
        seconds_between("previous.minute_start", "minute_start") / MINUTE
    ).cast("int")
    mean = F.col("minute_mean")
    minutes_back = F.col("minutes_back")
    interpolated = (
        mean + (F.col("previous.minute_mean") - mean) * minutes_back / span_minutes
    )
    offsets = F.explode(F.sequence(F.lit(0), F.coalesce(span_minutes - 1, F.lit(0))))
    return observed.withColumn("minutes_back", offsets).select(
        "hostname",
        add_seconds("minute_start", -minutes_back * MINUTE).alias("minute_start"),
        F.when(minutes_back > 0, interpolated).otherwise(mean).alias(measure),
        (minutes_back > 0).alias("filled"),
    )


def compute_load_ewma(
    messages: DataFrame, measure: str = CPU_TOTAL, half_life_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Return per-host minute means and their exponentially weighted moving average (EWMA).

    Decaying old weights is equivalent to growing new ones, so the EWMA is a ratio of two running
    sums. Weights reset in each time block to avoid overflow, and each block is seeded with the
    decayed totals of the preceding blocks.
    """
    block_seconds = half_life_seconds * _HALF_LIVES_PER_BLOCK
    weight = F.pow(
        2,
        F.pmod(F.unix_seconds("minute_start"), F.lit(block_seconds))
        / half_life_seconds,
    )
    weighted = compute_minute_means(messages, measure).withColumns(
        {
            "block": period_index("minute_start", block_seconds),
            "weight": weight,
            "mass": weight * F.col("minute_mean"),
        }
    )
    decay = F.pow(0.5, F.col("age") * _HALF_LIVES_PER_BLOCK)
    decayed_totals = (
        weighted.groupBy("hostname", "block")
        .agg(F.sum("weight").alias("weight"), F.sum("mass").alias("mass"))
        .withColumn("age", F.explode(F.sequence(F.lit(1), F.lit(_LOOKBACK_BLOCKS))))
        .select(
            "hostname",
            (F.col("block") + F.col("age")).alias("block"),
            *((F.col(name) * decay).alias(name) for name in ("weight", "mass")),
        )
    )
    running_window = Window.partitionBy("hostname", "block").orderBy(
        F.asc_nulls_first("minute_start")
    )
    ewma = F.try_divide(
        F.sum("mass").over(running_window), F.sum("weight").over(running_window)
    )
    return (
        weighted.unionByName(decayed_totals, allowMissingColumns=True)
        .select("hostname", "minute_start", "minute_mean", ewma.alias("smoothed"))
        .filter(F.isnotnull("minute_start"))
    )


def _explode_host_and_fleet() -> Column:
    """Emit each row twice: with its hostname, and with a null hostname for fleet-wide totals."""
    return F.explode(F.array("hostname", F.lit(None))).alias("hostname")
