"""Evaluation and backtesting of threshold rules against historical metrics.

Samples are pre-aggregated per host and minute, and sliding windows are built from those sums.
"""

import logging
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.numbers import is_finite
from gaugeline.functions.times import MINUTE, period_index
from gaugeline.operators.groups import salted_join, alias_columns
from gaugeline.records.metrics import ALL_MEASURES, DISK_WRITES, parse_samples_with_host
from gaugeline.session import materialize

logger = logging.getLogger(__name__)

MAX_WINDOW_MINUTES = 24 * 60
CANDIDATE_WINDOW_MINUTES = (1, 2, 5, 10)
CANDIDATE_THRESHOLDS = (250_000, 500_000, 1_000_000, 2_000_000, 5_000_000, 10_000_000)


def validate_rules(rules: DataFrame) -> DataFrame:
    """Add a ``problem`` column with each rule's first validation error, or null if it is valid."""
    window_minutes = F.col("window_minutes")
    checks = {
        "unknown measure": F.col("measure_name").isin(*ALL_MEASURES),
        "unknown comparison": F.col("comparison").isin(">", "<"),
        "threshold is no finite number": is_finite("threshold"),
        "window is not between a minute and a day": window_minutes.between(
            1, MAX_WINDOW_MINUTES
        ),
        "slide is not between a minute and the window": F.col("slide_minutes").between(
            1, window_minutes
        ),
    }
    errors = (
        F.when(~is_valid.eqNullSafe(True), error) for error, is_valid in checks.items()
    )
    return rules.withColumn("problem", F.coalesce(*errors))


def evaluate_rules(messages: DataFrame, rules: DataFrame) -> DataFrame:
    """Evaluate all valid rules in one pass, each with its own measure, windows and hosts.

    Invalid rules are skipped with a warning; use :func:`validate_rules` to list them.
    """
    checked_rules = validate_rules(rules)
    for rule in checked_rules.dropna(subset="problem").toLocalIterator():
        logger.warning("alert rule %s is ignored: %s", rule.rule_id, rule.problem)
    valid_rules = checked_rules.filter(F.isnull("problem"))
    measures = [
        name for (name,) in valid_rules.select("measure_name").distinct().collect()
    ]

    totals = materialize(_compute_minute_totals(messages, measures or [DISK_WRITES]))
    rule_totals = salted_join(
        totals, valid_rules, ["measure_name"], ["hostname", "minute"]
    ).filter(F.startswith("hostname", F.coalesce("host_prefix", F.lit(""))))
    duration = F.col("window_minutes")
    start = F.col("slides") * F.col("slide_minutes")
    mean = F.col("mean_value")
    threshold = F.col("threshold")
    return (
        _compute_partial_window_totals(rule_totals)
        .groupBy(
            "rule_id",
            "hostname",
            F.timestamp_seconds(start * MINUTE).alias("window_start"),
            F.timestamp_seconds((start + duration) * MINUTE).alias("window_end"),
            "comparison",
            threshold,
        )
        .agg(
            F.sum("values").alias("value_count"),
            F.try_divide(F.sum("total"), F.sum("values")).alias("mean_value"),
        )
        .filter(
            F.when(F.col("comparison") == ">", mean > threshold).otherwise(
                mean < threshold
            )
        )
        .drop("comparison", "threshold")
    )


def backtest(
    messages: DataFrame,
    measure: str = DISK_WRITES,
    window_minutes: Sequence[int] = CANDIDATE_WINDOW_MINUTES,
    thresholds: Sequence[int] = CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Count the alerts, hosts and episodes for each combination of window duration and threshold.

    An alert starts a new episode if its host had no alert in the window starting a minute earlier.
    Both windows are computed in the same aggregation, which avoids sorting each host's series.
    """
    duration = F.col("window_minutes")
    offset = F.col("offset")
    threshold = F.col("threshold")
    window_filters = {"mean": offset >= 0, "earlier_mean": offset < duration - 1}
    mean_aggs = {
        name: F.try_divide(
            *(F.sum(F.when(in_window, F.col(column))) for column in ("total", "values"))
        )
        for name, in_window in window_filters.items()
    }
    is_episode_start = ~(F.col("earlier_mean") > threshold).eqNullSafe(True)
    count_aggs = {
        "alerts": F.count("*"),
        "hosts": F.count_distinct("hostname"),
        "episodes": F.count_if(is_episode_start),
    }
    alert_counts = (
        _compute_minute_totals(messages, [measure])
        .withColumn("window_minutes", F.explode(F.lit(list(window_minutes))))
        .withColumn("offset", F.explode(F.sequence(F.lit(-1), duration - 1)))
        .groupBy("hostname", duration, F.col("minute") - offset)
        .agg(*alias_columns(mean_aggs))
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
        .filter(F.col("mean") > threshold)
        .groupBy(duration, threshold)
        .agg(*alias_columns(count_aggs))
    )
    combinations = [
        F.struct(F.lit(minutes), F.lit(threshold_value).cast("bigint"))
        for minutes, threshold_value in product(window_minutes, thresholds)
    ]
    grid = messages.sparkSession.tvf.inline(F.array(*combinations)).toDF(
        "window_minutes", "threshold"
    )
    return grid.join(alert_counts, grid.columns, "left").fillna(0, list(count_aggs))


def _compute_partial_window_totals(minute_totals: DataFrame) -> DataFrame:
    """Return at most two partial totals per window, with the window index in ``slides``.

    Time is split into window-sized blocks, so each window is a suffix of one block plus a prefix
    of the next. Running sums give both without replicating minute rows or subtracting totals.
    """
    minute = F.col("minute")
    duration = F.col("window_minutes")
    slide = F.col("slide_minutes")
    block_start = F.col("block_start")
    block_window = Window.partitionBy("rule_id", "hostname", block_start)
    asc_window = block_window.orderBy(minute)
    desc_window = block_window.orderBy(minute.desc())

    def build_partial_total(
        window: Window, min_start: Column, max_start: Column
    ) -> Column:
        sums = (F.sum(name).over(window).alias(name) for name in ("total", "values"))
        bounds = {
            "from_slide": F.ceil(min_start / slide),
            "to_slide": F.floor(max_start / slide),
        }
        return F.struct(*sums, *alias_columns(bounds))

    prev_minute = F.coalesce(F.lag(minute).over(asc_window), block_start - 1)
    next_minute = F.coalesce(
        F.lead(minute).over(asc_window), block_start + duration - 1
    )
    partial_totals = F.array(
        build_partial_total(desc_window, prev_minute + 1, minute),
        build_partial_total(asc_window, minute - duration + 1, next_minute - duration),
    )
    return (
        minute_totals.withColumn("block_start", minute - F.pmod(minute, duration))
        .withColumn("halves", partial_totals)
        .drop("total", "values")
        .select("*", F.inline("halves"))
        .filter("from_slide <= to_slide")
        .withColumn("slides", F.explode(F.sequence("from_slide", "to_slide")))
    )


def _compute_minute_totals(messages: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return the sum (``total``) and count (``values``) per host, ``minute`` index and measure."""
    totals = {
        measure: F.struct(
            F.sum(measure).alias("total"), F.count(measure).alias("values")
        )
        for measure in measures
    }
    return (
        parse_samples_with_host(messages, measures)
        .groupBy("hostname", period_index("event_time", MINUTE).alias("minute"))
        .agg(*alias_columns(totals))
        .unpivot(["hostname", "minute"], list(measures), "measure_name", "totals")
        .select("hostname", "minute", "measure_name", "totals.*")
    )
