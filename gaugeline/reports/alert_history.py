"""Summaries of the alert topic: latest alert versions, per-host episodes and alert storms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import MINUTE, period_index, add_seconds
from gaugeline.operators.spans import sessionize
from gaugeline.records.alerts import ALERT_MEANS, parse_alert_versions
from gaugeline.records.metrics import DISK_WRITES
from gaugeline.session import materialize

WINDOW_MINUTES = 2


def get_latest_versions(messages: DataFrame) -> DataFrame:
    """Deduplicate alerts to the latest message per host and window, with a ``versions`` count."""
    latest = F.max_by(F.struct("window_end", "message_id", *ALERT_MEANS), "message_id")
    return (
        parse_alert_versions(messages)
        .groupBy("hostname", "window_start")
        .agg(F.count("*").alias("versions"), latest.alias("last"))
        .select("*", "last.*")
        .select(
            "hostname",
            "window_start",
            "window_end",
            "message_id",
            "versions",
            *ALERT_MEANS,
        )
    )


def merge_alert_episodes(
    messages: DataFrame, window_minutes: int = WINDOW_MINUTES
) -> DataFrame:
    """Merge each host's overlapping or adjacent alert windows into one row per episode."""
    window_seconds = window_minutes * MINUTE
    peak_col = f"peak_{DISK_WRITES}"
    windows = (
        get_latest_versions(messages)
        .dropna(subset="hostname")
        .withColumns({"windows": F.lit(1), peak_col: F.col(f"avg_{DISK_WRITES}")})
    )
    aggregates = {"windows": F.sum, peak_col: F.max}
    episodes = sessionize(
        windows, ["hostname"], "window_start", window_seconds, aggregates
    )
    return episodes.select(
        "hostname",
        F.col("start").alias("episode_start"),
        add_seconds("end", window_seconds).alias("episode_end"),
        "windows",
        peak_col,
    )


def detect_alert_storms(
    messages: DataFrame,
    min_hosts: int = 3,
    min_host_fraction: float = 0.25,
    window_minutes: int = WINDOW_MINUTES,
) -> DataFrame:
    """Find runs of consecutive minutes in which many hosts alert at the same time.

    A minute qualifies if at least ``min_hosts`` hosts are alerting and they make up at least
    ``min_host_fraction`` of the hosts that ever alerted.
    """
    start_minute = period_index("window_start", MINUTE)
    alert_minutes = materialize(
        parse_alert_versions(messages)
        .dropna(subset="hostname")
        .withColumn(
            "minute",
            F.explode(F.sequence(start_minute, start_minute + window_minutes - 1)),
        )
        .select("hostname", "minute")
        .distinct()
    )
    threshold = max(
        min_hosts,
        min_host_fraction * alert_minutes.select("hostname").distinct().count(),
    )
    storm_minutes = (
        alert_minutes.groupBy(
            F.timestamp_seconds(F.col("minute") * MINUTE).alias("minute_start")
        )
        .agg(F.count("*").alias("peak_hosts"))
        .filter(F.col("peak_hosts") >= threshold)
    )
    minute_range = F.sequence(
        period_index("start", MINUTE), period_index("end", MINUTE)
    )
    return (
        sessionize(storm_minutes, [], "minute_start", MINUTE, {"peak_hosts": F.max})
        .withColumn("minute", F.explode(minute_range))
        .join(alert_minutes, "minute")
        .groupBy(
            F.col("start").alias("storm_start"),
            add_seconds("end", MINUTE).alias("storm_end"),
            "peak_hosts",
        )
        .agg(F.count_distinct("hostname").alias("hosts_involved"))
    )
