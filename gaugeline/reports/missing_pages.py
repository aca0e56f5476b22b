"""Reports on 404 responses by client and by page."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.times import (
    HOUR,
    MINUTE,
    period_index,
    period_start,
    format_plain_time,
)
from gaugeline.functions.web import is_not_found, is_success
from gaugeline.operators.groups import top_per_group, with_group_totals
from gaugeline.operators.sequences import RangeAggregate, with_range_aggregates
from gaugeline.records.access import parse_not_found_requests, parse_requests
from gaugeline.records.layout import build_record_key
from gaugeline.session import materialize
from gaugeline.thresholds import NOT_FOUND_THRESHOLD


def aggregate_alerts_per_key(
    messages: DataFrame, threshold: int = NOT_FOUND_THRESHOLD
) -> DataFrame:
    """Aggregate 404 alerts per client and minute, keeping the highest-count alert's details."""
    detail_cols = ["access_path", "access_agent"]
    nulls_last = (
        sort_key for name in detail_cols for sort_key in (F.isnull(name), name)
    )
    top_alert = F.min_by(
        F.struct(*detail_cols, "count"), F.struct(-F.col("count"), *nulls_last)
    )
    key = build_record_key("host", format_plain_time("window_start")).alias("key")
    return (
        parse_not_found_requests(messages, "host", *detail_cols)
        .groupBy("host", period_start("ts", MINUTE).alias("window_start"), *detail_cols)
        .count()
        .filter(F.col("count") > threshold)
        .groupBy("host", "window_start")
        .agg(
            F.count("*").alias("alerts"),
            F.sum("count").alias("requests"),
            top_alert.alias("top"),
        )
        .select(key, "host", "window_start", "alerts", "requests", "top.*")
    )


def detect_rolling_bursts(
    messages: DataFrame, threshold: int = NOT_FOUND_THRESHOLD
) -> DataFrame:
    """Find 404 bursts in a rolling 60-second window and flag those the per-minute rule misses."""
    group_keys = ["host", "access_path", "access_agent"]
    counts = (
        parse_not_found_requests(messages, *group_keys)
        .groupBy(*group_keys, "ts")
        .count()
    )
    minute_window = Window.partitionBy(*group_keys, period_index("ts", MINUTE))
    return (
        with_range_aggregates(
            counts,
            group_keys,
            "ts",
            {"rolling_count": RangeAggregate(F.sum("count"), 1 - MINUTE)},
        )
        .withColumn(
            "missed_by_minute_rule", F.sum("count").over(minute_window) <= threshold
        )
        .filter(F.col("rolling_count") > threshold)
        .drop("count")
    )


def rank_missing_pages(messages: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each hour's most requested missing pages, with their share of the hour's 404s."""
    page_counts = (
        parse_not_found_requests(messages, "host", "access_path")
        .dropna(subset="page")
        .groupBy(period_start("ts", HOUR).alias("hour_start"), "page", "host")
        .count()
        .groupBy("hour_start", "page")
        .agg(F.sum("count").alias("requests"), F.count("host").alias("distinct_hosts"))
    )
    hourly_totals = page_counts.groupBy("hour_start").agg(
        F.sum("requests").alias("total")
    )
    share = (F.col("requests") / F.col("total")).alias("hour_share")
    return (
        top_per_group(page_counts, ["hour_start"], [F.desc("requests"), "page"], top_n)
        .join(hourly_totals, "hour_start")
        .select("hour_start", "rank", "page", "requests", "distinct_hosts", share)
    )


def find_removed_pages(
    messages: DataFrame, threshold: int = NOT_FOUND_THRESHOLD
) -> DataFrame:
    """Find pages with more than ``threshold`` 404s since their last successful response."""
    is_404 = is_not_found()
    # Aggregate each page's successes into one row; keep its 404s grouped by timestamp and client.
    responses = materialize(
        parse_requests(messages, "host", "access_path", "access_code")
        .filter((is_success() | is_404) & F.isnotnull("page"))
        .groupBy(
            "page",
            F.when(is_404, F.col("ts")).alias("failed_at"),
            F.when(is_404, F.col("host")).alias("host"),
        )
        .agg(F.count("*").alias("count"), F.max("ts").alias("latest"))
    )
    last_success_agg = {
        "last_ok": F.max(F.when(F.isnull("failed_at"), F.col("latest")))
    }
    return (
        with_group_totals(
            responses, ["page"], last_success_agg, spread_by=["failed_at", "host"]
        )
        .filter(F.col("failed_at") > F.col("last_ok"))
        .groupBy("page", "last_ok")
        .agg(
            F.min("failed_at").alias("missing_since"),
            F.sum("count").alias("not_found"),
            F.count_distinct("host").alias("distinct_hosts"),
        )
        .filter(F.col("not_found") > threshold)
    )
