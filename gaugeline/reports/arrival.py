"""Reports on ingestion lag and late, out-of-order records."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    period_index,
    period_start,
    seconds_between,
)
from gaugeline.operators.groups import salted_join
from gaugeline.operators.sequences import with_preceding_aggregates
from gaugeline.records.access import parse_requests
from gaugeline.records.metrics import parse_samples
from gaugeline.session import materialize

LAG_LIMITS = {"metrics": 3 * MINUTE, "access": 2 * MINUTE}
CANDIDATE_LATENESS_SECONDS = (0, 30, 60, 120, 180, 300, 600, 1800, 3600)


def extract_arrivals(
    metric_messages: DataFrame, access_messages: DataFrame
) -> DataFrame:
    """Union both feeds' timestamped records, with machine, message ID, arrival and event time."""
    envelope_cols = ["message_id", "received_at"]
    metrics = parse_samples(metric_messages, []).select(
        F.lit("metrics"), "sender", *envelope_cols, "event_time"
    )
    access = parse_requests(access_messages).select(
        F.lit("access"), "web_server", *envelope_cols, "ts"
    )
    return metrics.union(access).toDF("feed", "machine", *envelope_cols, "event_time")


def build_lag_report(
    records: DataFrame, limits: Mapping[str, int] = LAG_LIMITS
) -> DataFrame:
    """Summarize the lag of :func:`extract_arrivals` records per feed, machine and hour.

    Exact percentiles come from a histogram of whole-second lags, which avoids sorting the records.
    """
    group_keys = ["feed", "machine", "hour_start"]
    lag_counts = records.groupBy(
        "feed",
        "machine",
        period_start("received_at", HOUR).alias("hour_start"),
        seconds_between("event_time", "received_at").alias("lag"),
    ).count()
    window_spec = Window.partitionBy(*group_keys)
    ranked_df = lag_counts.withColumns(
        {
            "rank": F.sum("count").over(window_spec.orderBy("lag")),
            "all": F.sum("count").over(window_spec),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(
            F.when(F.col("rank") * 100 >= F.col("all") * percent, F.col("lag"))
        )

    limit = F.coalesce(
        *(F.when(F.col("feed") == feed, limits[feed]) for feed in limits)
    )
    return ranked_df.groupBy(*group_keys).agg(
        F.sum("count").alias("messages"),
        F.min("lag").alias("min_lag"),
        percentile(50).alias("median_lag"),
        percentile(99).alias("p99_lag"),
        F.max("lag").alias("max_lag"),
        F.sum(F.when(F.col("lag") > limit, F.col("count")).otherwise(0)).alias(
            "over_limit"
        ),
    )


def count_late_drops(
    records: DataFrame, limits: Sequence[int] = CANDIDATE_LATENESS_SECONDS
) -> DataFrame:
    """Count the worst-case late drops from one-minute windows for each allowed lateness limit.

    ``records`` is the output of :func:`extract_arrivals`. In the worst case, the watermark advances
    with every record. A window then closes at the first message whose event time is at least the
    limit past the window's end, and its subsequent messages are late. The closing message is found
    from time buckets, which avoids sorting the log.
    """
    records = materialize(records.select("feed", "message_id", "event_time"))
    windowed_df = records.withColumn("minute", period_index("event_time", MINUTE))
    closing_messages = materialize(_find_window_closing_messages(windowed_df, limits))
    late_counts = [
        F.struct(
            F.lit(limit).alias("limit_seconds"),
            F.count_if(F.col("message_id") > F.col(f"closed_{limit}")).alias(
                "late_records"
            ),
        )
        for limit in limits
    ]
    return (
        salted_join(
            windowed_df, closing_messages, ["feed", "minute"], spread_by=["message_id"]
        )
        .groupBy("feed")
        .agg(F.count("*").alias("records"), F.array(*late_counts).alias("late"))
        .select("feed", "records", F.inline("late"))
        .select("feed", "limit_seconds", "records", "late_records")
        .withColumn("late_share", F.col("late_records") / F.col("records"))
    )


def _find_window_closing_messages(
    records: DataFrame, limits: Sequence[int]
) -> DataFrame:
    """Return the ID of the window-closing message per feed and minute, as ``closed_<limit>``."""
    bucket_seconds = math.gcd(MINUTE, *limits)
    bucket_start = (period_index("event_time", bucket_seconds) * bucket_seconds).alias(
        "second"
    )
    buckets = records.groupBy("feed", "minute", bucket_start).agg(
        F.min("message_id").alias("first")
    )
    deadlines = (
        buckets.select("feed", "minute")
        .distinct()
        .withColumn("limit", F.explode(F.lit(list(limits))))
        .withColumn("second", (F.col("minute") + 1) * MINUTE + F.col("limit"))
    )
    # In descending time order, a deadline is preceded by all buckets that start at or after it.
    closing_ids = with_preceding_aggregates(
        buckets.unionByName(deadlines, allowMissingColumns=True),
        ["feed"],
        order=[F.desc("second"), F.asc_nulls_first("limit")],
        block=-F.floor(F.col("second") / DAY),
        totals={"closed": (F.min, F.col("first"))},
    )
    pivot_cols = (
        F.min(F.when(F.col("limit") == limit, F.col("closed"))).alias(f"closed_{limit}")
        for limit in limits
    )
    return closing_ids.groupBy("feed", "minute").agg(*pivot_cols)
