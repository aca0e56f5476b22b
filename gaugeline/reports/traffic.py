"""Web traffic by server and by client."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.sketches import distinct_sketch
from gaugeline.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    calendar_periods,
    correct_clock_skew,
    period_start,
    seconds_between,
    add_seconds,
)
from gaugeline.functions.web import bytes_sent, is_not_found, is_server_error
from gaugeline.operators.groups import with_group_totals
from gaugeline.operators.sequences import RangeAggregate, with_range_aggregates
from gaugeline.operators.windows import TimeWindowSpec
from gaugeline.records.access import REQUEST_GROUP_KEYS, parse_requests
from gaugeline.session import materialize
from gaugeline.thresholds import ACCESS_WINDOWS

# For a frequent-items sketch tracking k items, the count error is below this factor * total / k.
_SKETCH_ERROR_FACTOR = 3.5


def count_requests(
    messages: DataFrame, windows: TimeWindowSpec = ACCESS_WINDOWS
) -> DataFrame:
    """Count requests per window, client, status, path and agent, with no alert filter."""
    requests = parse_requests(messages, *REQUEST_GROUP_KEYS)
    counts = windows.aggregate(
        requests, "ts", REQUEST_GROUP_KEYS, {"count": F.count("*")}
    )
    return counts.select(
        "host",
        "window_start",
        "window_end",
        "access_code",
        "access_path",
        "access_agent",
        "count",
    )


def compute_status_rates(
    messages: DataFrame, window_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Compute each server's traffic and error rate per window, and its trailing-hour error rate."""
    window_totals = (
        parse_requests(messages, "access_code", "access_size")
        .groupBy("web_server", period_start("ts", window_seconds).alias("window_start"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_not_found()).alias("not_found"),
            F.count_if(is_server_error()).alias("server_errors"),
            F.try_sum(bytes_sent()).alias("bytes_sent"),
        )
    )
    trailing_hour_aggs = {
        "hour_requests": RangeAggregate(F.sum("requests"), window_seconds - HOUR),
        "hour_errors": RangeAggregate(F.sum("server_errors"), window_seconds - HOUR),
    }
    return with_range_aggregates(
        window_totals, ["web_server"], "window_start", trailing_hour_aggs
    ).select(
        *window_totals.columns,
        (F.col("server_errors") / F.col("requests")).alias("error_rate"),
        (F.col("hour_errors") / F.col("hour_requests")).alias("hour_error_rate"),
    )


def detect_traffic_drops(
    messages: DataFrame, window_seconds: int = 5 * MINUTE, min_ratio: float = 0.25
) -> DataFrame:
    """Find windows where a server's traffic is below ``min_ratio`` of the preceding hour's mean.

    An unreachable server logs no errors, so status code rules cannot detect it. Each window's
    count is exploded into the following windows, which also creates rows for empty windows.
    The mean covers only the time since the server's first request, and requests with over a day of
    clock skew use their receive time. Windows that were still open when the last message arrived
    are excluded.
    """
    lookback_windows = HOUR // window_seconds
    age = F.col("age")
    count = F.col("count")
    counts = materialize(
        parse_requests(messages)
        .dropna(subset="web_server")
        .groupBy(
            "web_server",
            period_start(correct_clock_skew("ts"), window_seconds).alias(
                "counted_start"
            ),
        )
        .count()
    )
    first_start_agg = {"first_start": F.min("counted_start")}
    baseline_windows = F.least(
        seconds_between("first_start", "window_start") / window_seconds,
        F.lit(lookback_windows),
    )
    is_closed = (
        add_seconds("window_start", window_seconds)
        <= messages.agg(F.max("received_at")).scalar()
    )
    return (
        with_group_totals(counts, ["web_server"], first_start_agg, ["counted_start"])
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(lookback_windows))))
        .withColumn("window_start", add_seconds("counted_start", age * window_seconds))
        .groupBy("web_server", "window_start")
        .agg(
            F.sum(F.when(age == 0, count).otherwise(0)).alias("requests"),
            F.try_divide(F.sum(F.when(age > 0, count)), F.max(baseline_windows)).alias(
                "expected"
            ),
        )
        .filter(is_closed & (F.col("requests") < F.col("expected") * min_ratio))
    )


def build_client_sketches(messages: DataFrame) -> DataFrame:
    """Compute the ``requests`` count and a mergeable ``clients`` sketch per server and hour."""
    return (
        parse_requests(messages, "host")
        .dropna(subset=["host", "web_server"])
        .groupBy("web_server", period_start("ts", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("requests"), distinct_sketch("host").alias("clients"))
    )


def estimate_distinct_clients(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients by hour, day and month, per server and site-wide (null server).

    Merges the hourly sketches from :func:`build_client_sketches`.
    """
    return (
        sketches.withColumn("web_server", F.explode(F.array("web_server", F.lit(None))))
        .select("*", F.inline(calendar_periods("hour_start")))
        .groupBy("grain", "period_start", "web_server")
        .agg(
            F.sum("requests").alias("requests"),
            F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("distinct_hosts"),
        )
    )


def find_heavy_hitters(
    messages: DataFrame, min_share: float = 0.01, max_error: float = 0.001
) -> DataFrame:
    """Find the clients, pages and agents with at least ``min_share`` of a day's requests.

    Builds a fixed-size frequent-items sketch per day and dimension in one pass. Counts are accurate
    to within ``max_error`` of the total, so items up to ``2 * max_error`` below ``min_share`` may
    also be returned.
    """
    cutoff_share = min_share - max_error
    max_items_tracked = math.ceil(_SKETCH_ERROR_FACTOR / max_error)
    k = math.ceil(2 / cutoff_share)
    top_items = F.call_function(
        "approx_top_k", F.col("item"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        parse_requests(messages, "host", "access_path", "access_agent")
        .withColumns(
            {"day_start": period_start("ts", DAY), "agent": F.col("access_agent")}
        )
        .unpivot("day_start", ["host", "page", "agent"], "dimension", "item")
        .dropna(subset="item")
        .groupBy("day_start", "dimension")
        .agg(F.count("*").alias("total"), top_items.alias("top"))
        .select("day_start", "dimension", "total", F.inline("top"))
        .filter(F.col("count") >= F.col("total") * cutoff_share)
        .select("day_start", "dimension", "item", "total", "count")
        .withColumnRenamed("count", "estimated_requests")
    )
