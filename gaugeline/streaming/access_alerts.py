"""Jobs that count web requests over event-time windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.sketches import distinct_sketch
from gaugeline.functions.web import NOT_FOUND, is_not_found
from gaugeline.operators.windows import TimeWindowSpec
from gaugeline.records.access import REQUEST_GROUP_KEYS, parse_requests
from gaugeline.records.alerts import format_alerts
from gaugeline.streaming.run import RunOptions
from gaugeline.thresholds import ACCESS_WINDOWS, NOT_FOUND_THRESHOLD

STATUS_WINDOWS = TimeWindowSpec("1 minute")
SPREAD_WINDOWS = TimeWindowSpec("10 minutes", "5 minutes", ACCESS_WINDOWS.lateness)


def start_status_alerts(
    messages: DataFrame,
    run: RunOptions,
    *,
    table: str,
    code: int = NOT_FOUND,
    threshold: int = NOT_FOUND_THRESHOLD,
    windows: TimeWindowSpec = ACCESS_WINDOWS,
    typed: bool = False,
) -> StreamingQuery:
    """Alert when a client gets status ``code`` for a path over ``threshold`` times in a window.

    Only requests with that status are kept in state, but all traffic advances the watermark.
    Unless ``typed`` is set, columns are strings, with a ``key`` built from host and window. Alerts
    that share that key but differ in path or user agent are separate rows.
    """
    counts_df = windows.aggregate(
        parse_requests(messages, *REQUEST_GROUP_KEYS),
        "ts",
        REQUEST_GROUP_KEYS,
        {"count": F.count("*")},
        where=F.col("access_code") == code,
    )
    # Counts only increase, so alerts never need to be retracted.
    alerts_df = counts_df.filter(F.col("count") > threshold).select(
        "host",
        "window_start",
        "window_end",
        "access_code",
        "access_path",
        "access_agent",
        "count",
    )
    output_df = alerts_df if typed else format_alerts(alerts_df, "host")
    return run.to_keyed_table(output_df, table, ["window_start", *REQUEST_GROUP_KEYS])


def start_status_counts(
    messages: DataFrame,
    run: RunOptions,
    *,
    table: str,
    windows: TimeWindowSpec = STATUS_WINDOWS,
) -> StreamingQuery:
    """Count requests per window and status code, with the message ID range for each count.

    By default no late data is dropped, so state grows by one row per minute and status code.
    """
    aggs = {
        "requests": F.count("*"),
        "first_message_id": F.min("message_id"),
        "last_message_id": F.max("message_id"),
    }
    counts_df = windows.aggregate(
        parse_requests(messages, "access_code"), "ts", ["access_code"], aggs
    )
    key_cols = ["window_start", "access_code"]
    return run.to_keyed_table(counts_df.select(*key_cols, *aggs), table, key_cols)


def start_not_found_spread(
    messages: DataFrame,
    run: RunOptions,
    *,
    table: str,
    windows: TimeWindowSpec = SPREAD_WINDOWS,
) -> StreamingQuery:
    """Estimate distinct clients and pages with 404s per window, using fixed-size HLL sketches."""
    aggs = {
        "not_found": F.count("*"),
        "distinct_hosts": F.hll_sketch_estimate(distinct_sketch("host")),
        "distinct_pages": F.hll_sketch_estimate(distinct_sketch("page")),
    }
    requests_df = parse_requests(messages, "host", "access_code", "access_path")
    counts_df = windows.aggregate(requests_df, "ts", [], aggs, where=is_not_found())
    return run.to_keyed_table(counts_df, table, ["window_start"])
