"""Reports that join web requests with the metrics of the host that served them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.web import is_server_error
from gaugeline.operators.asof import join_as_of
from gaugeline.operators.groups import latest_per_key
from gaugeline.operators.windows import TimeWindowSpec, aggregate_host_means
from gaugeline.records.access import parse_requests
from gaugeline.records.metrics import CPU_TOTAL, DISK_WRITES, parse_samples_with_host
from gaugeline.thresholds import DISK_WRITE_THRESHOLD, METRIC_WINDOWS


def join_requests_with_load(
    access: DataFrame, metrics: DataFrame, max_age: int = 30
) -> DataFrame:
    """As-of join each request to its server's latest sample, at most ``max_age`` seconds old."""
    measures = [CPU_TOTAL, DISK_WRITES]
    sample_keys = ["web_server", "sample_time"]
    samples = (
        parse_samples_with_host(metrics, measures)
        .withColumnsRenamed({"hostname": "web_server", "event_time": "sample_time"})
        .select(*sample_keys, "message_id", *measures)
    )
    deduplicated_samples = latest_per_key(samples, sample_keys, "message_id").drop(
        "message_id"
    )
    requests = parse_requests(access, "access_code").select(
        "message_id", "web_server", "ts", "access_code"
    )
    return join_as_of(
        requests, deduplicated_samples, ["web_server"], "ts", "sample_time", max_age
    )


def summarize_traffic_during_alerts(
    metrics: DataFrame,
    access: DataFrame,
    measure: str = DISK_WRITES,
    threshold: float = DISK_WRITE_THRESHOLD,
    windows: TimeWindowSpec = METRIC_WINDOWS,
) -> DataFrame:
    """Count requests, server errors and affected clients per window with a mean over ``threshold``."""
    mean_col = f"avg_{measure}"
    join_keys = ["hostname", "window_start"]
    means = aggregate_host_means(
        parse_samples_with_host(metrics, [measure]), windows, [measure]
    )
    counts = {
        "requests": F.count("*"),
        "server_errors": F.count_if(is_server_error()),
        "affected_hosts": F.count_distinct(F.when(is_server_error(), F.col("host"))),
    }
    requests = parse_requests(access, "host", "access_code").withColumnRenamed(
        "web_server", "hostname"
    )
    traffic = windows.aggregate(requests, "ts", ["hostname"], counts)
    return (
        means.filter(F.col(mean_col) > threshold)
        .join(traffic, join_keys, "left")
        .select(*join_keys, mean_col, *counts)
        .fillna(0, list(counts))
    )
