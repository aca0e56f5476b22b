"""Monthly usage per host: disk I/O volume, network volume and sustained bandwidth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import MINUTE, period_index
from gaugeline.operators.groups import alias_columns
from gaugeline.records.metrics import cast_metrics

# Maps each volume column to its source rate column (bytes per second).
_RATES = {
    "bytes_written": "dsk_total_writ",
    "bytes_read": "dsk_total_read",
    "bytes_received": "net_total_recv",
    "bytes_sent": "net_total_send",
}


def compute_monthly_usage(
    lake_rows: DataFrame, interval_seconds: int = 10
) -> DataFrame:
    """Aggregate usage per host and month, assuming each reading covers ``interval_seconds``.

    Samples with the same host and timestamp are averaged into one reading, ignoring negative rates.
    ``p95_send_rate`` is the standard billing metric: the 95th percentile of five-minute means.
    """
    mean_aggs = {
        name: F.avg(F.when(F.col(rate) >= 0, F.col(rate)))
        for name, rate in _RATES.items()
    }
    readings = (
        cast_metrics(lake_rows.filter(F.col("hostname") != ""), list(_RATES.values()))
        .dropna(subset="event_time")
        .groupBy("hostname", "month", "event_time")
        .agg(*alias_columns(mean_aggs))
    )
    window_totals = readings.groupBy(
        "hostname", "month", period_index("event_time", 5 * MINUTE)
    ).agg(
        F.count("*").alias("readings"),
        F.avg("bytes_sent").alias("send_rate"),
        *(F.sum(name).alias(name) for name in _RATES),
    )
    # collect_list is bounded: a month has fewer than 9,000 windows, regardless of data volume.
    sorted_rates = F.array_sort(F.collect_list("send_rate"))
    p95_rank = F.ceil(95 * F.count("send_rate") / 100).cast("int")
    return window_totals.groupBy("hostname", "month").agg(
        F.sum("readings").alias("readings"),
        *((interval_seconds * F.sum(name)).alias(name) for name in _RATES),
        F.get(sorted_rates, p95_rank - 1).alias("p95_send_rate"),
    )
