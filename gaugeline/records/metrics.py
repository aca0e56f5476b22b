"""Metric records: one host's CPU, memory, disk, paging, network and system readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import parse_number
from gaugeline.functions.times import MINUTE, parse_time, period_start
from gaugeline.records.layout import (
    RecordLayout,
    build_record_key,
    with_columns_computed_once,
)

# Wire format: (group nested under "dstat", flat column prefix, field names).
_MEASURE_GROUPS = (
    ("total_cpu_usage", "cpu_usage_", ("usr", "sys", "idl", "wai", "hiq", "siq")),
    ("memory_usage", "mem_usage_", ("used", "buff", "free", "cach")),
    ("dsk/total", "dsk_total_", ("writ", "read")),
    ("paging", "paging_usage_", ("in", "out")),
    ("net/total", "net_total_", ("recv", "send")),
    ("system", "system_usage_", ("int", "csw")),
)
_MEASURE_PATHS = {
    prefix + leaf: ("dstat", group, leaf)
    for group, prefix, leaves in _MEASURE_GROUPS
    for leaf in leaves
}

METRIC_RECORD = RecordLayout(
    {"hostname": ("hostname",), "time": ("@timestamp",), **_MEASURE_PATHS}
)

REPORTED_MEASURES = tuple(_MEASURE_PATHS)
CPU_TOTAL = "cpu_usage_total"
DISK_WRITES = "dsk_total_writ"
MEMORY_USED = "mem_usage_used"
MEMORY_PARTS = (MEMORY_USED, "mem_usage_buff", "mem_usage_free", "mem_usage_cach")
ALL_MEASURES = (*REPORTED_MEASURES, CPU_TOTAL)
ALERT_MEASURES = (CPU_TOTAL, DISK_WRITES, "dsk_total_read", MEMORY_USED)

# Non-idle CPU states, in summation order.
_BUSY_STATES = (
    "cpu_usage_usr",
    "cpu_usage_sys",
    "cpu_usage_wai",
    "cpu_usage_hiq",
    "cpu_usage_siq",
)


def parse_keyed_metrics(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the metric fields as raw strings, plus ``key``, ``message_id`` and ``extra_cols``."""
    key = build_record_key("hostname", "time").alias("key")
    return METRIC_RECORD.flatten(messages).select(
        *METRIC_RECORD.columns, key, "message_id", *extra_cols
    )


def cast_metrics(
    flat_df: DataFrame, measures: Sequence[str] = ALL_MEASURES
) -> DataFrame:
    """Cast the selected measures from strings to floats and add ``event_time``."""
    numeric_cols = {name: parse_number(name) for name in _get_required_fields(measures)}
    typed_df = with_columns_computed_once(
        flat_df, {"event_time": parse_time("time"), **numeric_cols}
    )
    if CPU_TOTAL in measures:
        return typed_df.withColumn(CPU_TOTAL, F.expr(" + ".join(_BUSY_STATES)))
    return typed_df


def typed_metrics(
    messages: DataFrame, measures: Sequence[str] = ALL_MEASURES
) -> DataFrame:
    """Replace each message's payload with ``hostname``, ``event_time`` and the selected measures."""
    flat_df = METRIC_RECORD.flatten(
        messages, ["hostname", "time", *_get_required_fields(measures)]
    )
    envelope_cols = [name for name in messages.columns if name != "payload"]
    return cast_metrics(flat_df, measures).select(
        *envelope_cols, "hostname", "event_time", *measures
    )


def parse_samples(
    messages: DataFrame, measures: Sequence[str] = ALERT_MEASURES
) -> DataFrame:
    """Parse messages into typed samples, dropping those without a valid ``event_time``."""
    return typed_metrics(messages, measures).filter(F.isnotnull("event_time"))


def parse_samples_with_host(
    messages: DataFrame, measures: Sequence[str] = ALERT_MEASURES
) -> DataFrame:
    """Return the samples with a non-null ``hostname``."""
    return parse_samples(messages, measures).filter(F.isnotnull("hostname"))


def parse_complete_samples(messages: DataFrame, *measures: str) -> DataFrame:
    """Return the samples where ``hostname`` and all of ``measures`` are non-null."""
    return parse_samples_with_host(messages, measures).dropna(subset=measures)


def compute_minute_means(messages: DataFrame, measure: str = CPU_TOTAL) -> DataFrame:
    """Return a measure's ``minute_mean`` for each ``hostname`` and ``minute_start`` with data."""
    minute = period_start("event_time", MINUTE).alias("minute_start")
    mean = F.avg(measure).alias("minute_mean")
    return (
        parse_complete_samples(messages, measure).groupBy("hostname", minute).agg(mean)
    )


def _get_required_fields(measures: Sequence[str]) -> list[str]:
    """Return the source fields required to compute ``measures``."""
    if unknown := set(measures) - set(ALL_MEASURES):
        raise ValueError(f"unknown measures: {sorted(unknown)}")
    required = {*measures, *(_BUSY_STATES if CPU_TOTAL in measures else ())}
    return [name for name in REPORTED_MEASURES if name in required]
