"""Alert records exchanged between jobs, each holding one host's averages for one window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.numbers import parse_number
from gaugeline.functions.times import PLAIN_TIME_FORMAT, parse_time, format_plain_time
from gaugeline.records.layout import (
    RecordLayout,
    build_record_key,
    with_columns_computed_once,
)
from gaugeline.records.metrics import ALERT_MEASURES

ALERT_MEANS = tuple(f"avg_{measure}" for measure in ALERT_MEASURES)
ALERT_FIELDS = ("hostname", "window_start", "window_end", *ALERT_MEANS)
ALERT_RECORD = RecordLayout.flat(*ALERT_FIELDS, "key")


def format_alerts(alerts: DataFrame, host_col: str) -> DataFrame:
    """Convert all columns to strings and add a ``key`` from ``host_col`` and ``window_start``."""
    string_cols = {
        name: (
            format_plain_time(name)
            if dtype == "timestamp"
            else F.col(name).cast("string")
        )
        for name, dtype in alerts.dtypes
    }
    return alerts.withColumns(string_cols).withColumn(
        "key", build_record_key(host_col, "window_start")
    )


def with_numeric_means(alerts: DataFrame) -> DataFrame:
    """Parse the four mean columns from strings to doubles."""
    return alerts.withColumns(
        {name: parse_number(name, "double") for name in ALERT_MEANS}
    )


def parse_alert_versions(messages: DataFrame) -> DataFrame:
    """Return ``message_id`` and the typed fields of the messages with a valid ``window_start``."""
    bounds = {
        name: parse_time(name, PLAIN_TIME_FORMAT)
        for name in ("window_start", "window_end")
    }
    typed_df = with_columns_computed_once(
        ALERT_RECORD.flatten(messages, ALERT_FIELDS), bounds
    )
    valid_df = typed_df.filter(F.isnotnull("window_start"))
    return with_numeric_means(valid_df).select("message_id", *ALERT_FIELDS)
