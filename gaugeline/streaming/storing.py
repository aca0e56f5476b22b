"""Ingestion jobs that store each message in a topic as a flattened row of raw strings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.times import PLAIN_TIME_FORMAT, parse_time
from gaugeline.records.alerts import ALERT_FIELDS, ALERT_RECORD
from gaugeline.records.metrics import METRIC_RECORD, parse_keyed_metrics
from gaugeline.sinks.lake import (
    LAKE_PARTITION_COLUMNS,
    METRICS_UPSERT_OPTIONS,
    to_lake_rows,
    with_month,
)
from gaugeline.sinks.partitioned import PartitionedTable
from gaugeline.sinks.upserts import UpsertSink, open_upsert_sink
from gaugeline.streaming.run import RunOptions
from gaugeline.streaming.settings import PARTITIONED_WRITE_SETTINGS


def open_metrics_table(location: str, template_df: DataFrame) -> UpsertSink:
    """Open a metrics upsert sink that keeps the most recently logged message per key."""
    return open_upsert_sink(location, template_df, **METRICS_UPSERT_OPTIONS)


def start_metrics_upsert(
    messages: DataFrame, run: RunOptions, *, table: str
) -> StreamingQuery:
    """Upsert flattened metric messages into a table keyed by host and timestamp.

    Malformed messages are not dropped: they all upsert into the row with the empty key.
    """
    metrics_df = parse_keyed_metrics(messages)
    return run.to_sink(metrics_df, open_metrics_table(table, metrics_df).upsert)


def start_metrics_lake(
    messages: DataFrame, run: RunOptions, *, lake: str
) -> StreamingQuery:
    """Append every metric message to a Parquet data lake partitioned by host and month."""
    return _start_lake_writer(
        to_lake_rows(METRIC_RECORD.flatten(messages)), run, lake, "parquet"
    )


def start_alert_archive(
    messages: DataFrame, run: RunOptions, *, archive: str
) -> StreamingQuery:
    """Append every version of every alert to a JSON archive partitioned by host and month."""
    alerts_df = ALERT_RECORD.flatten(messages, ALERT_FIELDS).select(*ALERT_FIELDS)
    archive_df = with_month(alerts_df, parse_time("window_start", PLAIN_TIME_FORMAT))
    return _start_lake_writer(archive_df, run, archive, "json")


def _start_lake_writer(
    df: DataFrame, run: RunOptions, path: str, file_format: str
) -> StreamingQuery:
    table = PartitionedTable.create(
        df.sparkSession, path, df.dtypes, LAKE_PARTITION_COLUMNS, file_format
    )
    return run.with_defaults(PARTITIONED_WRITE_SETTINGS).to_sink(df, table.append)
