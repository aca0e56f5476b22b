"""Jobs on per-host sliding-window means: threshold alerts, alert changes and closed windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.json_text import to_json_record
from gaugeline.functions.times import format_month, format_plain_time
from gaugeline.operators.groups import null_safe_join
from gaugeline.operators.windows import TimeWindowSpec, aggregate_host_means
from gaugeline.records.alerts import format_alerts
from gaugeline.records.layout import build_record_key
from gaugeline.records.metrics import ALERT_MEASURES, DISK_WRITES, parse_samples
from gaugeline.session import cached
from gaugeline.sinks.keyed import KeyedTable
from gaugeline.sinks.partitioned import PartitionedTable
from gaugeline.sinks.staging import Batch
from gaugeline.sinks.upserts import open_upsert_sink
from gaugeline.sources.topics import open_topic
from gaugeline.streaming.run import RunOptions
from gaugeline.thresholds import DISK_WRITE_THRESHOLD, METRIC_WINDOWS

HOST_WINDOW_KEYS = ("window_start", "hostname")


def start_mean_alerts(
    messages: DataFrame,
    run: RunOptions,
    *,
    table: str | None = None,
    topic: str | None = None,
    measure: str = DISK_WRITES,
    threshold: float = DISK_WRITE_THRESHOLD,
    windows: TimeWindowSpec = METRIC_WINDOWS,
    typed: bool = False,
) -> StreamingQuery:
    """Alert on hosts whose sliding-window mean of a measure exceeds a threshold.

    ``table`` stores the active alerts; a window is deleted once its mean no longer exceeds the
    threshold. ``topic`` receives a JSON message whenever an alerting window gains a sample. Both
    use string fields and a ``key``. With ``typed``, the table instead stores timestamps, numeric
    values and the sample count.
    """
    if table is None and topic is None:
        raise ValueError("the alerts need a table or a topic to go to")
    measures = list(dict.fromkeys([*ALERT_MEASURES, measure]))
    means_df = aggregate_host_means(
        parse_samples(messages, measures), windows, measures, peak=F.max(measure)
    )
    # A window with no value above the threshold has never alerted, so it needs neither
    # an upsert nor a delete.
    candidates_df = means_df.filter(F.col("peak") > threshold).drop("peak")
    is_alerting = F.col(f"avg_{measure}").cast("double") > threshold

    def format_as_strings(typed_df: DataFrame) -> DataFrame:
        return format_alerts(typed_df.drop("samples"), "hostname")

    output_df, key_columns = (
        (candidates_df, HOST_WINDOW_KEYS)
        if typed
        else (format_as_strings(candidates_df), ["key"])
    )
    if topic is None:
        return run.to_keyed_table(output_df, table, key_columns, keep=is_alerting)
    sink = open_upsert_sink(table, output_df, key_columns) if table else None
    message_columns = [
        F.col("key").alias("message_key"),
        to_json_record("*").alias("payload"),
    ]

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if sink:
            sink.upsert(batch_df, batch, keep=is_alerting)
        alerts_df = batch_df.filter(is_alerting)
        open_topic(topic).publish(
            (format_as_strings(alerts_df) if typed else alerts_df).select(
                message_columns
            ),
            batch,
        )
        run.echo(alerts_df)

    return run.for_each_batch(output_df, write_batch)


def start_alert_changes(
    messages: DataFrame,
    run: RunOptions,
    *,
    table: str,
    topic: str,
    measure: str = DISK_WRITES,
    threshold: float = DISK_WRITE_THRESHOLD,
    windows: TimeWindowSpec = METRIC_WINDOWS,
) -> StreamingQuery:
    """Publish a change event for each mean alert that a batch raises, updates or clears.

    ``table`` stores the currently alerting windows. Messages are keyed by host and window.
    For sources without polls, ``poll_no`` falls back to the 1-based batch number.
    """
    mean_column = f"avg_{measure}"
    extra_aggregates = {"peak": F.max(measure), "poll_no": F.max("poll_no")}
    means_df = aggregate_host_means(
        parse_samples(messages, [measure]), windows, [measure], **extra_aggregates
    )
    candidates_df = means_df.filter(F.col("peak") > threshold)
    schema = candidates_df.select(*HOST_WINDOW_KEYS, mean_column).dtypes
    alert_table = KeyedTable.create(
        messages.sparkSession, table, schema, HOST_WINDOW_KEYS
    )

    is_alerting = F.col(mean_column) > threshold
    was_alerting = F.isnotnull("previous_mean")
    change_type = (
        F.when(is_alerting & was_alerting, "updated")
        .when(is_alerting, "raised")
        .when(was_alerting, "cleared")
    )
    payload_fields = [
        "poll_no",
        "hostname",
        "window_start",
        "change",
        "samples",
        mean_column,
    ]
    message_columns = [
        build_record_key("hostname", format_plain_time("window_start")).alias(
            "message_key"
        ),
        to_json_record(*payload_fields).alias("payload"),
    ]

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        # The table is written last, so a replayed batch is compared with the same alert state.
        if alert_table.holds(batch):
            return
        stored_df = alert_table.read_around(batch_df)
        previous_df = stored_df.withColumnRenamed(mean_column, "previous_mean")
        current_df = batch_df.fillna(batch.number + 1, "poll_no")
        joined_df = null_safe_join(current_df, previous_df, HOST_WINDOW_KEYS, "left")
        with cached(
            joined_df.withColumn("change", change_type).dropna(subset="change")
        ) as changes_df:
            open_topic(topic).publish(changes_df.select(message_columns), batch)
            run.echo(changes_df)
            alert_table.upsert(changes_df, batch, keep=is_alerting)

    return run.for_each_batch(candidates_df, write_batch)


def parse_alert_changes(messages: DataFrame, measure: str = DISK_WRITES) -> DataFrame:
    """Parse messages published by :func:`start_alert_changes` into typed rows."""
    schema = (
        "poll_no int, hostname string, window_start timestamp, change string, samples bigint,"
        f" avg_{measure} double"
    )
    return messages.select(F.inline(F.array(F.from_json("payload", schema))))


def start_closed_windows(
    messages: DataFrame,
    run: RunOptions,
    *,
    folder: str,
    windows: TimeWindowSpec = METRIC_WINDOWS,
) -> StreamingQuery:
    """Append each host's sliding-window means once, after the watermark closes the window."""
    means_df = aggregate_host_means(parse_samples(messages), windows, ALERT_MEASURES)
    means_df = means_df.withColumn("month", format_month("window_start"))
    table = PartitionedTable.create(
        messages.sparkSession, folder, means_df.dtypes, ["month"]
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.append(batch_df, batch)
        run.echo(batch_df)

    return run.for_each_batch(means_df, write_batch, mode="append")
