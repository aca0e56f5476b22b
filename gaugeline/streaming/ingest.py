"""Streaming jobs that ingest log files and collected records into topics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.json_text import drop_json_fields
from gaugeline.records.access import LOG_RECORD, parse_log_lines
from gaugeline.records.routes import METRIC_ROUTES, TOPIC, TOPIC_FIELD, route_records
from gaugeline.records.sensors import parse_sensor_readings
from gaugeline.sinks.partitioned import PartitionedTable
from gaugeline.sinks.staging import Batch
from gaugeline.sources.topics import open_topic
from gaugeline.streaming.routing import routed_records_to_messages
from gaugeline.streaming.run import RunOptions

_LINE_TO_MESSAGE_COLUMNS = {"line_id": "message_id", "line": "payload"}


def start_line_forwarding(
    lines: DataFrame, run: RunOptions, *, topic: str
) -> StreamingQuery:
    """Publish every line unchanged, for files that already contain one JSON message per line."""
    return run.to_sink(
        lines.withColumnsRenamed(_LINE_TO_MESSAGE_COLUMNS), open_topic(topic).publish
    )


def start_sensor_ingest(
    lines: DataFrame, run: RunOptions, *, topic: str
) -> StreamingQuery:
    """Publish JSON sensor log lines that report a state, dropping only the topic field."""
    messages_df = parse_sensor_readings(lines).select(
        F.col("line_id").alias("message_id"),
        "sender",
        drop_json_fields(F.col("line"), [TOPIC_FIELD]).alias("payload"),
    )
    return run.to_sink(messages_df, open_topic(topic).publish)


def start_access_log_ingest(
    lines: DataFrame, run: RunOptions, *, topic: str, rejects: str | None = None
) -> StreamingQuery:
    """Parse web access logs and publish each request as a JSON record with a UTC timestamp.

    Malformed lines are counted in the query's ``access_log`` observed metrics. If ``rejects`` is
    set, they are also appended to that directory, partitioned by server.
    """
    is_malformed = ~F.col("fits")
    counts = [F.count("*").alias("lines"), F.count_if(is_malformed).alias("rejected")]
    parsed_df = parse_log_lines(lines).observe("access_log", *counts)
    output_line = (
        F.when(is_malformed, F.col("line")).otherwise(LOG_RECORD.nest()).alias("line")
    )
    reject_table = rejects and PartitionedTable.create(
        lines.sparkSession,
        rejects,
        lines["line_id", "sender", "line"].dtypes,
        ["sender"],
        "json",
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        messages_df = batch_df.filter("fits").withColumnsRenamed(
            _LINE_TO_MESSAGE_COLUMNS
        )
        open_topic(topic).publish(messages_df, batch)
        if reject_table:
            reject_table.append(batch_df.filter(is_malformed), batch)
        run.echo(messages_df)

    return run.for_each_batch(
        parsed_df.select("line_id", "sender", "fits", output_line),
        write_batch,
        "append",
    )


def start_metrics_ingest(
    records: DataFrame, run: RunOptions, *, topic: str
) -> StreamingQuery:
    """Timestamp newly collected metric records and publish them."""
    metrics_df = route_records(records, METRIC_ROUTES).filter(F.col("kind") == TOPIC)
    return run.to_sink(
        routed_records_to_messages(metrics_df), open_topic(topic).publish
    )
