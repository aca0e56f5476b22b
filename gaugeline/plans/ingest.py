"""Ingestion of log files and collector records into topics, files and tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.plans.workspace import Workspace
from gaugeline.records.access import LOG_RECORD
from gaugeline.records.metrics import METRIC_RECORD
from gaugeline.records.routes import ACCESS_TOPIC, METRICS_TOPIC, SENSOR_TOPIC
from gaugeline.records.sensors import parse_sensor_readings
from gaugeline.sources.replay import PollReplay
from gaugeline.sources.topics import FolderTopic, stream_broker_records
from gaugeline.streaming.bridge import (
    LEGACY_TOPIC_NAMES,
    start_topic_bridge,
    with_origin,
)
from gaugeline.streaming.ingest import (
    start_access_log_ingest,
    start_metrics_ingest,
    start_sensor_ingest,
)
from gaugeline.streaming.routing import (
    start_tag_grep,
    start_tag_routing,
    start_tag_tables,
)


def sensor_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the sensor lines that report a state, and return the messages."""
    ws = Workspace(spark, data_dir)
    lines = ws.stream("sensor_lines")
    start_sensor_ingest(
        lines, ws.once(), topic=ws.path(SENSOR_TOPIC)
    ).awaitTermination()
    return (
        parse_sensor_readings(ws.read_topic(SENSOR_TOPIC), source="payload")
        .withColumnsRenamed({"message_id": "line_id", "sender": "device"})
        .select("line_id", "device", "topic", "event_time", "main", "payload")
    )


def access_log_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the access logs into JSON messages, and return the flattened messages."""
    published = LOG_RECORD.flatten(
        _ingest_access_logs(spark, data_dir).read_topic(ACCESS_TOPIC)
    )
    return published.select(
        F.col("message_id").alias("line_id"), "topic", *LOG_RECORD.columns
    )


def access_log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the access log lines rejected during ingestion, for troubleshooting."""
    rejects = _ingest_access_logs(spark, data_dir).read_partitioned("rejects")
    return rejects.withColumnRenamed("sender", "web_server")


def metrics_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Timestamp and publish the collected metric records, and return the flattened messages."""
    ws = Workspace(spark, data_dir)
    records = ws.stream("collector_records")
    start_metrics_ingest(
        records, ws.once(), topic=ws.path(METRICS_TOPIC)
    ).awaitTermination()
    published = METRIC_RECORD.flatten(ws.read_topic(METRICS_TOPIC))
    return published.select(
        F.col("message_id").alias("record_id"), "topic", *METRIC_RECORD.columns
    )


def tag_routing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route collector records using the standard routes, and return the routing ledger."""
    ws = Workspace(spark, data_dir)
    outputs = {"topics": ws.path("topics/{topic}"), **ws.paths("files", "ledger")}
    start_tag_routing(
        ws.stream("collector_records"), ws.once(), **outputs
    ).awaitTermination()
    return ws.read_partitioned("ledger")


def sample_tag_grep_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ``sample``-tagged records whose message mentions a sample, and return the archive."""
    ws = Workspace(spark, data_dir)
    records = ws.stream("collector_records")
    start_tag_grep(records, ws.once(), folder=ws.path("archive")).awaitTermination()
    return ws.read_partitioned("archive")


def tag_named_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each record to the table named by its tag, and return the stored and failed records."""
    ws = Workspace(spark, data_dir)
    records = ws.stream("collector_records")
    start_tag_tables(
        records, ws.once(), **ws.paths("warehouse", "failed")
    ).awaitTermination()
    stored = ws.read_partitioned("warehouse").withColumn("status", F.lit("stored"))
    failed = ws.read_partitioned("failed").withColumn("status", F.lit("failed"))
    return stored.unionByName(failed).select(
        "record_id",
        "target_database",
        "target_table",
        "status",
        "emitted_at",
        "payload",
    )


def topic_bridge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mirror the metrics and access topics to legacy topics across a restart; return the output."""
    ws = Workspace(spark, data_dir)
    topic_tables = {METRICS_TOPIC: "metric_messages", ACCESS_TOPIC: "access_messages"}
    records = (
        _to_kafka_records(ws.table(table), topic)
        for topic, table in topic_tables.items()
    )
    replay = PollReplay(reduce(DataFrame.union, records), ws.path("replay"))

    source = stream_broker_records(spark, replay.inbox)
    start_bridge = partial(
        start_topic_bridge, source, ws.following(), topics=ws.path("{topic}")
    )
    replay.feed(start_bridge(), polls=replay.polls_left // 2)
    replay.feed(start_bridge())

    target_dfs = (
        FolderTopic(ws.path(name))
        .read(spark, notes=True)
        .withColumn("target_topic", F.lit(name))
        for name in LEGACY_TOPIC_NAMES.values()
    )
    return with_origin(reduce(DataFrame.union, target_dfs)).select(
        "source_topic",
        "source_offset",
        "target_topic",
        "batch_no",
        "message_time",
        "payload",
    )


def _to_kafka_records(messages: DataFrame, topic: str) -> DataFrame:
    return messages.select(
        "poll_no",
        F.lit(topic).alias("topic"),
        F.lit(0).alias("partition"),
        F.col("message_id").alias("offset"),
        F.col("received_at").alias("timestamp"),
        F.col("payload").cast("binary").alias("value"),
    )


def _ingest_access_logs(spark: SparkSession, data_dir: str) -> Workspace:
    ws = Workspace(spark, data_dir)
    outputs = {"topic": ws.path(ACCESS_TOPIC), "rejects": ws.path("rejects")}
    start_access_log_ingest(
        ws.stream("access_lines"), ws.once(), **outputs
    ).awaitTermination()
    return ws
