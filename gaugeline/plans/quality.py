"""Data quality plans for invalid, duplicate, conflicting and late messages."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.plans.workspace import Workspace
from gaugeline.records.access import ACCESS_RECORD
from gaugeline.records.alerts import ALERT_RECORD
from gaugeline.records.metrics import (
    CPU_TOTAL,
    DISK_WRITES,
    METRIC_RECORD,
    typed_metrics,
)
from gaugeline.reports import arrival, feed_quality
from gaugeline.reports.schema_drift import profile_fields
from gaugeline.sources.tables import read_table
from gaugeline.streaming.cleaning import start_deduplication, start_quarantine

_TOPIC_LAYOUTS = {
    "metric_messages": METRIC_RECORD,
    "access_messages": ACCESS_RECORD,
    "alert_messages": ALERT_RECORD,
}


def metrics_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the metrics stream, and return quarantined messages with their rejection reasons."""
    ws = Workspace(spark, data_dir)
    messages = ws.stream("metric_messages")
    start_quarantine(
        messages, ws.once(), **ws.paths("clean", "quarantine")
    ).awaitTermination()
    return ws.read_partitioned("quarantine")


def metrics_stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered samples, restarting halfway through the polls; return the output."""
    ws = Workspace(spark, data_dir)
    replay = ws.replay("metric_messages")
    outputs = ws.paths("topic", "seen")
    for num_polls in (replay.polls_left // 2, replay.polls_left):
        replay.deliver(num_polls)
        start_deduplication(replay.stream(), ws.once(), **outputs).awaitTermination()
    deduplicated = ws.read_topic("topic").select("message_id", "poll_no", "payload")
    return typed_metrics(deduplicated, [CPU_TOTAL, DISK_WRITES])


def metric_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys where an upsert into the keyed table overwrote a different reading."""
    return feed_quality.find_key_conflicts(
        read_table(spark, data_dir, "metric_messages")
    )


def access_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count access messages that are invalid for alerting, by server, hour and reason."""
    return feed_quality.count_invalid_access_messages(
        read_table(spark, data_dir, "access_messages")
    )


def host_reporting_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received and duplicate ten-second reports per host and hour."""
    return feed_quality.compute_reporting_completeness(
        read_table(spark, data_dir, "metric_messages")
    )


def undelivered_tag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tags whose records the standard routes drop, to find missing or mistyped routes."""
    return feed_quality.count_undelivered_records(
        read_table(spark, data_dir, "collector_records")
    )


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and types observed in the three topics, and whether they are declared."""

    def profile_topic(name: str) -> DataFrame:
        fields = profile_fields(read_table(spark, data_dir, name), _TOPIC_LAYOUTS[name])
        return fields.select(F.lit(name).alias("source"), "*")

    return reduce(DataFrame.union, map(profile_topic, _TOPIC_LAYOUTS))


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag to detect stalled buffers and clock skew."""
    return arrival.build_lag_report(_read_arrivals(spark, data_dir))


def lateness_limit_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that each candidate watermark delay would drop in the worst case."""
    return arrival.count_late_drops(_read_arrivals(spark, data_dir))


def _read_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    metrics = read_table(spark, data_dir, "metric_messages")
    return arrival.extract_arrivals(
        metrics, read_table(spark, data_dir, "access_messages")
    )
