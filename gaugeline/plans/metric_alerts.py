"""Alerting on host metrics, and analysis of the alert history."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.maintenance.alert_repair import repair_alerts
from gaugeline.plans.workspace import Workspace
from gaugeline.records.alerts import with_numeric_means
from gaugeline.records.metrics import CPU_TOTAL
from gaugeline.reports import alert_history, rules
from gaugeline.reports.detection import find_first_alerts
from gaugeline.sinks.keyed import KeyedTable
from gaugeline.sinks.lake import open_metrics_lake
from gaugeline.sources.tables import read_table
from gaugeline.streaming.hosts import read_silences, start_silence_alerts
from gaugeline.streaming.hysteresis import start_hysteresis_alerts
from gaugeline.streaming.ingest import start_metrics_ingest
from gaugeline.streaming.mean_alerts import (
    HOST_WINDOW_KEYS,
    parse_alert_changes,
    start_alert_changes,
    start_mean_alerts,
)
from gaugeline.streaming.storing import start_alert_archive, start_metrics_lake
from gaugeline.thresholds import CPU_THRESHOLD


def disk_write_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on two-minute mean disk writes above 1,000,000, and return the alert table."""
    ws = Workspace(spark, data_dir)
    messages = ws.backlog("metric_messages")
    start_mean_alerts(
        messages, ws.once(), **ws.paths("table", "topic")
    ).awaitTermination()
    return with_numeric_means(ws.read_keyed("table"))


def collected_metrics_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest metrics into a topic, run the disk-write alert job on it, and return the alerts."""
    ws = Workspace(spark, data_dir)
    records = ws.stream("collector_records")
    start_metrics_ingest(
        records, ws.once("ingest"), topic=ws.path("topic")
    ).awaitTermination()
    messages = ws.follow_topic("topic")
    table_path = ws.path("table")
    start_mean_alerts(
        messages, ws.once("alerts"), table=table_path, typed=True
    ).awaitTermination()
    return ws.read_keyed("table")


def cpu_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on two-minute mean CPU usage above 50%, and return the alert table."""
    ws = Workspace(spark, data_dir)
    start_mean_alerts(
        ws.backlog("metric_messages"),
        ws.once(),
        table=ws.path("table"),
        measure=CPU_TOTAL,
        threshold=CPU_THRESHOLD,
        typed=True,
    ).awaitTermination()
    return ws.read_keyed("table").drop("samples")


def disk_alerts_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return disk-write alerts, computed one poll at a time so late samples are dropped."""
    ws = Workspace(spark, data_dir)
    replay = ws.replay("metric_messages")
    table_path = ws.path("table")
    replay.feed(
        start_mean_alerts(replay.stream(), ws.following(), table=table_path, typed=True)
    )
    return ws.read_keyed("table")


def late_alert_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay polls into disk-write alerts and a lake; repair from the lake and return the fixes."""
    ws = Workspace(spark, data_dir)
    replay = ws.replay("metric_messages")
    table_path = ws.path("table")
    lake_path = ws.path("lake")
    replay.feed(
        start_mean_alerts(
            replay.stream(), ws.following("alerts"), table=table_path, typed=True
        ),
        start_metrics_lake(replay.stream(), ws.following("lake"), lake=lake_path),
    )
    return repair_alerts(
        KeyedTable(spark, table_path), open_metrics_lake(spark, lake_path)
    )


def alert_chain_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish disk-write alerts one poll at a time, archive the topic, and return every update."""
    ws = Workspace(spark, data_dir)
    replay = ws.replay("metric_messages")
    topic_path = ws.path("topic")
    archive_path = ws.path("archive")
    replay.feed(
        start_mean_alerts(replay.stream(), ws.following("alerts"), topic=topic_path)
    )
    alerts = ws.follow_topic("topic")
    start_alert_archive(
        alerts, ws.once("archive"), archive=archive_path
    ).awaitTermination()
    return with_numeric_means(ws.read_partitioned("archive"))


def disk_alert_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed of disk-write alerts raised, updated or cleared by each poll."""
    ws = Workspace(spark, data_dir)
    replay = ws.replay("metric_messages")
    outputs = ws.paths("table", "topic")
    replay.feed(start_alert_changes(replay.stream(), ws.following(), **outputs))
    return parse_alert_changes(ws.read_topic("topic"))


def cpu_hysteresis_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPU alerts that open above 50% and close only below 30%."""
    ws = Workspace(spark, data_dir)
    messages = ws.stream("metric_messages")
    outputs = ws.paths("table", "minutes")
    start_hysteresis_alerts(messages, ws.once(), **outputs).awaitTermination()
    return ws.read_keyed("table").withColumnRenamed("peak", "peak_cpu")


def host_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's reporting gaps longer than two minutes."""
    ws = Workspace(spark, data_dir)
    messages = ws.stream("metric_messages")
    start_silence_alerts(messages, ws.once(), table=ws.path("table")).awaitTermination()
    return read_silences(spark, ws.path("table"))


def rule_driven_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windows in which each rule in ``alert_rules`` fires."""
    messages = read_table(spark, data_dir, "metric_messages")
    return rules.evaluate_rules(messages, read_table(spark, data_dir, "alert_rules"))


def threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the disk-write alert with other windows and thresholds to compare alert noise."""
    return rules.backtest(read_table(spark, data_dir, "metric_messages"))


def incident_detection_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the disk-write or CPU rule detected each incident, and the detection delay."""
    messages = read_table(spark, data_dir, "metric_messages")
    return find_first_alerts(messages, read_table(spark, data_dir, "host_incidents"))


def alert_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest version of each alert into a keyed table, and return the table."""
    ws = Workspace(spark, data_dir)
    latest = alert_history.get_latest_versions(ws.table("alert_messages"))
    table = KeyedTable.create(
        spark, ws.path("table"), latest.dtypes, HOST_WINDOW_KEYS, ["message_id"]
    )
    table.upsert(latest)
    return table.read()


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each host's overlapping alert windows into episodes."""
    return alert_history.merge_alert_episodes(
        read_table(spark, data_dir, "alert_messages")
    )


def alert_storms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when at least 25% of the hosts in the alert history alert simultaneously."""
    return alert_history.detect_alert_storms(
        read_table(spark, data_dir, "alert_messages")
    )
