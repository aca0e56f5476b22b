"""Alerting on web requests: 404 errors, path scanners and brute-force logins."""

from pyspark.sql import DataFrame, SparkSession

from gaugeline.plans.workspace import Workspace
from gaugeline.reports import abuse, missing_pages
from gaugeline.sources.tables import read_table
from gaugeline.streaming.access_alerts import (
    start_not_found_spread,
    start_status_alerts,
)
from gaugeline.streaming.ingest import start_access_log_ingest
from gaugeline.streaming.scanners import start_scanner_alerts


def not_found_alert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return string-typed alerts for clients with more than two 404s on one path in a minute."""
    ws = Workspace(spark, data_dir)
    messages = ws.backlog("access_messages")
    start_status_alerts(messages, ws.once(), table=ws.path("table")).awaitTermination()
    return ws.read_keyed("table")


def not_found_alerts_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 404 alert job one poll at a time so late requests are dropped; return the alerts."""
    ws = Workspace(spark, data_dir)
    replay = ws.replay("access_messages")
    table_path = ws.path("table")
    replay.feed(
        start_status_alerts(
            replay.stream(), ws.following(), table=table_path, typed=True
        )
    )
    return ws.read_keyed("table").drop("access_code")


def access_log_to_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all access logs into a topic, run the 404 alert job on it, and return the alerts."""
    ws = Workspace(spark, data_dir)
    lines = ws.stream("access_lines")
    start_access_log_ingest(
        lines, ws.once("ingest"), topic=ws.path("topic")
    ).awaitTermination()
    messages = ws.follow_topic("topic")
    table_path = ws.path("table")
    start_status_alerts(
        messages, ws.once("alerts"), table=table_path, typed=True
    ).awaitTermination()
    return ws.read_keyed("table").drop("access_code")


def not_found_alerts_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the 404 alerts into one row per client and minute."""
    return missing_pages.aggregate_alerts_per_key(
        read_table(spark, data_dir, "access_messages")
    )


def not_found_rolling_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the 404 rule to rolling 60-second windows to catch bursts across minute boundaries."""
    return missing_pages.detect_rolling_bursts(
        read_table(spark, data_dir, "access_messages")
    )


def path_scanners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for clients that probe five or more missing pages in five minutes."""
    ws = Workspace(spark, data_dir)
    messages = ws.backlog("access_messages")
    start_scanner_alerts(
        messages, ws.once(), **ws.paths("table", "counts")
    ).awaitTermination()
    return ws.read_keyed("table")


def approx_not_found_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients and pages with 404s, to tell a bad release from a noisy client."""
    ws = Workspace(spark, data_dir)
    messages = ws.backlog("access_messages")
    start_not_found_spread(
        messages, ws.once(), table=ws.path("table")
    ).awaitTermination()
    return ws.read_keyed("table")


def scanner_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group scanners that probe the same pages so they can be blocked together."""
    return abuse.find_scanner_campaigns(read_table(spark, data_dir, "access_messages"))


def login_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful logins after five or more failed attempts by one client on one page."""
    return abuse.detect_brute_force_logins(
        read_table(spark, data_dir, "access_messages")
    )
