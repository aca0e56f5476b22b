"""Web traffic analysis by request, session and server, including joins with server load."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.plans.workspace import Workspace
from gaugeline.records.access import REQUEST_FIELDS, parse_access_messages
from gaugeline.reports import load_and_traffic, traffic
from gaugeline.sources.tables import read_table
from gaugeline.streaming.access_alerts import start_status_counts
from gaugeline.streaming.drill import run_recovery_drill
from gaugeline.streaming.error_load import start_errors_with_load
from gaugeline.streaming.run import RunOptions
from gaugeline.streaming.sessions import start_sessions


def access_typed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse access messages into typed rows; invalid values and sizes beyond int32 become null."""
    parsed = parse_access_messages(_messages(spark, data_dir), *REQUEST_FIELDS)
    downcast = parsed.withColumn("access_size", F.col("access_size").try_cast("int"))
    return downcast.select("message_id", "ts", *REQUEST_FIELDS)


def access_minute_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests by minute, client, status, path and user agent over the full history."""
    return traffic.count_requests(_messages(spark, data_dir))


def status_counts_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per minute and status across restarts and a crash, and return the table."""
    ws = Workspace(spark, data_dir)

    def start_query(messages: DataFrame, options: RunOptions) -> StreamingQuery:
        return start_status_counts(messages, options, table=ws.path("table"))

    run_recovery_drill(start_query, ws.replay("access_messages"), ws.following())
    return ws.read_keyed("table")


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the request stream with a 30-minute inactivity gap, and return the sessions."""
    ws = Workspace(spark, data_dir)
    messages = ws.stream("access_messages")
    start_sessions(messages, ws.once(), table=ws.path("table")).awaitTermination()
    return ws.read_keyed("table")


def server_status_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's traffic and error rate per five-minute window and trailing hour."""
    return traffic.compute_status_rates(_messages(spark, data_dir))


def server_traffic_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five-minute windows in which a server's traffic dropped by more than 75%."""
    return traffic.detect_traffic_drops(_messages(spark, data_dir))


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write client sketches per server and hour, and roll them up to estimate distinct clients."""
    ws = Workspace(spark, data_dir)
    traffic.build_client_sketches(ws.table("access_messages")).write.parquet(
        ws.path("sketches")
    )
    return traffic.estimate_distinct_clients(spark.read.parquet(ws.path("sketches")))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clients, pages and user agents that account for at least 1% of a day's requests."""
    return traffic.find_heavy_hitters(_messages(spark, data_dir))


def server_errors_with_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join both streams to return each server error with its host's load in the prior minute."""
    ws = Workspace(spark, data_dir)
    streams = ws.stream("access_messages"), ws.stream("metric_messages")
    start_errors_with_load(
        *streams, ws.once(), **ws.paths("table", "load")
    ).awaitTermination()
    return ws.read_keyed("table")


def request_load_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each request to its server's latest metrics at the time of the request."""
    metrics = read_table(spark, data_dir, "metric_messages")
    return load_and_traffic.join_requests_with_load(_messages(spark, data_dir), metrics)


def disk_alert_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the host's traffic and errors during each disk-write alert."""
    metrics = read_table(spark, data_dir, "metric_messages")
    return load_and_traffic.summarize_traffic_during_alerts(
        metrics, _messages(spark, data_dir)
    )


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_messages")
