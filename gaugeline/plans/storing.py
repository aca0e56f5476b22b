"""Loading and maintenance of the keyed metrics table, the lake and the alert archive."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.times import PLAIN_TIME_FORMAT, format_month, parse_time
from gaugeline.maintenance.backfill import backfill, to_valid_lake_rows
from gaugeline.maintenance.compaction import compact
from gaugeline.maintenance.keyed_metrics import (
    import_metrics,
    upsert_messages,
    republish,
)
from gaugeline.maintenance.retention import read_history, roll_up
from gaugeline.operators.groups import null_safe_join
from gaugeline.plans.workspace import Workspace
from gaugeline.records.metrics import METRIC_RECORD
from gaugeline.reports.usage import compute_monthly_usage
from gaugeline.session import materialize
from gaugeline.sinks.lake import (
    LAKE_PARTITION_COLUMNS,
    open_metrics_lake,
    read_lake_files,
)
from gaugeline.sinks.partitioned import PartitionedTable
from gaugeline.sources.topics import FolderTopic
from gaugeline.streaming.catch_up import start_catch_up
from gaugeline.streaming.fan_out import start_fan_out
from gaugeline.streaming.storing import (
    start_alert_archive,
    start_metrics_lake,
    start_metrics_upsert,
)


def metrics_upsert_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the metrics stream into a keyed table, and return one row per host and timestamp."""
    ws = Workspace(spark, data_dir)
    messages = ws.stream("metric_messages")
    start_metrics_upsert(messages, ws.once(), table=ws.path("table")).awaitTermination()
    return ws.read_keyed("table").drop("message_id")


def metrics_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream metric messages into a lake partitioned by host and month, and return its rows."""
    ws = Workspace(spark, data_dir)
    messages = ws.stream("metric_messages")
    start_metrics_lake(messages, ws.once(), lake=ws.path("lake")).awaitTermination()
    return ws.read_partitioned("lake")


def alert_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream alerts into a JSON archive partitioned by host and month, and return its rows."""
    ws = Workspace(spark, data_dir)
    messages = ws.stream("alert_messages")
    start_alert_archive(
        messages, ws.once(), archive=ws.path("archive")
    ).awaitTermination()
    return ws.read_partitioned("archive")


def metrics_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out one stream to the lake, keyed table and alert table; count rows per host in each.

    Rows with a null or empty hostname are counted together under null.
    """
    ws = Workspace(spark, data_dir)
    outputs = ws.paths("lake", "table", "alerts", "totals")
    start_fan_out(ws.stream("metric_messages"), ws.once(), **outputs).awaitTermination()
    sinks = {
        "lake_rows": ws.read_partitioned("lake"),
        "keyed_rows": ws.read_keyed("table"),
        "alert_rows": ws.read_keyed("alerts"),
    }
    host = F.nullif("hostname", F.lit("")).alias("hostname")
    tagged_dfs = (
        df.select(host, F.lit(name).alias("sink")) for name, df in sinks.items()
    )
    counts = (F.count_if(F.col("sink") == name).alias(name) for name in sinks)
    return reduce(DataFrame.union, tagged_dfs).groupBy("hostname").agg(*counts)


def stored_metrics_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert metric messages into a copy of the stored table, and return the outcome per key."""
    ws = Workspace(spark, data_dir)
    table = import_metrics(ws.table("stored_metrics"), ws.path("table"))
    return upsert_messages(table, ws.table("metric_messages"))


def shared_table_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the polls into a copy of the stored table, newest first, and return the outcome log."""
    ws = Workspace(spark, data_dir)
    import_metrics(ws.table("stored_metrics"), ws.path("table"))
    replay = ws.replay("metric_messages", newest_first=True)
    outputs = {"name": f"metrics_{uuid.uuid4().hex}", **ws.paths("table", "log")}
    replay.feed(start_catch_up(replay.stream(), ws.following(), **outputs))
    return ws.read_partitioned("log")


def stored_metrics_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored table as nested JSON messages, and return them with their keys."""
    ws = Workspace(spark, data_dir)
    republish(ws.table("stored_metrics"), FolderTopic(ws.path("topic")))
    return ws.read_topic("topic").select("message_key", "payload")


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a lake one poll at a time, compact it, and return row and file stats per partition."""
    ws = Workspace(spark, data_dir)
    replay = ws.replay("metric_messages")
    replay.feed(
        start_metrics_lake(replay.stream(), ws.following(), lake=ws.path("lake"))
    )

    lake = open_metrics_lake(spark, ws.path("lake"))
    original_files = materialize(lake.files())
    compact(lake)

    join_keys = ["folder", "month"]
    before = (
        original_files.groupBy(*LAKE_PARTITION_COLUMNS)
        .count()
        .toDF(*join_keys, "files_before")
    )
    after = (
        lake.files()
        .groupBy(*LAKE_PARTITION_COLUMNS)
        .count()
        .toDF(*join_keys, "files_after")
    )
    stats = _summarize_partitions(lake).withColumn(
        "folder", lake.folder_name("hostname")
    )
    return null_safe_join(
        null_safe_join(stats, before, join_keys), after, join_keys
    ).drop("folder")


def lake_monthly_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a lake one poll at a time, and compute monthly usage per host from its raw files."""
    ws = Workspace(spark, data_dir)
    replay = ws.replay("metric_messages")
    replay.feed(
        start_metrics_lake(replay.stream(), ws.following(), lake=ws.path("lake"))
    )
    return compute_monthly_usage(read_lake_files(spark, ws.path("lake")))


def lake_history_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a metrics lake from the stored table, and count the rows added per partition."""
    ws = Workspace(spark, data_dir)
    lake = _build_sample_lake(ws)
    added_counts = (
        backfill(lake, ws.table("stored_metrics"))
        .groupBy(*LAKE_PARTITION_COLUMNS)
        .count()
    )
    rows_added = F.zeroifnull("count")
    return (
        _summarize_partitions(lake)
        .join(added_counts, list(LAKE_PARTITION_COLUMNS), "left")
        .select(
            *LAKE_PARTITION_COLUMNS,
            (F.col("row_count") - rows_added).alias("rows_before"),
            rows_added.alias("rows_added"),
            F.col("row_count").alias("rows_after"),
            "first_ts",
        )
    )


def lake_retention_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up lake samples older than the latest message's month, and return the history."""
    ws = Workspace(spark, data_dir)
    lake = _build_sample_lake(ws)
    (current_month,) = (
        ws.table("metric_messages").agg(format_month(F.max("received_at"))).first()
    )
    if current_month is not None:
        roll_up(lake, before_month=current_month)
    return read_history(lake)


def _build_sample_lake(ws: Workspace) -> PartitionedTable:
    valid_df = to_valid_lake_rows(METRIC_RECORD.flatten(ws.table("metric_messages")))
    lake = open_metrics_lake(valid_df.sparkSession, ws.path("lake"))
    lake.append(valid_df)
    return lake


def _summarize_partitions(lake: PartitionedTable) -> DataFrame:
    by_partition = lake.read().groupBy(*LAKE_PARTITION_COLUMNS)
    return by_partition.agg(
        F.count("*").alias("row_count"),
        parse_time(F.min("ts"), PLAIN_TIME_FORMAT).alias("first_ts"),
        parse_time(F.max("ts"), PLAIN_TIME_FORMAT).alias("last_ts"),
    )
