"""Maintain or read a stored table. Every task is safe to rerun after an interruption."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from gaugeline.cli.arguments import add_subcommands, deliver, get_keyword_arguments
from gaugeline.maintenance.alert_repair import repair_alerts
from gaugeline.maintenance.backfill import backfill
from gaugeline.maintenance.compaction import TARGET_FILE_BYTES, compact
from gaugeline.maintenance.keyed_metrics import upsert_messages, republish
from gaugeline.maintenance.retention import roll_up
from gaugeline.reports.usage import compute_monthly_usage
from gaugeline.sinks.keyed import KeyedTable
from gaugeline.sinks.lake import read_lake_files
from gaugeline.sinks.partitioned import PartitionedTable
from gaugeline.sources.tables import write_table
from gaugeline.sources.topics import open_topic
from gaugeline.thresholds import DISK_WRITE_THRESHOLD


def compact_lake(
    spark: SparkSession, *, lake: str, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact small files in a lake, archive or other partitioned table."""
    print(f"rewrote {compact(PartitionedTable(spark, lake), file_bytes)} rows")


def backfill_lake(spark: SparkSession, *, lake: str, table: str) -> None:
    """Backfill the lake with missing samples from the keyed metrics table."""
    added_df = backfill(PartitionedTable(spark, lake), KeyedTable(spark, table).read())
    print(f"added {added_df.count()} rows")


def roll_up_lake(spark: SparkSession, *, lake: str, before_month: str) -> None:
    """Replace lake samples older than the given month (yyyyMM) with five-minute means."""
    print(f"rolled up {roll_up(PartitionedTable(spark, lake), before_month)} samples")


def repair_alert_table(
    spark: SparkSession,
    *,
    table: str,
    lake: str,
    threshold: float = DISK_WRITE_THRESHOLD,
) -> None:
    """Reconcile a typed disk-write alert table against the lake. Stop its streaming job first."""
    tables = KeyedTable(spark, table), PartitionedTable(spark, lake)
    repair_alerts(*tables, threshold=threshold).groupBy("action").count().show()


def lake_usage(spark: SparkSession, *, lake: str, output: str | None = None) -> None:
    """Show monthly disk and network usage per host, or write it to a Parquet directory."""
    deliver(compute_monthly_usage(read_lake_files(spark, lake)), output)


def read_lake(
    spark: SparkSession,
    *,
    lake: str,
    folder: str | None = None,
    output: str | None = None,
) -> None:
    """Show the rows of a partitioned table, or export them to a Parquet directory.

    If ``folder`` is set (e.g. hostname=db-1), only that partition is listed and read.
    """
    table = PartitionedTable(spark, lake)
    deliver(table.read([f"{table.path}/{folder}"] if folder else None), output)


def merge_topic(spark: SparkSession, *, table: str, source: str) -> None:
    """Batch-upsert a topic's metric messages into a keyed table. Stop its streaming job first."""
    merged_df = upsert_messages(
        KeyedTable(spark, table), open_topic(source).read(spark)
    )
    merged_df.groupBy("action").count().show()


def republish_table(spark: SparkSession, *, table: str, topic: str) -> None:
    """Republish the keyed metrics table as nested JSON messages for downstream reprocessing."""
    republish(KeyedTable(spark, table).read(), open_topic(topic))


def read_table(spark: SparkSession, *, table: str, output: str | None = None) -> None:
    """Show the rows of a keyed table, or export them to a Parquet directory."""
    deliver(KeyedTable(spark, table).read(), output)


def read_topic(spark: SparkSession, *, topic: str, output: str | None = None) -> None:
    """Show the messages in a topic, or export them to a Parquet directory."""
    deliver(open_topic(topic).read(spark), output)


def record_topic(spark: SparkSession, *, topic: str, data: str, table: str) -> None:
    """Save a topic as a plan input table: metric_messages, access_messages or alert_messages."""
    write_table(open_topic(topic).read(spark), data, table)


TASKS = {
    "compact-lake": compact_lake,
    "backfill-lake": backfill_lake,
    "roll-up-lake": roll_up_lake,
    "repair-alerts": repair_alert_table,
    "lake-usage": lake_usage,
    "read-lake": read_lake,
    "merge-topic": merge_topic,
    "republish-table": republish_table,
    "read-table": read_table,
    "read-topic": read_topic,
    "record-topic": record_topic,
}


def add_commands(group: ArgumentParser) -> None:
    for parser, task in add_subcommands(group, TASKS):
        parser.set_defaults(run=partial(_run_task, task))


def _run_task(
    task: Callable[..., None], spark: SparkSession, options: Namespace
) -> None:
    task(spark, **get_keyword_arguments(task, options))
