"""Import, upsert and republish rows of the keyed metrics table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.records.metrics import METRIC_RECORD, parse_keyed_metrics
from gaugeline.sinks.keyed import KeyedTable
from gaugeline.sinks.lake import open_keyed_metrics_table
from gaugeline.sources.topics import Topic


def import_metrics(metrics: DataFrame, path: str) -> KeyedTable:
    """Load flat metric rows with a ``key`` column to bootstrap a table for the upsert job.

    Imported rows have no offset in the message log, so any message with the same key replaces them.
    """
    null_message_id = F.lit(None).cast("bigint").alias("message_id")
    rows = metrics.select(*METRIC_RECORD.columns, "key", null_message_id)
    table = open_keyed_metrics_table(metrics.sparkSession, path)
    table.upsert(rows)
    return table


def upsert_messages(table: KeyedTable, messages: DataFrame) -> DataFrame:
    """Upsert metric messages in a single batch and return the table with each key's ``action``.

    The action is ``inserted``, ``replaced`` or ``kept``.
    """
    before = table.read().select("key", F.struct("message_id").alias("before"))
    table.upsert(parse_keyed_metrics(messages))
    action = (
        F.when(F.isnull("before"), "inserted")
        .when(F.equal_null("before.message_id", "message_id"), "kept")
        .otherwise("replaced")
    )
    merged = table.read().join(before, "key", "left")
    return merged.select("key", *METRIC_RECORD.columns, action.alias("action"))


def republish(metrics: DataFrame, topic: Topic) -> None:
    """Publish keyed metric rows in their original nested message format so jobs can replay them."""
    payload = METRIC_RECORD.nest().alias("payload")
    topic.publish(metrics.select(F.col("key").alias("message_key"), payload))
