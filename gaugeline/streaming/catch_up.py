"""Backfill of an out-of-order backlog into a keyed table registered in the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.operators.groups import latest_per_key
from gaugeline.records.metrics import METRIC_RECORD, parse_keyed_metrics
from gaugeline.session import cached
from gaugeline.sinks.lake import open_keyed_metrics_table
from gaugeline.sinks.partitioned import PartitionedTable
from gaugeline.sinks.staging import Batch
from gaugeline.streaming.run import RunOptions

_VALUE_COLUMNS = ["message_id", *METRIC_RECORD.columns]


def start_catch_up(
    messages: DataFrame, run: RunOptions, *, table: str, name: str, log: str
) -> StreamingQuery:
    """Upsert metric messages without ever overwriting a newer row, and log each outcome.

    After every batch, the table at ``table`` can be queried as ``name`` in the catalog. The audit
    log at ``log`` gets one row per batch and key, with the action (``inserted``, ``replaced`` or
    ``stale``) and the key's values after the upsert.
    """
    spark = messages.sparkSession
    metrics_df = parse_keyed_metrics(messages, "poll_no")
    target = open_keyed_metrics_table(spark, table)
    audit_schema = _compute_upsert_outcomes(metrics_df, target.read()).dtypes
    audit_log = PartitionedTable.create(spark, log, audit_schema, ["action"])
    target.expose(name)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Write the audit log before the table, so a replayed batch sees the same target rows.
        if not target.holds(batch):
            with cached(latest_per_key(batch_df, ["key"], "message_id")) as changes_df:
                audit_log.append(
                    _compute_upsert_outcomes(
                        changes_df, target.read_matching(changes_df)
                    ),
                    batch,
                )
                target.upsert(changes_df, batch)
        target.expose(name)

    return run.to_sink(metrics_df, write_batch)


def _compute_upsert_outcomes(changes_df: DataFrame, target_df: DataFrame) -> DataFrame:
    existing_df = target_df.select("key", F.struct(*_VALUE_COLUMNS).alias("held"))
    is_stale = F.col("held.message_id") > F.col("message_id")
    action = (
        F.when(F.isnull("held"), "inserted")
        .when(is_stale, "stale")
        .otherwise("replaced")
    )
    outcome_cols = ["poll_no", "key", "action", "offered_message_id"]
    return (
        changes_df.join(existing_df, "key", "left")
        .withColumns({"action": action, "offered_message_id": F.col("message_id")})
        .withColumn(
            "result",
            F.when(is_stale, F.col("held")).otherwise(F.struct(*_VALUE_COLUMNS)),
        )
        .select(*outcome_cols, "result.*")
    )
