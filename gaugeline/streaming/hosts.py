"""Streaming jobs that track each host's liveness and latest reading."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.times import seconds_between
from gaugeline.operators.pruning import min_unix_time
from gaugeline.operators.spans import sessionize, merge_spans
from gaugeline.records.metrics import ALERT_MEASURES, parse_samples_with_host
from gaugeline.session import cached
from gaugeline.sinks.keyed import KeyedTable
from gaugeline.sinks.staging import Batch
from gaugeline.streaming.run import RunOptions

SILENCE_SECONDS = 120

_SPAN_COLUMNS = [
    ("hostname", "string"),
    ("start", "timestamp"),
    ("end", "timestamp"),
    ("resumed_at", "timestamp"),
]


def start_latest_state(
    messages: DataFrame, run: RunOptions, *, table: str
) -> StreamingQuery:
    """Upsert each host's latest reading; late messages never overwrite a newer one."""
    reading_columns = ["message_id", *ALERT_MEASURES]
    by_host = parse_samples_with_host(messages).groupBy("hostname")
    state_df = by_host.agg(
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count("*").alias("samples"),
        F.max_by(
            F.struct(*reading_columns), F.struct("event_time", "message_id")
        ).alias("newest"),
    )
    latest_df = state_df.select(
        "hostname", "first_seen", "last_seen", "samples", "newest.*"
    )
    return run.to_keyed_table(latest_df, table, ["hostname"])


def start_silence_alerts(
    messages: DataFrame,
    run: RunOptions,
    *,
    table: str,
    silence_seconds: int = SILENCE_SECONDS
) -> StreamingQuery:
    """Record when hosts stop reporting for longer than ``silence_seconds``, and when they resume.

    ``table`` stores one row per reporting session and the gap after it, so a late sample can
    shorten, split or close a gap. Each batch reads a host's latest session, and earlier sessions
    only back to the batch's earliest sample. Read the table with :func:`read_silences`.
    """
    key_columns = ["resumed_at", "hostname"]
    session_table = KeyedTable.create(
        messages.sparkSession, table, _SPAN_COLUMNS, key_columns
    )
    next_start = F.lead("start").over(Window.partitionBy("hostname").orderBy("start"))

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(
            sessionize(batch_df, ["hostname"], "event_time", silence_seconds, {})
        ) as new_sessions_df:
            cutoffs_df = new_sessions_df.groupBy("hostname").agg(
                F.min("start").alias("since")
            )
            is_affected = F.isnull("resumed_at") | (
                F.col("resumed_at") >= F.col("since")
            )
            recent_df = session_table.read_since(
                min_unix_time(new_sessions_df, "start")
            )
            affected_df = recent_df.join(cutoffs_df, "hostname").filter(is_affected)
            combined_df = new_sessions_df.union(affected_df[new_sessions_df.columns])
            merged_df = merge_spans(combined_df, ["hostname"], silence_seconds, {})
            updated_df = merged_df.withColumn("resumed_at", next_start)
            session_table.replace(affected_df, updated_df, batch)
            run.echo(updated_df)

    event_times_df = parse_samples_with_host(messages, []).select(
        "hostname", "event_time"
    )
    return run.for_each_batch(event_times_df, write_batch, mode="append")


def read_silences(
    spark: SparkSession, table: str, silence_seconds: int = SILENCE_SECONDS
) -> DataFrame:
    """Return the stored reporting gaps, measuring ongoing ones up to the latest sample overall."""
    sessions_df = KeyedTable(spark, table).read()
    max_event_time = sessions_df.agg(F.max("end")).scalar()
    gaps_df = sessions_df.select(
        "hostname",
        F.col("end").alias("last_seen"),
        "resumed_at",
        seconds_between("end", F.coalesce("resumed_at", max_event_time)).alias(
            "silent_seconds"
        ),
    )
    return gaps_df.filter(F.col("silent_seconds") > silence_seconds)
