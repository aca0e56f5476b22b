"""Streaming jobs that validate, quarantine and deduplicate metric messages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.times import HOUR, format_month
from gaugeline.operators.groups import earliest_per_key
from gaugeline.records.metrics import (
    ALL_MEASURES,
    METRIC_RECORD,
    REPORTED_MEASURES,
    cast_metrics,
)
from gaugeline.session import cached
from gaugeline.sinks.keyed import KeyedTable
from gaugeline.sinks.partitioned import PartitionedTable
from gaugeline.sinks.staging import Batch
from gaugeline.sources.topics import open_topic
from gaugeline.streaming.run import RunOptions


def check_metrics(messages: DataFrame) -> DataFrame:
    """Parse and validate metric messages, adding the first error as ``reason`` (null if valid).

    For measure-level errors, ``field`` names the first measure that failed the check.
    """
    flat_df = METRIC_RECORD.flatten(messages).withColumn(
        "missing_measure", _first_invalid_measure(_is_null)
    )
    typed_df = cast_metrics(flat_df).withColumns(
        {
            "bad_number": _first_invalid_measure(_is_null),
            "out_of_range": _first_invalid_measure(_is_out_of_range),
        }
    )
    record_error = (
        F.when(~F.col("well_formed"), "malformed")
        .when(F.coalesce("hostname", F.lit("")) == "", "no_hostname")
        .when(F.isnull("event_time"), "bad_time")
    )
    measure_errors = ("missing_measure", "bad_number", "out_of_range")
    reason = F.coalesce(
        record_error, *(F.when(F.isnotnull(error), error) for error in measure_errors)
    )
    field = F.when(record_error.isNull(), F.coalesce(*measure_errors))
    return typed_df.withColumns({"reason": reason, "field": field}).drop(
        *measure_errors
    )


def start_quarantine(
    messages: DataFrame, run: RunOptions, *, clean: str, quarantine: str
) -> StreamingQuery:
    """Append valid metric messages as typed rows and quarantine invalid ones with a reason."""
    is_invalid = F.isnotnull("reason")
    clean_columns = ["message_id", "month", "hostname", "event_time", *ALL_MEASURES]
    quarantine_columns = ["message_id", "sender", "reason", "field", "payload"]
    validated_df = (
        check_metrics(messages)
        .withColumn("month", format_month("event_time"))
        .withColumn("payload", F.when(is_invalid, F.col("payload")))
        .select(*dict.fromkeys(clean_columns + quarantine_columns))
    )
    spark = messages.sparkSession
    clean_table = PartitionedTable.create(
        spark, clean, validated_df[clean_columns].dtypes, ["month"]
    )
    quarantine_table = PartitionedTable.create(
        spark, quarantine, validated_df[quarantine_columns].dtypes, ["reason"]
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        clean_table.append(batch_df.filter(~is_invalid), batch)
        quarantine_table.append(batch_df.filter(is_invalid), batch)
        run.echo(batch_df.filter(is_invalid).select(quarantine_columns))

    return run.for_each_batch(validated_df, write_batch, mode="append")


def start_deduplication(
    messages: DataFrame, run: RunOptions, *, topic: str, seen: str
) -> StreamingQuery:
    """Republish the first occurrence of each metric sample, however late its duplicates arrive.

    The table at ``seen`` stores each payload's digest and event time. Duplicates share an event
    time, so each batch is compared only with the digests in the time range it covers.
    """
    key_columns = ["event_time", "digest"]
    timestamped_df = cast_metrics(METRIC_RECORD.flatten(messages, ["time"]), []).dropna(
        subset="event_time"
    )
    digest = F.unhex(F.sha2("payload", 256)).alias("digest")
    hashed_df = timestamped_df.select(*messages.columns, "event_time", digest)
    schema = hashed_df.select(*key_columns, "message_id").dtypes
    digest_table = KeyedTable.create(
        messages.sparkSession, seen, schema, key_columns, period=HOUR
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Digests are written last, so a replayed batch identifies the same messages as new.
        if digest_table.holds(batch):
            return
        deduplicated_df = earliest_per_key(
            batch_df, key_columns, F.struct("poll_no", "message_id")
        )
        seen_df = digest_table.read_around(batch_df)
        with cached(deduplicated_df.join(seen_df, key_columns, "left_anti")) as new_df:
            open_topic(topic).publish(new_df, batch)
            run.echo(new_df)
            digest_table.upsert(new_df, batch)

    return run.for_each_batch(hashed_df, write_batch, mode="append")


def _first_invalid_measure(is_invalid: Callable[[Column, Column], Column]) -> Column:
    # Use arrays: one condition per measure would generate a method too large for the JVM to compile.
    names = F.lit(list(REPORTED_MEASURES))
    invalid_flags = F.zip_with(names, F.array(*REPORTED_MEASURES), is_invalid)
    return F.get(names, F.array_position(invalid_flags, True).cast("int") - 1)


def _is_null(measure: Column, value: Column) -> Column:
    return value.isNull()


def _is_out_of_range(measure: Column, value: Column) -> Column:
    return (value < 0) | (measure.startswith("cpu_") & (value > 100))
