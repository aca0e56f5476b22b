"""Data quality reports: invalid messages, key conflicts, completeness and undelivered records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import (
    HOUR,
    correct_clock_skew,
    period_index,
    period_start,
    seconds_between,
    add_seconds,
)
from gaugeline.operators.groups import alias_columns
from gaugeline.records.access import parse_access_messages
from gaugeline.records.metrics import (
    METRIC_RECORD,
    parse_keyed_metrics,
    parse_samples_with_host,
)
from gaugeline.records.routes import STANDARD_ROUTES, Route, route_records
from gaugeline.session import materialize


def count_invalid_access_messages(messages: DataFrame) -> DataFrame:
    """Count access messages unusable for alerting, by server, arrival hour and validation error."""
    well_formed = F.col("well_formed")
    error_checks = {
        "bad_time": F.isnull("ts"),
        "bad_code": F.isnull("access_code") | ~F.col("access_code").between(100, 599),
        "no_host": F.coalesce("host", F.lit("")) == "",
        "no_path": F.coalesce("access_path", F.lit("")) == "",
    }
    return (
        parse_access_messages(messages, "host", "access_path", "access_code")
        .groupBy("web_server", period_start("received_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~well_formed).alias("malformed"),
            *(
                F.count_if(well_formed & has_error).alias(name)
                for name, has_error in error_checks.items()
            ),
            F.count_if(~F.greatest(*error_checks.values())).alias("clean"),
        )
    )


def find_key_conflicts(messages: DataFrame) -> DataFrame:
    """Find metrics table keys with conflicting readings, which are resolved by last-write-wins."""
    versions = (
        parse_keyed_metrics(messages)
        .groupBy("key", *METRIC_RECORD.columns)
        .agg(F.count("*").alias("copies"), F.max("message_id").alias("last_message"))
    )
    key_stats = versions.groupBy("key").agg(
        F.sum("copies").alias("messages"),
        F.count("*").alias("versions"),
        F.max("last_message").alias("winner_message_id"),
        (F.sum("copies") - F.max_by("copies", "last_message")).alias("overwritten"),
    )
    return key_stats.filter(F.col("versions") > 1)


def compute_reporting_completeness(
    messages: DataFrame, interval: int = 10
) -> DataFrame:
    """Compute the fraction of expected samples received per host and hour.

    A sample is expected every ``interval`` seconds between a host's first and last samples, so
    empty hours also get a row. Samples with over a day of clock skew use their arrival time.
    ``repeated`` counts the intervals with duplicates, caused by redelivery or by several machines
    sharing a hostname.
    """
    samples_by_slot = parse_samples_with_host(messages, []).groupBy(
        "hostname",
        period_start(correct_clock_skew("event_time"), interval).alias("slot"),
    )
    counts = {"reported": F.count("*"), "repeated": F.count_if(F.col("count") > 1)}
    hourly_stats = materialize(
        samples_by_slot.count()
        .groupBy("hostname", period_index("slot", HOUR).alias("hour"))
        .agg(
            F.min("slot").alias("first"),
            F.max("slot").alias("last"),
            *alias_columns(counts),
        )
    )
    bounds = {"first": F.min("first"), "last": F.max("last")}
    active_ranges = hourly_stats.groupBy("hostname").agg(*alias_columns(bounds))
    hour_range = F.sequence(period_index("first", HOUR), period_index("last", HOUR))

    start = F.timestamp_seconds(F.col("hour") * HOUR)
    active_seconds = seconds_between(
        F.greatest("first", start), F.least("last", add_seconds(start, HOUR - 1))
    )
    expected_count = F.floor(active_seconds / interval) + 1
    return (
        active_ranges.withColumn("hour", F.explode(hour_range))
        .join(hourly_stats.drop("first", "last"), ["hostname", "hour"], "left")
        .fillna(0, list(counts))
        .select(
            "hostname", start.alias("hour_start"), expected_count.alias("due"), *counts
        )
        .withColumn("completeness", F.col("reported") / F.col("due"))
    )


def count_undelivered_records(
    records: DataFrame, routes: Sequence[Route] = STANDARD_ROUTES
) -> DataFrame:
    """Count undelivered records by tag and ``reason``, with an example record ID for each group."""
    return (
        route_records(records, routes)
        .filter(F.isnull("kind"))
        .groupBy("record_tag", F.col("destination").alias("reason"))
        .agg(
            F.count("*").alias("records"),
            F.min("emitted_at").alias("first_seen"),
            F.max("emitted_at").alias("last_seen"),
            F.max("record_id").alias("example_record_id"),
        )
    )
