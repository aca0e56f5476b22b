"""Enrich server errors from the access stream with host load from the metrics stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.times import HOUR, MINUTE, period_index, add_seconds
from gaugeline.functions.web import is_server_error
from gaugeline.operators.groups import alias_columns
from gaugeline.operators.means import (
    merge_totals,
    mean_from_totals,
    sum_count_aggregates,
)
from gaugeline.operators.sequences import RangeAggregate, with_range_aggregates
from gaugeline.records.access import parse_requests
from gaugeline.records.metrics import CPU_TOTAL, DISK_WRITES, parse_samples_with_host
from gaugeline.session import cached
from gaugeline.sinks.keyed import KeyedTable
from gaugeline.sinks.staging import Batch
from gaugeline.streaming.run import RunOptions

_SERVER_TIME_KEYS = ["web_server", "ts"]
_ERROR_FIELDS = ["message_id", *_SERVER_TIME_KEYS, "access_code"]
_MEAN_CPU = f"avg_{CPU_TOTAL}"
_PEAK_WRITES = f"max_{DISK_WRITES}"
_LOAD_COLUMNS = [("samples", "bigint"), (_MEAN_CPU, "double"), (_PEAK_WRITES, "double")]


def start_errors_with_load(
    access: DataFrame,
    metrics: DataFrame,
    run: RunOptions,
    *,
    table: str,
    load: str,
    look_back_seconds: int = MINUTE,
) -> StreamingQuery:
    """Upsert every 5xx response, enriched with its server's load over the lookback window.

    A stream-stream outer join would delay each error until the watermark passes it and emit one
    row per matching sample. Instead, samples are aggregated per second into the table at ``load``.
    Errors are written to ``table`` immediately and updated if their samples arrive later.
    """
    spark = access.sparkSession
    errors_df = (
        parse_requests(access, "access_code")
        .filter(is_server_error())
        .select(_ERROR_FIELDS)
    )
    samples_df = parse_samples_with_host(metrics, [CPU_TOTAL, DISK_WRITES]).select(
        F.col("hostname").alias("web_server"),
        F.col("event_time").alias("ts"),
        CPU_TOTAL,
        DISK_WRITES,
    )
    load_schema = [*_aggregate_load_per_second(samples_df).dtypes, ("batch", "string")]
    load_table = KeyedTable.create(
        spark, load, load_schema, ["ts", "web_server", "batch"], (), HOUR
    )
    error_table = KeyedTable.create(
        spark, table, errors_df.dtypes + _LOAD_COLUMNS, ["ts", "message_id"]
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        is_sample = F.isnull("access_code")
        new_load_df = _aggregate_load_per_second(batch_df.filter(is_sample))
        batch_key = F.lit(f"{batch.stream}/{batch.number}")
        load_table.upsert(new_load_df.withColumn("batch", batch_key), batch)

        stale_df = _find_affected_errors(
            batch_df.filter(is_sample), error_table, look_back_seconds
        )
        with cached(
            batch_df.filter(~is_sample)[_ERROR_FIELDS].union(stale_df[_ERROR_FIELDS])
        ) as pending_df:
            load_df = load_table.read_around(pending_df, before=look_back_seconds)
            enriched_df = _with_load(pending_df, load_df, look_back_seconds)
            error_table.upsert(enriched_df, batch)
            run.echo(enriched_df)

    combined_df = errors_df.unionByName(samples_df, allowMissingColumns=True)
    return run.for_each_batch(combined_df, write_batch, mode="append")


def _find_affected_errors(
    samples_df: DataFrame, error_table: KeyedTable, look_back_seconds: int
) -> DataFrame:
    """Return the stored errors for only the servers and minutes that new samples can affect."""
    minute = period_index("ts", MINUTE)
    minutes = F.sequence(
        minute, period_index(add_seconds("ts", look_back_seconds), MINUTE)
    )
    affected_keys_df = samples_df.select(
        "web_server", F.explode(minutes).alias("minute")
    ).distinct()
    candidates_df = error_table.read_around(
        samples_df, after=look_back_seconds
    ).withColumn("minute", minute)
    return candidates_df.join(affected_keys_df, affected_keys_df.columns, "left_semi")


def _aggregate_load_per_second(samples_df: DataFrame) -> DataFrame:
    aggregates = {
        "samples": F.count("*"),
        **sum_count_aggregates([CPU_TOTAL]),
        _PEAK_WRITES: F.max(DISK_WRITES),
    }
    return samples_df.groupBy(*_SERVER_TIME_KEYS).agg(*alias_columns(aggregates))


def _with_load(
    errors_df: DataFrame, load_df: DataFrame, look_back_seconds: int
) -> DataFrame:
    aggregates = {
        "samples": F.sum("samples"),
        **merge_totals([CPU_TOTAL]),
        _PEAK_WRITES: F.max(_PEAK_WRITES),
    }
    error_keys_df = errors_df.select(*_SERVER_TIME_KEYS, F.lit(True).alias("asked"))
    per_second_df = (
        error_keys_df.unionByName(load_df, allowMissingColumns=True)
        .groupBy(*_SERVER_TIME_KEYS)
        .agg(F.max("asked").alias("asked"), *alias_columns(aggregates))
    )
    range_aggregates = {
        name: RangeAggregate(agg, -look_back_seconds)
        for name, agg in aggregates.items()
    }
    rolling_load_df = with_range_aggregates(
        per_second_df, ["web_server"], "ts", range_aggregates
    ).filter("asked")
    return errors_df.join(rolling_load_df, _SERVER_TIME_KEYS, "left").select(
        *_ERROR_FIELDS,
        F.coalesce("samples", F.lit(0)).alias("samples"),
        mean_from_totals(CPU_TOTAL).alias(_MEAN_CPU),
        F.col(_PEAK_WRITES).cast("double"),
    )
