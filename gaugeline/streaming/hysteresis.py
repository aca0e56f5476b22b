"""Hysteresis alerts, which use separate open and close thresholds to prevent flapping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.times import DAY, HOUR, MINUTE, period_index, period_start
from gaugeline.operators.groups import earliest_per_key, latest_per_key
from gaugeline.operators.pruning import min_unix_time
from gaugeline.operators.sequences import with_preceding_aggregates
from gaugeline.records.metrics import CPU_TOTAL, parse_complete_samples
from gaugeline.session import cached
from gaugeline.sinks.keyed import KeyedTable
from gaugeline.sinks.staging import Batch
from gaugeline.streaming.run import RunOptions
from gaugeline.thresholds import CPU_THRESHOLD

_ALERT_COLUMNS = [
    ("hostname", "string"),
    ("opened_at", "timestamp"),
    ("closed_at", "timestamp"),
    ("minutes", "bigint"),
    ("peak", "double"),
]
# Per-minute totals, plus the state of any alert open at the start of the minute.
_MINUTE_COLUMNS = [
    ("minute_start", "timestamp"),
    ("total", "double"),
    ("values", "bigint"),
    *(column for column in _ALERT_COLUMNS if column[0] != "closed_at"),
]
_HOST_MINUTE_KEYS = ["minute_start", "hostname"]


def start_hysteresis_alerts(
    messages: DataFrame,
    run: RunOptions,
    *,
    table: str,
    minutes: str,
    measure: str = CPU_TOTAL,
    open_above: float = CPU_THRESHOLD,
    close_below: float = 30.0,
) -> StreamingQuery:
    """Maintain alerts on each host's per-minute means, with separate open and close thresholds.

    Late data is never dropped. The table at ``minutes`` stores each minute's totals and open alert
    state, so a batch recomputes only from the first minute it changes, however old the alert is.
    In ``table``, open alerts are stored separately from closed ones.
    """
    if close_below > open_above:
        raise ValueError("the closing level must not lie above the opening level")
    spark = messages.sparkSession
    history_table = KeyedTable.create(
        spark, minutes, _MINUTE_COLUMNS, _HOST_MINUTE_KEYS, period=HOUR
    )
    alert_table = KeyedTable.create(
        spark, table, _ALERT_COLUMNS, ["closed_at", "hostname"]
    )
    is_high = _mean() > open_above
    is_low = _mean() < close_below

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        cutoffs_df = batch_df.groupBy("hostname").agg(
            F.min("minute_start").alias("since")
        )
        min_time = min_unix_time(batch_df, "minute_start")

        def read_affected(keyed_table: KeyedTable) -> DataFrame:
            time_column = F.col(keyed_table.key[0])
            recent_df = keyed_table.read_since(min_time)
            is_affected = time_column.isNull() | (time_column >= F.col("since"))
            return (
                cutoffs_df.join(recent_df, "hostname").filter(is_affected).drop("since")
            )

        if not history_table.holds(batch):
            stored_df = read_affected(history_table)
            series_df = _merge_minute_totals(batch_df, stored_df).unionByName(
                _carry_over_open_alerts(stored_df, read_affected(alert_table))
            )
            with cached(
                _split_into_segments(series_df, is_high, is_low)
            ) as segmented_df:
                history_table.upsert(
                    _with_open_alert(segmented_df).filter("is_minute"), batch
                )
        alerts_df = _extract_alerts(read_affected(history_table), is_high, is_low)
        alert_table.replace(read_affected(alert_table), alerts_df, batch)
        run.echo(alerts_df)

    samples_df = parse_complete_samples(messages, measure).select(
        period_start("event_time", MINUTE).alias("minute_start"),
        "hostname",
        F.col(measure).cast("double").alias("total"),
        F.lit(1).cast("bigint").alias("values"),
    )
    return run.for_each_batch(samples_df, write_batch, mode="append")


def _mean() -> Column:
    return F.col("total") / F.col("values")


def _merge_minute_totals(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    by_host_minute = batch_df.unionByName(stored_df.select(batch_df.columns)).groupBy(
        *_HOST_MINUTE_KEYS
    )
    totals_df = by_host_minute.agg(
        F.sum("total").alias("total"), F.sum("values").alias("values")
    )
    return totals_df.withColumns({"length": F.lit(1), "is_minute": F.lit(True)})


def _carry_over_open_alerts(stored_df: DataFrame, alerts_df: DataFrame) -> DataFrame:
    """Represent each alert open before the recomputed range as one synthetic above-threshold row.

    Its state comes from the first stored minute in the range, falling back to the still-open alert.
    """
    states_df = stored_df.unionByName(
        alerts_df.filter(F.isnull("closed_at")), allowMissingColumns=True
    )
    nulls_last_order = F.struct(F.isnull("minute_start"), "minute_start")
    initial_state_df = earliest_per_key(states_df, ["hostname"], nulls_last_order)
    return initial_state_df.dropna(subset="opened_at").selectExpr(
        "opened_at AS minute_start",
        "hostname",
        "peak AS total",
        "1 AS values",
        "minutes AS length",
        "false AS is_minute",
    )


def _split_into_segments(
    series_df: DataFrame, is_high: Column, is_low: Column
) -> DataFrame:
    """Split each host's series after every low minute; segments alert from their first high one."""
    minute = F.col("minute_start")
    aggregates = {
        "last_high": (F.max, F.when(is_high, minute)),
        "last_low": (F.max, F.when(is_low, minute)),
    }
    segmented_df = with_preceding_aggregates(
        series_df, ["hostname"], [minute], period_index(minute, DAY), aggregates
    )
    was_open = F.greatest("last_high", "last_low") == F.col("last_high")
    return segmented_df.withColumn("alerting", is_high | was_open)


def _with_open_alert(segmented_df: DataFrame) -> DataFrame:
    minute = F.col("minute_start")
    is_alerting = F.col("alerting")
    aggregates = {
        "opened_at": (F.min, F.when(is_alerting, minute)),
        "minutes": (F.sum, F.when(is_alerting, F.col("length"))),
        "peak": (F.max, F.when(is_alerting, _mean())),
    }
    segment_keys = ["hostname", "last_low"]
    return with_preceding_aggregates(
        segmented_df, segment_keys, [minute], period_index(minute, DAY), aggregates
    )


def _extract_alerts(minutes: DataFrame, is_high: Column, is_low: Column) -> DataFrame:
    """Return alerts closed during ``minutes`` and those still open after each host's last minute."""
    was_open = F.isnotnull("opened_at")
    closed_df = minutes.filter(is_low & was_open).withColumn(
        "closed_at", F.col("minute_start")
    )
    updated_columns = {
        "opened_at": F.coalesce("opened_at", "minute_start"),
        "minutes": F.zeroifnull("minutes") + 1,
        "peak": F.greatest("peak", _mean()),
    }
    latest_df = latest_per_key(minutes, ["hostname"], "minute_start")
    open_df = latest_df.filter(is_high | (was_open & ~is_low)).withColumns(
        updated_columns
    )
    return closed_df.unionByName(open_df, allowMissingColumns=True)
