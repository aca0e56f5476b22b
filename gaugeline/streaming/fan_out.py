"""Fan out one metrics stream to the data lake, the keyed table and the alert table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gaugeline.functions.times import HOUR
from gaugeline.operators.groups import null_safe_join, alias_columns
from gaugeline.operators.means import (
    merge_totals,
    mean_from_totals,
    sum_count_aggregates,
)
from gaugeline.operators.windows import TimeWindowSpec
from gaugeline.records.alerts import ALERT_FIELDS, format_alerts
from gaugeline.records.metrics import (
    ALERT_MEASURES,
    DISK_WRITES,
    parse_keyed_metrics,
    cast_metrics,
)
from gaugeline.session import cached
from gaugeline.sinks.keyed import KeyedTable
from gaugeline.sinks.lake import to_lake_rows, open_metrics_lake
from gaugeline.sinks.staging import Batch
from gaugeline.sinks.upserts import open_upsert_sink
from gaugeline.streaming.mean_alerts import HOST_WINDOW_KEYS
from gaugeline.streaming.run import RunOptions
from gaugeline.streaming.settings import PARTITIONED_WRITE_SETTINGS
from gaugeline.streaming.storing import open_metrics_table
from gaugeline.thresholds import DISK_WRITE_THRESHOLD, METRIC_WINDOWS


def start_fan_out(
    messages: DataFrame,
    run: RunOptions,
    *,
    lake: str,
    table: str,
    alerts: str,
    totals: str,
    threshold: float = DISK_WRITE_THRESHOLD,
    window: str = METRIC_WINDOWS.size,
    slide: str = METRIC_WINDOWS.slide,
) -> StreamingQuery:
    """Parse metric messages once and write the lake, the keyed table and the disk-write alerts.

    Late data is never dropped: running window totals are persisted at ``totals`` rather than held
    in memory. If the job stops between writes, a restart writes the batch to the remaining sinks.
    """
    spark = messages.sparkSession
    windows = TimeWindowSpec(window, slide)
    metrics_df = parse_keyed_metrics(messages)
    totals_template_df = _compute_window_totals(metrics_df, windows)

    lake_table = open_metrics_lake(spark, lake)
    metrics_table = open_metrics_table(table, metrics_df)
    alert_table = open_upsert_sink(
        alerts, _totals_to_alerts(totals_template_df), ["key"]
    )
    totals_table = KeyedTable.create(
        spark, totals, totals_template_df.dtypes, HOST_WINDOW_KEYS, period=HOUR
    )

    is_alerting = F.col(f"avg_{DISK_WRITES}").cast("double") > threshold
    may_have_alerted = F.col("peak") > threshold

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Totals are written last, so a batch committed there is already in every other sink.
        if totals_table.holds(batch):
            return
        lake_table.append(to_lake_rows(batch_df), batch)
        metrics_table.upsert(batch_df, batch)
        with (
            cached(_compute_window_totals(batch_df, windows)) as batch_totals_df,
            cached(_merge_stored_totals(batch_totals_df, totals_table)) as merged_df,
        ):
            alert_table.upsert(
                _totals_to_alerts(merged_df.filter(may_have_alerted)),
                batch,
                keep=is_alerting,
            )
            totals_table.upsert(merged_df, batch)
        run.echo(batch_df)

    return run.with_defaults(PARTITIONED_WRITE_SETTINGS).for_each_batch(
        metrics_df, write_batch, mode="append"
    )


def _compute_window_totals(metrics_df: DataFrame, windows: TimeWindowSpec) -> DataFrame:
    aggregates = {**sum_count_aggregates(ALERT_MEASURES), "peak": F.max(DISK_WRITES)}
    return windows.aggregate(
        cast_metrics(metrics_df, ALERT_MEASURES), "event_time", ["hostname"], aggregates
    )


def _merge_stored_totals(
    batch_totals_df: DataFrame, totals_table: KeyedTable
) -> DataFrame:
    stored_df = totals_table.read_around(batch_totals_df)
    combined_df = batch_totals_df.unionByName(
        null_safe_join(stored_df, batch_totals_df, HOST_WINDOW_KEYS, "left_semi")
    )
    aggregates = {**merge_totals(ALERT_MEASURES), "peak": F.max("peak")}
    return combined_df.groupBy(*HOST_WINDOW_KEYS, "window_end").agg(
        *alias_columns(aggregates)
    )


def _totals_to_alerts(totals_df: DataFrame) -> DataFrame:
    means = {f"avg_{measure}": mean_from_totals(measure) for measure in ALERT_MEASURES}
    return format_alerts(totals_df.withColumns(means).select(*ALERT_FIELDS), "hostname")
