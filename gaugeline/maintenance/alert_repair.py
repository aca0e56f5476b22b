"""Reconcile stored mean alerts with the lake, which also includes late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.windows import TimeWindowSpec, aggregate_host_means
from gaugeline.records.alerts import ALERT_MEANS
from gaugeline.records.metrics import ALERT_MEASURES, DISK_WRITES, cast_metrics
from gaugeline.session import materialize
from gaugeline.sinks.keyed import KeyedTable
from gaugeline.sinks.partitioned import PartitionedTable
from gaugeline.thresholds import DISK_WRITE_THRESHOLD, METRIC_WINDOWS

_WINDOW_KEYS = ["hostname", "window_start"]


def repair_alerts(
    alerts: KeyedTable,
    lake: PartitionedTable,
    measure: str = DISK_WRITES,
    threshold: float = DISK_WRITE_THRESHOLD,
    windows: TimeWindowSpec = METRIC_WINDOWS,
) -> DataFrame:
    """Reconcile a typed alert table with the lake in a single upsert and return the repairs.

    Each window's ``action`` is ``added``, ``withdrawn`` or ``corrected``; the ``old_`` columns hold
    the previous values. Windows without a hostname are skipped because the lake cannot distinguish
    them, as are windows with fewer samples in the lake than the stream saw (e.g. after a rollup).
    """
    mean_col = f"avg_{measure}"
    metrics = cast_metrics(lake.read().dropna(subset="hostname"), ALERT_MEASURES)
    existing = alerts.read().selectExpr(
        *_WINDOW_KEYS, "samples AS old_samples", f"{mean_col} AS old_{mean_col}"
    )

    is_alerting = F.col(mean_col) > threshold
    has_new_samples = F.col("samples") > F.col("old_samples")
    action = (
        F.when(is_alerting & F.isnull("old_samples"), "added")
        .when(is_alerting & has_new_samples, "corrected")
        .when(has_new_samples, "withdrawn")
    )
    joined = aggregate_host_means(metrics, windows, ALERT_MEASURES).join(
        existing, _WINDOW_KEYS, "left"
    )
    repairs = materialize(joined.withColumn("action", action).dropna(subset="action"))
    alerts.upsert(repairs, keep=is_alerting)
    return repairs.select(
        *_WINDOW_KEYS,
        "action",
        "samples",
        *ALERT_MEANS,
        "old_samples",
        f"old_{mean_col}",
    )
