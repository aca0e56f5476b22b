"""Evaluation of the threshold rules against operators' incident tickets."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import DAY, period_index, seconds_between
from gaugeline.operators.sequences import with_preceding_aggregates
from gaugeline.operators.windows import TimeWindowSpec, aggregate_host_means
from gaugeline.records.metrics import CPU_TOTAL, DISK_WRITES, parse_samples_with_host
from gaugeline.records.tickets import ticket_end_time
from gaugeline.session import materialize
from gaugeline.thresholds import CPU_THRESHOLD, DISK_WRITE_THRESHOLD, METRIC_WINDOWS

DEFAULT_THRESHOLDS = {DISK_WRITES: DISK_WRITE_THRESHOLD, CPU_TOTAL: CPU_THRESHOLD}


def find_first_alerts(
    messages: DataFrame,
    incidents: DataFrame,
    thresholds: Mapping[str, float] = DEFAULT_THRESHOLDS,
    windows: TimeWindowSpec = METRIC_WINDOWS,
) -> DataFrame:
    """Match each ticket to its host's first overlapping alert window, or nulls if undetected.

    ``alerted_at`` is the window's end and ``measure`` is the first entry of ``thresholds`` exceeded.
    A reverse chronological scan finds each ticket's next alert, which avoids a range join.
    """
    means = aggregate_host_means(
        parse_samples_with_host(messages, list(thresholds)), windows, list(thresholds)
    )
    breach = F.coalesce(
        *(
            F.when(F.col(f"avg_{name}") > limit, name)
            for name, limit in thresholds.items()
        )
    )
    alert = F.struct("window_end", "window_start", breach.alias("measure")).alias(
        "alert"
    )
    alerts = means.filter(breach.isNotNull()).select("hostname", "window_end", alert)

    events = incidents.unionByName(materialize(alerts), allowMissingColumns=True)
    events_with_next_alert = with_preceding_aggregates(
        events.withColumn("time", F.coalesce("started_at", "window_end")),
        ["hostname"],
        # A window that ends exactly when the incident starts does not overlap it.
        order=[F.desc("time"), F.asc_nulls_last("incident_id")],
        block=-period_index("time", DAY),
        totals={"next": (F.min, F.col("alert"))},
    )
    first_alert = F.when(F.col("next.window_start") < ticket_end_time(), F.col("next"))
    return events_with_next_alert.dropna(subset="incident_id").select(
        "incident_id",
        "hostname",
        "fault",
        "started_at",
        first_alert["measure"].alias("measure"),
        first_alert["window_end"].alias("alerted_at"),
        seconds_between("started_at", first_alert["window_end"]).alias("delay_seconds"),
    )
