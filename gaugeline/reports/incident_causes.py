"""Incident root cause analysis from level shifts in a host's metrics, traffic and neighbours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import MINUTE, period_start, add_seconds
from gaugeline.functions.web import is_not_found, is_server_error
from gaugeline.operators.groups import latest_per_key, top_per_group
from gaugeline.operators.sequences import RangeAggregate, with_range_aggregates
from gaugeline.records.access import parse_requests
from gaugeline.records.levels import LEVEL_COLUMNS, compute_minute_levels
from gaugeline.session import materialize

_TRAFFIC_SIGNALS = ("requests", "not_found", "server_errors")
_SHIFT_COLUMNS = [
    "signal",
    "changed_at",
    "direction",
    "level_before",
    "level_after",
    "score",
]

_BEFORE, _AFTER = 30 * MINUTE, 3 * MINUTE
_MIN_BASELINE_MINUTES = 2

# Added to the standard deviation so that tiny fluctuations in a flat signal do not score highly.
_NOISE_FLOOR = 0.1
# With many neighbours, some always shift by chance, so they need twice the shift for the same score.
_NEIGHBOUR_WEIGHT = 0.5


def rank_likely_causes(
    metrics: DataFrame,
    access: DataFrame,
    incidents: DataFrame,
    top_n: int = 10,
    tolerance_minutes: int = 2,
) -> DataFrame:
    """Rank the ``top_n`` level shifts within ``tolerance_minutes`` of each incident's start.

    The score compares a signal's mean over the next 3 minutes with its baseline over the previous
    30, scaled by the baseline's standard deviation. ``direction`` is ``rise`` or ``fall``. ``kind``
    is ``measure`` or ``traffic`` for the incident's own host, and ``neighbour`` for the top-scoring
    shift of another host in the same domain. The ticket's ``fault`` is not used. Incidents with no
    nearby shifts produce no rows.
    """
    shifts = materialize(_score_level_shifts(_build_signals(metrics, access)))
    offsets = F.sequence(F.lit(-tolerance_minutes), F.lit(tolerance_minutes))
    onset = add_seconds(period_start("started_at", MINUTE), F.col("offset") * MINUTE)
    onsets = incidents.withColumn("offset", F.explode(offsets)).select(
        "incident_id",
        "hostname",
        _extract_domain("hostname"),
        onset.alias("changed_at"),
    )
    sort_key = F.struct("score", "changed_at", "signal")

    signal_kind = F.when(F.col("signal").isin(*_TRAFFIC_SIGNALS), "traffic").otherwise(
        "measure"
    )
    host_causes = (
        onsets.withColumn("source_host", F.col("hostname"))
        .join(shifts, ["source_host", "changed_at"])
        .withColumns({"kind": signal_kind, "cause": F.col("signal")})
    )

    # Each of an incident's top neighbours is also a top host of its domain in some minute, so
    # pruning each minute to its top hosts before the join does not change the result.
    top_shift_per_host = latest_per_key(shifts, ["source_host", "changed_at"], sort_key)
    top_domain_shifts = top_per_group(
        top_shift_per_host.select("*", _extract_domain("source_host")),
        ["domain", "changed_at"],
        [F.desc("score"), "source_host"],
        top_n + 1,
    )
    neighbour_causes = (
        onsets.join(top_domain_shifts.drop("rank"), ["domain", "changed_at"])
        .filter(F.col("source_host") != F.col("hostname"))
        .withColumns({"kind": F.lit("neighbour"), "cause": F.col("source_host")})
        .withColumn("score", F.col("score") * _NEIGHBOUR_WEIGHT)
    )

    causes = latest_per_key(
        host_causes.unionByName(neighbour_causes),
        ["incident_id", "kind", "cause"],
        sort_key,
    )
    ranked_df = top_per_group(
        causes, ["incident_id"], [F.desc("score"), "kind", "cause"], top_n
    )
    return ranked_df.select(
        "incident_id", "hostname", "rank", "kind", "cause", *_SHIFT_COLUMNS
    )


def _build_signals(metrics: DataFrame, access: DataFrame) -> DataFrame:
    """Return the ``level`` of each ``signal`` per host and minute, zero-filling missing traffic."""
    counts = (F.count("*"), F.count_if(is_not_found()), F.count_if(is_server_error()))
    # Generate rows for the next few minutes too, so that they are zero-filled if traffic stops.
    age = F.col("age")
    minute = add_seconds("counted", F.col("age") * MINUTE)
    feed_end = access.agg(F.max("received_at")).scalar()
    traffic = (
        parse_requests(access, "access_code")
        .dropna(subset="web_server")
        .groupBy("web_server", period_start("ts", MINUTE))
        .agg(*counts)
        .toDF("hostname", "counted", *_TRAFFIC_SIGNALS)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(_AFTER // MINUTE))))
        .filter((age == 0) | (minute <= feed_end))
        .groupBy("hostname", minute)
        # The square root stabilizes the variance across counts of different magnitudes.
        .agg(
            *(
                F.sqrt(F.sum(F.when(age == 0, F.col(name)))) / 4
                for name in _TRAFFIC_SIGNALS
            )
        )
        .toDF("hostname", "minute_start", *_TRAFFIC_SIGNALS)
    )
    return (
        compute_minute_levels(metrics)
        .join(traffic, ["hostname", "minute_start"], "full")
        .fillna(0, list(_TRAFFIC_SIGNALS))
        .unpivot(
            ["hostname", "minute_start"],
            [*LEVEL_COLUMNS, *_TRAFFIC_SIGNALS],
            "signal",
            "level",
        )
        .dropna(subset="level")
        .toDF("source_host", "changed_at", "signal", "level")
    )


def _score_level_shifts(signals: DataFrame) -> DataFrame:
    aggregates = {
        "minutes_before": RangeAggregate(F.count("level"), -_BEFORE, -1),
        "level_before": RangeAggregate(F.avg("level"), -_BEFORE, -1),
        "noise": RangeAggregate(F.stddev_pop("level"), -_BEFORE, -1),
        "level_after": RangeAggregate(F.avg("level"), 0, _AFTER - 1),
    }
    signed_score = (F.col("level_after") - F.col("level_before")) / (
        F.col("noise") + _NOISE_FLOOR
    )
    return (
        with_range_aggregates(
            signals, ["source_host", "signal"], "changed_at", aggregates
        )
        .withColumn("score", F.round(F.abs(signed_score), 6))
        .withColumn("direction", F.when(signed_score > 0, "rise").otherwise("fall"))
        .filter(
            (F.col("minutes_before") >= _MIN_BASELINE_MINUTES) & (F.col("score") != 0)
        )
        .select("source_host", *_SHIFT_COLUMNS)
    )


def _extract_domain(host_col: str) -> Column:
    """Return the part of the hostname after the first dot, or an empty string if it has no dot."""
    return F.regexp_extract(host_col, r"(?s)\.(.*)", 1).alias("domain")
