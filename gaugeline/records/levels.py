"""Host load metrics normalized to comparable scales ("levels") for models and rankings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import MINUTE, period_start
from gaugeline.records.metrics import MEMORY_PARTS, MEMORY_USED, parse_samples_with_host

# Baseline for log-scaling each rate. Values below it are considered negligible.
_BASELINE_RATES = {
    "dsk_total_writ": 100_000,
    "dsk_total_read": 100_000,
    "paging_usage_in": 10_000,
    "paging_usage_out": 10_000,
    "net_total_recv": 10_000,
    "net_total_send": 10_000,
    "system_usage_int": 1_000,
    "system_usage_csw": 1_000,
}
_PERCENT_MEASURES = ("cpu_usage_busy", "cpu_usage_wai", "mem_usage_share")
_PERCENT_PER_LEVEL = 20

LEVEL_COLUMNS = (*_PERCENT_MEASURES, *_BASELINE_RATES)


def compute_minute_levels(messages: DataFrame) -> DataFrame:
    """Return the mean of each of the ``LEVEL_COLUMNS`` per ``hostname`` and ``minute_start``.

    One level is 20 percentage points, or a factor of e in a rate. CPU utilization is derived from
    the idle percentage, which, unlike the total, is reported by every host.
    """
    total_memory = sum(F.col(part).cast("double") for part in MEMORY_PARTS)
    percentages = (
        100 - F.col("cpu_usage_idl"),
        F.col("cpu_usage_wai"),
        100 * F.try_divide(MEMORY_USED, total_memory),
    )
    levels = [
        *map(_percent_to_level, percentages),
        *map(_rate_to_level, _BASELINE_RATES),
    ]
    return (
        parse_samples_with_host(
            messages,
            ["cpu_usage_idl", "cpu_usage_wai", *MEMORY_PARTS, *_BASELINE_RATES],
        )
        .groupBy("hostname", period_start("event_time", MINUTE).alias("minute_start"))
        .agg(
            *(
                F.avg(level).alias(name)
                for name, level in zip(LEVEL_COLUMNS, levels, strict=True)
            )
        )
    )


def _percent_to_level(percent: Column) -> Column:
    return F.when(percent.between(0, 100), percent / _PERCENT_PER_LEVEL)


def _rate_to_level(measure: str) -> Column:
    return F.when(
        F.col(measure) >= 0, F.log1p(F.col(measure) / _BASELINE_RATES[measure])
    )
