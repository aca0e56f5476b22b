"""Downsample past months in the lake, replacing raw samples with five-minute means.

Rollups are stored in a sibling directory with the same partition layout and a ``_5min`` suffix.
"""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import MINUTE, period_start
from gaugeline.maintenance.compaction import FILES_PER_SWAP
from gaugeline.operators.groups import alias_columns
from gaugeline.operators.means import (
    merge_totals,
    mean_from_totals,
    sum_count_aggregates,
)
from gaugeline.records.metrics import ALERT_MEASURES, cast_metrics
from gaugeline.sinks.lake import LAKE_PARTITION_COLUMNS
from gaugeline.sinks.partitioned import PartitionedTable

ROLLUP_RESOLUTION = "5min"
ROLLUP_SECONDS = 5 * MINUTE


def open_rollup_table(lake: PartitionedTable) -> PartitionedTable:
    """Open or create the lake's rollup table of sums and counts per host, month and window ``ts``."""
    path = f"{lake.path}_{ROLLUP_RESOLUTION}"
    columns = _aggregate_samples(lake.read([])).dtypes
    return PartitionedTable.create(lake.spark, path, columns, LAKE_PARTITION_COLUMNS)


def roll_up(
    lake: PartitionedTable, before_month: str, files_per_exchange: int = FILES_PER_SWAP
) -> int:
    """Replace samples before ``before_month`` (``yyyyMM``) with rollups and return the sample count.

    Only expired files are read, in batches of at most ``files_per_exchange``. The rollup is
    validated and written before they are removed. It stores sums and counts, so late-arriving
    samples for an expired month are rolled up by the next run and merge exactly.
    """
    if not re.fullmatch(r"\d{4}(0[1-9]|1[0-2])", before_month):
        raise ValueError(f"expected a month as yyyyMM, got {before_month}")
    rolled_up_count = 0
    while True:
        base_version = lake.settle()
        expired_files = (
            lake.files().filter(F.col("month") < before_month).orderBy("path")
        )
        paths = [file.path for file in expired_files.take(files_per_exchange)]
        if paths:
            rolled_up_count += _replace_with_rollup(lake, paths, base_version)
        if len(paths) < files_per_exchange:
            return rolled_up_count


def read_history(lake: PartitionedTable) -> DataFrame:
    """Return the union of raw samples and rolled-up means, distinguished by ``resolution``."""
    raw = cast_metrics(lake.read(), ALERT_MEASURES).select(
        "hostname",
        F.lit("raw").alias("resolution"),
        F.col("event_time").alias("ts"),
        F.lit(1).cast("bigint").alias("samples"),
        *(F.col(measure).cast("double") for measure in ALERT_MEASURES),
    )
    rolled_up = (
        open_rollup_table(lake)
        .read()
        .groupBy("hostname", "ts")
        .agg(
            F.sum("samples").alias("samples"),
            *alias_columns(merge_totals(ALERT_MEASURES)),
        )
        .withColumns({measure: mean_from_totals(measure) for measure in ALERT_MEASURES})
        .withColumn("resolution", F.lit(ROLLUP_RESOLUTION))
    )
    return raw.unionByName(rolled_up.select(raw.columns))


def _replace_with_rollup(
    lake: PartitionedTable, paths: list[str], base_version: int
) -> int:
    raw = lake.read(paths)
    rollup_table = open_rollup_table(lake)
    # A month has under 9,000 windows, so every rollup partition fits in a single task.
    parallelism = lake.spark.sparkContext.defaultParallelism
    staged = rollup_table.stage(
        _aggregate_samples(raw).repartition(parallelism, *LAKE_PARTITION_COLUMNS)
    )

    expected_count = raw.count()
    (actual_count,) = rollup_table.read_staged(staged).agg(F.sum("samples")).first()
    if actual_count != expected_count:
        raise RuntimeError(
            f"the rollup holds {actual_count} samples of {expected_count}; nothing was retired"
        )
    lake.exchange(paths, staged, base_version, into=rollup_table)
    return actual_count


def _aggregate_samples(raw: DataFrame) -> DataFrame:
    window_start = period_start("event_time", ROLLUP_SECONDS).alias("ts")
    aggregates = {"samples": F.count("*"), **sum_count_aggregates(ALERT_MEASURES)}
    return (
        cast_metrics(raw, ALERT_MEASURES)
        .groupBy(*LAKE_PARTITION_COLUMNS, window_start)
        .agg(*alias_columns(aggregates))
    )
