"""Backfill the lake with historical rows that exist only in the keyed table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import PLAIN_TIME_FORMAT, parse_time, period_start
from gaugeline.maintenance.retention import ROLLUP_SECONDS, open_rollup_table
from gaugeline.session import materialize
from gaugeline.sinks.lake import LAKE_PARTITION_COLUMNS, to_lake_rows
from gaugeline.sinks.partitioned import PartitionedTable


def to_valid_lake_rows(flat_metrics: DataFrame) -> DataFrame:
    """Convert flat metrics to the lake schema, keeping rows with a hostname and a valid timestamp."""
    return to_lake_rows(flat_metrics).filter(
        (F.col("hostname") != "") & F.isnotnull("ts")
    )


def backfill(lake: PartitionedTable, source_metrics: DataFrame) -> DataFrame:
    """Append and return the source rows whose host and timestamp are missing from the lake.

    Only the lake's timestamps for the source months are read. The backfill is idempotent, so it is
    safe to rerun, even after an interruption. Rolled-up windows no longer have their original
    timestamps and are assumed to be complete.
    """
    candidates = to_valid_lake_rows(source_metrics)
    months = [month for (month,) in candidates.select("month").distinct().collect()]
    month_filter = F.col("month").isin(months)

    existing_keys = (
        lake.read()
        .filter(month_filter)
        .select(*LAKE_PARTITION_COLUMNS, "ts")
        .distinct()
    )
    rolled_up = (
        open_rollup_table(lake)
        .read()
        .filter(month_filter)
        .selectExpr(*LAKE_PARTITION_COLUMNS, "ts AS window")
    )
    missing = materialize(
        candidates.join(existing_keys, existing_keys.columns, "left_anti")
        .withColumn(
            "window", period_start(parse_time("ts", PLAIN_TIME_FORMAT), ROLLUP_SECONDS)
        )
        .join(rolled_up, rolled_up.columns, "left_anti")
        .drop("window")
    )
    lake.append(missing)
    return missing
