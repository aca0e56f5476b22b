"""Runs of consecutive sensor readings with the same state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.sequences import (
    with_balanced_blocks,
    with_preceding_aggregates,
)
from gaugeline.records.sensors import parse_sensor_readings
from gaugeline.session import materialize


def find_state_runs(lines: DataFrame) -> DataFrame:
    """Deduplicate each device's readings and group them into numbered runs of equal ``main``.

    Each run is derived from the first row of the next run, which holds the counts of preceding
    readings and runs. A sentinel row after each device's last reading closes its final run.
    """
    order_cols = ["event_time", "line_id"]
    parsed = (
        parse_sensor_readings(lines)
        .dropna(subset="event_time")
        .withColumnRenamed("sender", "device")
    )
    readings = with_balanced_blocks(
        parsed.select("device", *order_cols, "main").distinct(), ["device", *order_cols]
    )
    block = F.col("block")

    preceding_aggs = {
        "previous": (F.max, F.struct(*order_cols, "main")),
        "position": (F.sum, F.lit(1)),
    }
    run_starts = (
        with_preceding_aggregates(
            readings, ["device"], order_cols, block, preceding_aggs
        )
        .filter(~F.equal_null("main", "previous.main"))
        .select(
            "device",
            block,
            "event_time",
            "main",
            F.zeroifnull("position").alias("position"),
        )
    )
    sentinel_aggs = F.max(block).alias("block"), F.count("*").alias("position")
    sentinels = readings.groupBy("device").agg(*sentinel_aggs)
    boundaries = materialize(
        run_starts.unionByName(sentinels, allowMissingColumns=True)
    )

    run = F.struct("position", "event_time", "main")
    previous_run_aggs = {"run": (F.max, run), "run_no": (F.sum, F.lit(1))}
    return (
        with_preceding_aggregates(
            boundaries, ["device"], ["position"], block, previous_run_aggs
        )
        .dropna(subset="run_no")
        .select(
            "device",
            "run_no",
            "run.main",
            F.col("run.event_time").alias("started_at"),
            F.col("event_time").alias("ended_at"),
            (F.col("position") - F.col("run.position")).alias("readings"),
        )
    )
