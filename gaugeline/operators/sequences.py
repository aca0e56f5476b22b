"""Window functions for long series.

A plain window function sorts all rows of a key in one task. These operators split each key's
series into blocks that are processed in parallel, and propagate the data needed across blocks.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.times import HOUR
from gaugeline.operators.groups import (
    AggregateFunction,
    alias_columns,
    with_group_totals,
)
from gaugeline.session import materialize


class RangeAggregate(NamedTuple):
    """An aggregate over the inclusive range frame ``start`` to ``end`` seconds relative to a row."""

    aggregate: Column
    start: int
    end: int = 0


def with_range_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    frames: Mapping[str, RangeAggregate],
) -> DataFrame:
    """Add per-key window aggregates over time-based range frames.

    Rows near a time block's boundary are replicated to the adjacent block. Pre-aggregate the
    input to one row per key and second so that block size is bounded.
    """
    lookback = max(0, *(-frame.start for frame in frames.values()))
    lookahead = max(0, *(frame.end for frame in frames.values()))
    block_seconds = max(HOUR, 8 * (lookback + lookahead))

    unix_time = F.col("_second")
    blocks = F.sequence(
        F.floor((unix_time - lookahead) / block_seconds),
        F.floor((unix_time + lookback) / block_seconds),
    )
    window_spec = Window.partitionBy(*keys, "_block").orderBy(unix_time)
    aggregates = {
        name: frame.aggregate.over(window_spec.rangeBetween(frame.start, frame.end))
        for name, frame in frames.items()
    }
    return (
        df.withColumn("_second", F.unix_seconds(time_col))
        .withColumn("_block", F.explode(blocks))
        .withColumns(aggregates)
        .filter(F.col("_block") == F.floor(unix_time / block_seconds))
        .drop("_second", "_block")
    )


def with_balanced_blocks(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order`` into roughly equal blocks and add an ascending ``block`` ID.

    Use this for series that are skewed in time. The result is materialized because the block
    boundaries are sampled and must not change when a task is retried.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    )


def with_preceding_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    totals: Mapping[str, tuple[AggregateFunction, Column]],
) -> DataFrame:
    """Add running aggregates over each key's preceding rows; they are null for its first row.

    ``block`` must be non-decreasing in ``order``. A carry-in row with the aggregates of all
    earlier blocks is prepended to each block. ``df`` is read twice.
    """
    aggregates = {name: agg_fn(name) for name, (agg_fn, _) in totals.items()}

    def aggregate_preceding(
        partition_by: Sequence[str], order_by: Sequence[Column | str]
    ) -> dict[str, Column]:
        window_spec = Window.partitionBy(*partition_by).orderBy(*order_by)
        window_spec = window_spec.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: aggregate.over(window_spec) for name, aggregate in aggregates.items()
        }

    values = {name: value for name, (_, value) in totals.items()}
    input_df = df.withColumns({**values, "_block": block, "_own": F.lit(True)})
    carry_in_df = (
        input_df.groupBy(*keys, "_block")
        .agg(*alias_columns(aggregates))
        .withColumns({**aggregate_preceding(keys, ["_block"]), "_own": F.lit(False)})
    )
    return (
        input_df.unionByName(carry_in_df, allowMissingColumns=True)
        .withColumns(aggregate_preceding([*keys, "_block"], ["_own", *order]))
        .filter("_own")
        .drop("_block", "_own")
    )


def exact_medians(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the non-null count (``size``) and exact ``median`` per key, omitting all-null keys.

    Duplicate values are reduced to counts before sorting, and large groups are sorted across tasks.
    """
    value_counts = (
        df.filter(value.isNotNull()).groupBy(*keys, value.alias("_value")).count()
    )
    blocks = with_balanced_blocks(value_counts, [*keys, "_value"])
    count = F.col("count")
    group_size = F.col("size")
    preceding_count = F.zeroifnull("_below")
    counts_with_size = with_group_totals(
        blocks, keys, {"size": F.sum(count)}, spread_by=["_value"]
    )
    return (
        with_preceding_aggregates(
            counts_with_size,
            keys,
            ["_value"],
            F.col("block"),
            {"_below": (F.sum, count)},
        )
        .filter(group_size.between(2 * preceding_count, 2 * (preceding_count + count)))
        .groupBy(*keys, group_size)
        .agg(F.avg("_value").alias("median"))
    )
