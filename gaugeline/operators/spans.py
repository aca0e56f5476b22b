"""Sessionize timestamped rows into spans such as visits, reporting periods and alert episodes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.times import period_index, seconds_between, add_seconds
from gaugeline.operators.groups import AggregateFunction

_SLOTS_PER_BLOCK = 1024


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: int,
    aggregates: Mapping[str, AggregateFunction],
) -> DataFrame:
    """Group each key's rows into sessions separated by more than ``gap`` seconds of inactivity.

    Returns the keys, the ``start`` and ``end`` timestamps, and the ``aggregates`` of each session.
    Rows are pre-aggregated into slots of ``gap`` seconds, then merged within time blocks. Only
    spans near a block boundary are merged across blocks.
    """
    event_spans = df.withColumns(
        {
            "start": F.col(time_col),
            "end": F.col(time_col),
            "_slot": period_index(time_col, gap),
        }
    )
    slots = _merge_aggregates(event_spans, [*keys, "_slot"], aggregates)

    block_seconds = gap * _SLOTS_PER_BLOCK
    block_keys = [*keys, "_block"]
    slots_with_block = slots.withColumn("_block", period_index("start", block_seconds))
    block_spans = merge_spans(slots_with_block, block_keys, gap, aggregates)

    first_block = period_index(add_seconds("start", -gap), block_seconds)
    last_block = period_index(add_seconds("end", gap), block_seconds)
    rekeyed_spans = block_spans.withColumn(
        "_block", F.when(first_block == last_block, first_block)
    )
    return merge_spans(rekeyed_spans, block_keys, gap, aggregates).drop("_block")


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    gap: int,
    aggregates: Mapping[str, AggregateFunction],
) -> DataFrame:
    """Merge each key's spans that overlap or are at most ``gap`` seconds apart."""
    window_spec = Window.partitionBy(*keys).orderBy("start", "end")
    max_previous_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans_with_id = spans.withColumn(
        "_opens", seconds_between(max_previous_end, "start") > gap
    ).withColumn("_span", F.count_if("_opens").over(window_spec))
    return _merge_aggregates(spans_with_id, [*keys, "_span"], aggregates).drop("_span")


def _merge_aggregates(
    spans: DataFrame, keys: Sequence[str], aggregates: Mapping[str, AggregateFunction]
) -> DataFrame:
    aggregates = {"start": F.min, "end": F.max, **aggregates}
    return spans.groupBy(*keys).agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggregates.items())
    )
