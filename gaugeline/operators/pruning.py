"""Prune table scans to the time ranges covered by a batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.times import period_index

Span = tuple[int, int]
"""An inclusive (start, end) range in Unix seconds."""


def spans_by_period(
    df: DataFrame,
    start_col: str,
    end_col: str,
    period: int,
    before: int = 0,
    after: int = 0,
) -> list[Span]:
    """Return sorted spans covering all rows' time ranges, padded by ``before`` and ``after`` seconds.

    There is one span for each period in which rows start, since a single clock reset to years ago
    would make one overall span too wide for pruning.
    """
    by_period = df.dropna(subset=[start_col]).groupBy(period_index(start_col, period))
    bounds = (
        F.unix_seconds(F.min(start_col)) - before,
        F.unix_seconds(F.max(end_col)) + after,
    )
    return sorted(
        (lower, upper) for _, lower, upper in by_period.agg(*bounds).collect()
    )


def overlaps_spans(spans: Sequence[Span], start_col: str, end_col: str) -> Column:
    """Build a predicate for rows overlapping any span. Literal bounds allow Parquet pushdown."""
    if len(spans) > 1:
        middle = len(spans) // 2
        return overlaps_spans(spans[:middle], start_col, end_col) | overlaps_spans(
            spans[middle:], start_col, end_col
        )
    if not spans:
        return F.lit(False)
    lower, upper = (F.timestamp_seconds(F.lit(bound)) for bound in spans[0])
    return (F.col(end_col) >= lower) & (F.col(start_col) <= upper)


def min_unix_time(df: DataFrame, time_col: str) -> int:
    """Return the minimum of ``time_col`` in Unix seconds."""
    return df.agg(F.unix_seconds(F.min(time_col))).first()[0]
