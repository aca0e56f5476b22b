"""Means stored as a sum and a count, so that partial aggregates can be merged exactly."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_count_aggregates(measures: Sequence[str]) -> dict[str, Column]:
    """Return the aggregates ``sum_<measure>`` and ``count_<measure>`` of the non-null values."""
    aggregates = {}
    for measure in measures:
        aggregates |= {
            f"sum_{measure}": F.sum(measure),
            f"count_{measure}": F.count(measure),
        }
    return aggregates


def merge_totals(measures: Sequence[str]) -> dict[str, Column]:
    """Return the aggregates that merge partial results from :func:`sum_count_aggregates`."""
    names = (
        f"{prefix}_{measure}" for measure in measures for prefix in ("sum", "count")
    )
    return {name: F.sum(name) for name in names}


def mean_from_totals(measure: str) -> Column:
    """Return the mean that a row's totals stand for; null without values."""
    return F.try_divide(f"sum_{measure}", f"count_{measure}")
