"""Mergeable sketches of bounded size."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2**14 registers give a standard error of 0.8% in at most 16 KB.
_HLL_PRECISION = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a HyperLogLog sketch."""
    # Hash first so that empty strings are counted; the sketch would otherwise skip them.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _HLL_PRECISION
    )
