"""Exact Pearson correlations between all series, over each pair's overlapping time steps.

A self-join on time would produce a row per pair and time step. Instead, the series are hashed into
groups of bounded size, and a task processes a pair of groups (a tile) one time chunk at a time
using a few matrix products. Only pairs that meet the thresholds are emitted as rows.
"""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.session import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

_CHUNK_SIZE = 512
_TASKS_PER_CORE = 16

# A centred sum of squares below this fraction of the raw sum indicates catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-6


def find_correlated_pairs(
    points: DataFrame, min_overlap: int, min_correlation: float, group_size: int = 512
) -> DataFrame:
    """Return series pairs (``first`` < ``second``) with their ``shared`` count and ``correlation``.

    ``points`` has one ``value`` per string ``series`` and integer ``step``. A pair is omitted if
    either series is constant over the overlapping steps, as its correlation is undefined.
    """
    point = F.struct(F.pmod("step", F.lit(_CHUNK_SIZE)).alias("offset"), "value")
    chunks = materialize(
        points.groupBy("series", F.floor(F.col("step") / _CHUNK_SIZE).alias("stretch"))
        .agg(F.collect_list(point).alias("points"))
        .select("series", "stretch", "points.offset", "points.value")
    )
    num_series = chunks.select("series").distinct().count()
    num_groups = max(1, math.ceil(num_series / group_size))

    low = F.least("group", "partner")
    high = F.greatest("group", "partner")
    tile_id = F.shiftright(high * (high + 1), 1) + low
    tiled_df = (
        chunks.withColumn("group", F.pmod(F.xxhash64("series"), F.lit(num_groups)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1))))
        .withColumns(
            {
                "tile": tile_id,
                "left": F.col("group") == low,
                "right": F.col("group") == high,
            }
        )
    )

    def correlate_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for _, tile_rows in groupby(rows, attrgetter("tile")):
            pairs = _correlate_tile(tile_rows, min_overlap, min_correlation)
            if len(pairs):
                yield pairs

    schema = "first string, second string, shared bigint, correlation double"
    # Set the partition count explicitly: tiles cost far more CPU than their byte size suggests.
    num_cores = points.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(math.comb(num_groups + 1, 2), _TASKS_PER_CORE * num_cores)
    partitioned_df = tiled_df.repartitionById(
        num_partitions, (F.col("tile") % num_partitions).cast("int")
    )
    sorted_df = partitioned_df.sortWithinPartitions("tile", "stretch")
    return sorted_df.mapInPandas(correlate_partition, schema).withColumns(
        {"first": F.least("first", "second"), "second": F.greatest("first", "second")}
    )


def _correlate_tile(
    rows: Iterable, min_overlap: int, min_correlation: float
) -> pd.DataFrame:
    """Correlate the series of a tile's two groups, which may be the same group."""
    left_index: dict[str, int] = {}
    right_index: dict[str, int] = {}
    moments = np.zeros((6, 0, 0))
    for _, chunk in groupby(rows, attrgetter("stretch")):
        chunk_rows = list(chunk)
        left_ids, x = _to_matrix([row for row in chunk_rows if row.left], left_index)
        right_ids, y = _to_matrix([row for row in chunk_rows if row.right], right_index)
        padding = [
            (0, 0),
            (0, len(left_index) - moments.shape[1]),
            (0, len(right_index) - moments.shape[2]),
        ]
        moments = np.pad(moments, padding)
        cells = np.ix_(range(6), left_ids, right_ids)
        moments[cells] = _merge_moments(moments[cells], _pairwise_moments(x, y))

    counts, _, _, xx, yy, xy = moments
    correlation = np.divide(
        xy, np.sqrt(xx * yy), np.full_like(xy, np.nan), where=xx * yy > 0
    )
    meets_thresholds = (counts >= min_overlap) & (correlation >= min_correlation)
    i, j = np.nonzero(
        np.triu(meets_thresholds, 1) if left_index == right_index else meets_thresholds
    )
    return pd.DataFrame(
        {
            "first": np.array(list(left_index), dtype=object)[i],
            "second": np.array(list(right_index), dtype=object)[j],
            "shared": counts[i, j].astype(np.int64),
            "correlation": correlation[i, j].clip(-1, 1),
        }
    )


def _to_matrix(
    rows: list, series_index: dict[str, int]
) -> tuple[list[int], np.ndarray]:
    """Convert a chunk to a matrix with a row per series and NaN for gaps, indexing new series."""
    matrix = np.full((len(rows), _CHUNK_SIZE), np.nan)
    for matrix_row, row in zip(matrix, rows, strict=True):
        matrix_row[row.offset] = row.value
    return [
        series_index.setdefault(row.series, len(series_index)) for row in rows
    ], matrix


def _pairwise_moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the overlap count, two means and three sums of centred products per pair of rows."""
    has_x = np.isfinite(x).astype(float)
    has_y = np.isfinite(y).astype(float)
    origin_x = _first_present_values(x, has_x)
    origin_y = _first_present_values(y, has_y)
    dx = np.where(has_x, x - origin_x, 0)
    dy = np.where(has_y, y - origin_y, 0)

    counts = has_x @ has_y.T
    divisor = np.maximum(counts, 1)
    mean_x = dx @ has_y.T / divisor
    mean_y = has_x @ dy.T / divisor
    sum_sq_x = dx**2 @ has_y.T
    sum_sq_y = has_x @ (dy**2).T
    xx = sum_sq_x - counts * mean_x**2
    yy = sum_sq_y - counts * mean_y**2
    xy = dx @ dy.T - counts * mean_x * mean_y
    moments = np.stack([counts, mean_x + origin_x, mean_y + origin_y.T, xx, yy, xy])

    is_unstable = (xx < _CANCELLATION_TOLERANCE * sum_sq_x) | (
        yy < _CANCELLATION_TOLERANCE * sum_sq_y
    )
    for row in np.flatnonzero(is_unstable.any(axis=1)):
        moments[:, row, is_unstable[row]] = _direct_moments(x[row], y[is_unstable[row]])
    return moments


def _direct_moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Return the moments of series ``x`` with each row of ``y``, centring each pair separately."""
    overlap = np.isfinite(x) & np.isfinite(y)
    means, deviations = [], []
    for values in (np.broadcast_to(x, y.shape), y):
        origin = _first_present_values(values, overlap)
        offset = np.mean(values - origin, axis=1, where=overlap, keepdims=True)
        means.append((origin + offset)[:, 0])
        deviations.append(np.where(overlap, values - origin - offset, 0))
    dx, dy = deviations
    return np.stack(
        [overlap.sum(1), *means, (dx * dx).sum(1), (dy * dy).sum(1), (dx * dy).sum(1)]
    )


def _first_present_values(values: np.ndarray, is_present: np.ndarray) -> np.ndarray:
    return np.take_along_axis(values, is_present.argmax(axis=1, keepdims=True), axis=1)


def _merge_moments(old: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Merge the moments of two chunks (Chan, Golub and LeVeque, 1979)."""
    counts = old[0] + new[0]
    weight = new[0] / np.maximum(counts, 1)
    dx, dy = new[1:3] - old[1:3]
    comoments = (
        old[3:] + new[3:] + old[0] * weight * np.stack([dx * dx, dy * dy, dx * dy])
    )
    return np.stack([counts, old[1] + weight * dx, old[2] + weight * dy, *comoments])
