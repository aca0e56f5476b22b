"""Per-group operators that reduce every group on the map side before it is shuffled."""

import operator
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

AggregateFunction = Callable[[Column | str], Column]
"""An aggregate that can be applied to its own partial results: ``F.sum``, ``F.min``, ``F.max``."""


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the full row with the maximum ``order`` value for each key, preserving nulls."""
    return _deduplicate_by_key(df, keys, lambda row: F.max_by(row, order))


def earliest_per_key(
    df: DataFrame, keys: Sequence[str], order: Column | str
) -> DataFrame:
    """Return the full row with the minimum ``order`` value for each key, preserving nulls."""
    return _deduplicate_by_key(df, keys, lambda row: F.min_by(row, order))


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit in each map task, so only each task's top rows are shuffled.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(F.col("rank") <= limit)


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
) -> DataFrame:
    """Join on null-safe equality of the keys and an optional extra condition."""
    right_keys = {key: f"_other_{key}" for key in keys}
    conditions = [F.equal_null(key, right_keys[key]) for key in keys]
    if condition is not None:
        conditions.append(condition)
    joined_df = left.join(
        right.withColumnsRenamed(right_keys), reduce(operator.and_, conditions), how
    )
    return joined_df.drop(*right_keys.values())


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    num_salts: int = 256,
) -> DataFrame:
    """Join ``df`` to a table with few rows per key, salting to spread hot keys across tasks.

    Rows are salted by ``spread_by``, and the table is replicated only for the salts that occur with
    each key, so rare keys add little overhead. ``df`` is read twice.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)))
    replicated_df = salted_df.select(*keys, "_salt").distinct().join(table, list(keys))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, Column],
    spread_by: Sequence[str],
    num_salts: int = 256,
) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to one task.

    Rows are salted by ``spread_by``, and a group's aggregates are replicated only for the salts that
    occur in it, so small groups add little overhead. ``df`` is read twice.
    """
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), F.lit(num_salts)))
    aggregated_df = salted_df.groupBy(*keys).agg(
        F.collect_set("_salt").alias("_salt"), *alias_columns(aggregates)
    )
    replicated_df = aggregated_df.withColumn("_salt", F.explode("_salt"))
    return null_safe_join(salted_df, replicated_df, [*keys, "_salt"]).drop("_salt")


def _deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], select_row: Callable[[Column], Column]
) -> DataFrame:
    values = F.struct(*(name for name in df.columns if name not in keys))
    deduplicated_df = df.groupBy(*keys).agg(select_row(values).alias("_chosen"))
    return deduplicated_df.select(
        *(name if name in keys else f"_chosen.{name}" for name in df.columns)
    )
