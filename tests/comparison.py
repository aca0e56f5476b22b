"""Order-insensitive assertions for comparing a DataFrame with expected rows."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeline.plans import sql
from gaugeline.sources.tables import SCHEMAS


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, with timestamps converted to naive UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    columns = (column.to_pylist() for column in _to_naive_utc(table))
    return _sort_rows(zip(*columns, strict=True))


def assert_rows_equal(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the result has exactly the expected rows, comparing floats with a tolerance."""
    actual = collect_sorted_rows(result)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected, strict=False):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{actual[len(expected) :] + expected[len(actual) :]}"


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query on the tables in ``data_dir``, with the library's views available."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return pa.table(connection.sql(sql.prepend_views(query)))


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    expected = run_sql(data_dir, query)
    assert result.columns == expected.column_names
    assert_rows_equal(result, collect_sorted_rows(expected))


def _to_naive_utc(table: pa.Table) -> list[pa.ChunkedArray]:
    return [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        exact = [repr(value) for value in row if not isinstance(value, float)]
        rounded = [
            f"{value + 0.0:.6e}" if isinstance(value, float) else "" for value in row
        ]
        return exact, rounded

    return sorted(map(tuple, rows), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-7, abs_tol=1e-9)
    return got == wanted
