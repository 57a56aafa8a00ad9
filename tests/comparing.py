"""Helpers for comparing Spark results with DuckDB or other Spark results, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(table_path)).create_view(table_path.stem)
    return connection


def _strip_timezones(table: pa.Table) -> pa.Table:
    types = [
        pa.timestamp("us") if pa.types.is_timestamp(t) else t
        for t in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(*(column.to_pylist() for column in _strip_timezones(table).columns))
    )


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting timestamps to naive UTC."""
    return _to_tuples(df.toArrow())


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _assert_same_rows_unordered(actual: list[tuple], expected: list[tuple]) -> None:
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows, not {len(expected)}: {actual[:5]}"
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def assert_rows(df: DataFrame, expected: list[tuple] | DataFrame) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, within float tolerance."""
    expected_rows = (
        collect_rows(expected) if isinstance(expected, DataFrame) else expected
    )
    _assert_same_rows_unordered(collect_rows(df), expected_rows)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that ``df`` has the same schema and rows as the DuckDB result for ``query``."""
    with connect(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    actual, expected = _strip_timezones(df.toArrow()), _strip_timezones(expected)
    assert actual.schema == expected.schema, expected.schema
    sort_keys = [(name, "ascending") for name in expected.column_names]
    # Most results match exactly, so try the much faster Arrow comparison first.
    if not actual.sort_by(sort_keys).equals(expected.sort_by(sort_keys)):
        _assert_same_rows_unordered(_to_tuples(actual), _to_tuples(expected))
