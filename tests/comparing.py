"""Helpers for comparing a DataFrame with DuckDB or pandas results from the same files."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from veleta.sources.datasets import INPUT_SCHEMAS, get_table_path

FLOAT_TOLERANCE = 1e-9


def read_pandas(data_dir: str, name: str) -> pd.DataFrame:
    """Read an input table with pandas, bypassing Spark."""
    return pd.read_parquet(get_table_path(data_dir, name))


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run ``statement`` in DuckDB with the input tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            path = Path(get_table_path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding."""
    actual_table = actual.toArrow()
    assert actual_table.column_names == expected.column_names
    assert list(map(_normalize_type_name, actual_table.schema.types)) == list(
        map(_normalize_type_name, expected.schema.types)
    )
    assert_same_rows(_to_tuples(actual_table), _to_tuples(expected))


def assert_same_rows(actual: list, expected: list) -> None:
    """Assert that both lists contain the same rows, ignoring order and float rounding."""
    for left, right in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert len(left) == len(right) and all(
            map(_values_close, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(expected)


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_type_name(kind: pa.DataType) -> str:
    return "list" if pa.types.is_nested(kind) else str(kind).removeprefix("large_")


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_floats,
        [round(value, 6) + 0.0 for value in row if isinstance(value, float)],
        repr(row),
    )


def _values_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(
            one, other, rel_tol=FLOAT_TOLERANCE, abs_tol=FLOAT_TOLERANCE
        )
    return one == other
