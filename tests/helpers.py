"""Helpers for building test tables and comparing results."""

import math
from collections.abc import Callable, Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from modelyard.runtime import create_small_df
from modelyard.sources.tables import SCHEMAS, table_path


def make_sql_runner(data_dir: str | Path) -> Callable[[str], pa.Table]:
    """Return a function that runs DuckDB SQL against the raw tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        if Path(path := table_path(str(data_dir), table_name)).exists():
            connection.read_parquet(path).create_view(table_name)
    return lambda query: connection.sql(query).to_arrow_table()


def make_raw_df(
    spark: SparkSession, table_name: str, rows: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame with a raw table's schema. Omitted trailing columns are filled with nulls."""
    return create_small_df(spark, rows, SCHEMAS[table_name])


def write_tables(spark: SparkSession, data_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the given raw tables to ``data_dir`` as Parquet and return the directory path."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for table_name, rows in tables.items():
        pq.write_table(
            make_raw_df(spark, table_name, rows).toArrow(),
            table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def read_raw_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a raw table as a list of dicts without using Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted by a key that tolerates small floating-point differences."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*[column.to_pylist() for column in result.columns])

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (value is None, value)
            for value in row
            if not isinstance(value, (float, list, dict, np.ndarray))
        ]
        return repr(exact_values), [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, result), key=sort_key)


def _approx_equal(actual, expected, tolerance: float) -> bool:
    if isinstance(expected, (list, tuple, np.ndarray)) and actual is not None:
        return len(actual) == len(expected) and all(
            _approx_equal(*pair, tolerance) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and expected is not None:
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, ignoring order and comparing floats within ``tolerance``."""
    if isinstance(actual, DataFrame) and isinstance(expected, pa.Table):
        assert (
            actual.columns == expected.column_names
        ), f"{actual.columns} != {expected.column_names}"
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _approx_equal(
            actual_row, expected_row, tolerance
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def sine_matrix(num_rows: int, num_columns: int, gain: float = 1.0) -> np.ndarray:
    """Compute a layer's default weight matrix element by element, as a reference for tests."""
    entries = [
        gain * math.sin(k * k) / math.sqrt(num_rows)
        for k in range(1, num_rows * num_columns + 1)
    ]
    return np.array(entries).reshape(num_rows, num_columns)
