"""Helpers for comparing job output with the results of its reference SQL in DuckDB."""

import json
import math
import os
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from perilgrid.sources.schemas import INPUTS

JSON_COLUMNS = ("extra", "raw_json")


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection and load the input tables from ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUTS:
        connection.execute(f"CREATE TABLE {table} AS FROM '{data_dir}/{table}.parquet'")
    return connection


def run_sql(connection: duckdb.DuckDBPyConnection, sql: str) -> pa.Table:
    """Run a SQL query and return the result as an Arrow table."""
    return connection.sql(sql).to_arrow_table()


def data_files(folder: str) -> dict[str, int]:
    """Map each Parquet file under a local directory to its modification time in nanoseconds."""
    paths = Path(folder.removeprefix("file:")).rglob("*.parquet")
    return {str(path): path.stat().st_mtime_ns for path in paths}


def _canonical_json(text: str | None) -> str | None:
    try:
        return json.dumps(json.loads(text, parse_int=float), sort_keys=True)
    except (TypeError, ValueError):
        return text


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.7g}" for value in row if isinstance(value, float)
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        list(map(_canonical_json, values)) if name in JSON_COLUMNS else values
        for name, values in table.to_pydict().items()
    ]
    return sorted(zip(*columns), key=_sort_key)


def _values_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and JSON formatting."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"\n{actual_row}\nshould be\n{expected_row}"
