"""Helpers for comparing Spark results with reference SQL over the same tables."""

from __future__ import annotations

import math
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = table / "*.parquet" if table.is_dir() else table
        connection.read_parquet(str(files)).create_view(table.stem)
    return connection


def assert_matches_sql(result: DataFrame, query: str, data_dir: str | Path) -> None:
    """Assert that ``result`` has the same schema and rows as the query, ignoring row order."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    _assert_tables_equal(result.toArrow(), expected)


def assert_same_rows(result: DataFrame, expected: DataFrame) -> None:
    _assert_tables_equal(result.toArrow(), expected.toArrow())


def index_rows_by_key(result: DataFrame, *keys: str) -> dict[Any, Any]:
    """Collect rows into a dict indexed by key, asserting that the key is unique."""
    rows = result.collect()
    by_key = {
        row[keys[0]] if len(keys) == 1 else tuple(row[k] for k in keys): row
        for row in rows
    }
    assert len(by_key) == len(rows), f"{keys} is not unique"
    return by_key


def _assert_tables_equal(result: pa.Table, expected: pa.Table) -> None:
    assert _describe_columns(result) == _describe_columns(
        expected
    ), f"{_describe_columns(result)} != {_describe_columns(expected)}"
    assert (
        result.num_rows == expected.num_rows
    ), f"{result.num_rows} != {expected.num_rows} rows"
    for row, expected_row in zip(_sorted_rows(result), _sorted_rows(expected)):
        assert all(
            map(_is_close, row, expected_row)
        ), f"{result.column_names}: {row} != {expected_row}"


def _describe_columns(table: pa.Table) -> list[str]:
    return [f"{field.name} {_normalize_type(field.type)}" for field in table.schema]


def _normalize_type(dtype: pa.DataType) -> pa.DataType:
    if pa.types.is_timestamp(dtype):
        return pa.timestamp("us")
    return pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        column.cast(_normalize_type(column.type)).to_pylist()
        for column in table.columns
    ]
    key_indices = [
        i for i, field in enumerate(table.schema) if field.type != pa.float64()
    ]
    return sorted(
        zip(*columns), key=lambda row: [(row[i] is None, row[i]) for i in key_indices]
    )


def _is_close(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
