"""Compare Spark and DuckDB results as multisets of rows with matching column names and types."""

import math
import os

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tripflow.queries.inputs import TABLES


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    conn = duckdb.connect()
    conn.execute("set timezone = 'UTC'")
    for name in TABLES:
        path = f"{data_dir}/{name}.parquet"
        if os.path.exists(path):
            files = f"{path}/*.parquet" if os.path.isdir(path) else path
            conn.execute(f"create view {name} as from '{files}'")
    return conn


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    assert_same_table(
        result.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table()
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "instant" if getattr(field.type, "tz", None) else str(field.type))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    columns = table.sort_by(
        [(field.name, "ascending") for field in sort_fields]
    ).columns
    normalized = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in columns
    )
    return list(zip(*(column.to_pylist() for column in normalized)))


def _close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected
