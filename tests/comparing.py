"""Helpers for comparing Spark and DuckDB results by column name, type and value."""

from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame


def connect_duckdb(shop_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the directory."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(shop_dir).glob("*.parquet"):
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(path.stem)
    return connection


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sorted_table = table.sort_by(
        [(field.name, "ascending") for field in fields_floats_last]
    )
    return list(zip(*(column.to_pylist() for column in sorted_table.columns)))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting ``columns``. Nulls sort last."""
    return _sorted_rows((df.select(*columns) if columns else df).toArrow())


def format_rows(df: DataFrame) -> list[str]:
    """Format sorted rows as space-separated values, with nulls as dashes and timestamps in UTC."""

    def format_value(value: object) -> str:
        if isinstance(value, datetime):
            return f"{value:%Y-%m-%dT%H:%M:%S}"
        return "-" if value is None else str(value)

    return [" ".join(map(format_value, row)) for row in collect_sorted_rows(df)]


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalise_type(dtype: pa.DataType) -> str:
        return "instant" if pa.types.is_timestamp(dtype) and dtype.tz else str(dtype)

    return [(field.name, normalise_type(field.type)) for field in table.schema]


def assert_matches_sql(result_df: DataFrame, sql: str, shop_dir: str | Path) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = result_df.toArrow()
    expected = connect_duckdb(shop_dir).sql(sql).to_arrow_table()
    assert _column_types(actual) == _column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        if actual_row != expected_row:
            approx_row = (
                pytest.approx(v, rel=1e-12) if isinstance(v, float) else v
                for v in expected_row
            )
            assert actual_row == tuple(approx_row), f"{actual_row} != {expected_row}"
