"""Helpers for comparing query results with expected rows or with the reference SQL run in DuckDB."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from quarterbook.expected import expected_sql
from quarterbook.sources.schemas import TABLES


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
    return connection


def compute_expected_table(query_name, data_dir):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(expected_sql(query_name)).to_arrow_table()


def rows(result):
    """Convert a DataFrame, Arrow table or list to plain tuples, normalizing timestamps to naive UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return [tuple(_normalize_value(value) for value in row) for row in result]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, comparing doubles to nine significant digits."""
    actual = sorted(rows(actual), key=_sort_key)
    expected = sorted(rows(expected), key=_sort_key)
    for got, wanted in zip(actual, expected, strict=False):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_is_close, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df, query_name, data_dir):
    expected = compute_expected_table(query_name, data_dir)
    actual = result_df.toArrow()
    assert actual.column_names == expected.column_names
    assert list(map(_strip_timezone, actual.schema.types)) == expected.schema.types
    sort_keys = [(column, "ascending") for column in actual.column_names]
    if (
        not actual.cast(expected.schema)
        .sort_by(sort_keys)
        .equals(expected.sort_by(sort_keys))
    ):
        assert_same_rows(actual, expected)


def _strip_timezone(data_type):
    return pa.timestamp("us") if pa.types.is_timestamp(data_type) else data_type


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return (value - value.utcoffset()).replace(tzinfo=None)
    return value


def _sort_key(row):
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return (
        non_float_values,
        [value is None for value in row],
        [value for value in row if isinstance(value, float)],
    )


def _is_close(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
