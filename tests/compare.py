"""Helpers for comparing Spark results with expected rows and DuckDB results."""

import math
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tallylake.sources.tables import TABLE_SCHEMAS, table_path
from tallylake.sql_specs import sql_spec, with_shared_relations


def connect(data_dir: str):
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = Path(table_path(data_dir, name))
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Run a SQL statement in DuckDB and return its rows. The statement may use the shared relations."""
    return connect(data_dir).sql(with_shared_relations(statement)).fetchall()


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def _sort_key(row: Sequence) -> list[tuple]:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    exact_keys = [
        (value is not None, str(value)) for value in row if not isinstance(value, float)
    ]
    float_keys = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return [exact_keys, float_keys]


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-11) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return type(actual) is type(expected) and actual == expected


def assert_rows_equal(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, including duplicates and ignoring order. NaN equals NaN."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(
    spark: SparkSession, query: Callable[..., DataFrame], data_dir: str
) -> None:
    result_df = query(spark, data_dir)
    expected = connect(data_dir).sql(sql_spec(query))
    assert result_df.columns == expected.columns
    assert_rows_equal(result_df, expected.fetchall())
