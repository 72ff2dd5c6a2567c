"""Helpers for comparing results against DuckDB and inspecting query plans and catalog entries."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ledgerlake.sources.tables import Table, quoted

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection


def fetch_single_row(sql: str, data_dir: str) -> tuple:
    [row] = connect_duckdb(data_dir).sql(sql).fetchall()
    return row


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls last."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_row_sort_key)


def collect_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in rows_of(df, column)]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match the DuckDB query, ignoring row order and floating-point error."""
    expected = connect_duckdb(data_dir).sql(sql)
    expected_types = [
        _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(
        zip(*(column.to_pylist() for column in df.toArrow().columns)),
        expected.fetchall(),
    )


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert got == wanted or (
            len(got) == len(wanted) and all(map(_values_match, got, wanted))
        ), (got, wanted)
    assert len(actual) == len(expected)


def assert_registered_in_catalog(table: Table, layer: str) -> None:
    """Assert that the table is registered in the catalog with the expected comment, layer property and rows."""
    spark = table.spark
    assert spark.catalog.getTable(table.name).description == table.spec.comment
    assert (
        dict(spark.sql(f"SHOW TBLPROPERTIES {table.name}").collect())["layer"] == layer
    )
    assert rows_of(spark.table(table.name), *map(quoted, table.columns)) == rows_of(
        table.read()
    )


def get_query_plan(df: DataFrame) -> str:
    """Return the output of ``explain("formatted")`` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def _row_sort_key(row: tuple) -> list[tuple]:
    return [
        (value is None, value)
        for value in (None if isinstance(value, float) else value for value in row)
    ]


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
