"""Helpers to compare query results with each other or with DuckDB SQL, ignoring row order."""

import math
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import duckdb
from pyspark.sql import DataFrame, Row

from kerbclock.schemas import INPUT_TABLES


class Result(NamedTuple):
    """A query's column names, collected rows and executed plan."""

    columns: list[str]
    rows: list[Row]
    plan: str

    @classmethod
    def of(cls, df: DataFrame) -> "Result":
        return cls(df.columns, df.collect(), get_executed_plan(df))


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _row_sort_key(row: tuple) -> tuple:
    """Sort by non-float values first so floating-point error can't change the order."""
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [round(value, 6) for value in row if isinstance(value, float)]


def _values_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other and type(one) is type(other)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = (df.selectExpr(*columns) if columns else df).collect()
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def collect_sorted_column(df: DataFrame, column: str) -> list:
    return [value for (value,) in collect_sorted_rows(df, column)]


def assert_rows_equal(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_dataframes_equal(actual: DataFrame, expected: DataFrame) -> None:
    assert actual.dtypes == expected.dtypes
    assert_rows_equal(actual.collect(), expected.collect())


def run_duckdb_sql(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run SQL in DuckDB over the tables in ``data_dir`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(actual: Result, sql: str, data_dir: str) -> None:
    columns, expected = run_duckdb_sql(sql, data_dir)
    assert expected, "A comparison without rows would prove nothing"
    assert actual.columns == columns
    assert_rows_equal(actual.rows, expected)


def get_data_file_mtimes(data_dir: str) -> dict[Path, int]:
    """Map each data file under ``data_dir`` to its modification time, to detect rewrites."""
    mtimes = {path: path.stat().st_mtime_ns for path in Path(data_dir).rglob("part-*")}
    assert mtimes, f"{data_dir} holds no data"
    return mtimes
