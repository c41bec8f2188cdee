"""Test helpers for reading and comparing results and for injecting job failures."""

import csv
import math
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from scoremill.sources import files


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query over the Parquet tables in a directory and return its rows."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            source = f"{table_path}/*.parquet" if table_path.is_dir() else table_path
            connection.sql(f"CREATE VIEW {table_path.stem} AS FROM '{source}'")
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def read_csv_rows(directory: Path) -> list[dict]:
    """Read the rows of the only CSV file in a directory."""
    (csv_path,) = directory.glob("*.csv")
    return list(csv.DictReader(csv_path.read_text().splitlines()))


def macro_f1(y_true: pd.Series, y_pred: pd.Series) -> float:
    """Return the unweighted mean of the per-class F1 scores."""
    combined_counts = pd.concat([y_true, y_pred]).value_counts()
    return (
        (2 * y_true[y_true == y_pred].value_counts() / combined_counts).fillna(0).mean()
    )


@contextmanager
def stopping_before(marker: str) -> Iterator[None]:
    """Make the enclosed job fail just before it commits to a path containing ``marker``."""
    original_write_json = files.write_json

    def write_or_fail(spark, path, content):
        if marker in path:
            raise OSError("a failure made up for the test")
        original_write_json(spark, path, content)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "write_json", write_or_fail)
        with pytest.raises((OSError, StreamingQueryException), match="made up"):
            yield


def collect_rows(table: DataFrame | list[dict]) -> list[dict]:
    """Collect a table's rows as dictionaries."""
    return table.toArrow().to_pylist() if isinstance(table, DataFrame) else table


def collect_by_key(table: DataFrame | list[dict], key: str) -> dict:
    """Collect a table's rows indexed by ``key``, asserting that the key is unique."""
    rows = collect_rows(table)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that two tables are equal within float tolerance, ignoring row and column order."""
    actual, expected = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns differ: {actual_row.keys() ^ expected_row.keys()}"
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in expected_row
            if not _is_close(actual_row[c], expected_row[c])
        }
        assert not mismatches, f"{mismatches} in {expected_row}"


def _sort_key(row: dict) -> tuple:
    values = [row[column] for column in sorted(row)]
    non_float_reprs = [repr(value) for value in values if not isinstance(value, float)]
    return non_float_reprs, [
        round(value, 6) for value in values if isinstance(value, float)
    ]


def _is_close(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-10) or repr(
            actual
        ) == repr(expected)
    return type(actual) is type(expected) and actual == expected
