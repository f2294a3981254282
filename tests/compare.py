"""Helpers for comparing DataFrames with DuckDB results and plain Python rows."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(sql))


def to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    if isinstance(table, DataFrame):
        table = table.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows_equal(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence]
) -> None:
    """Assert that rows are equal, ignoring order and comparing floats with a 1e-9 tolerance."""
    actual_rows = sorted(to_rows(actual), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert _values_equal(left, right), f"found {left}, expected {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame | pa.Table, sql: str, tables_dir: str) -> None:
    actual_table = actual.toArrow() if isinstance(actual, DataFrame) else actual
    expected_table = run_sql(sql, tables_dir)
    assert actual_table.column_names == expected_table.column_names
    assert_rows_equal(actual_table, to_rows(expected_table))


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def reference_roc_auc(labels: Sequence[float], scores: Sequence[float]) -> float:
    """Return the fraction of correctly ranked (positive, negative) pairs, counting ties as half."""
    positives, negatives = (
        np.asarray(scores)[np.asarray(labels) == label] for label in (1, 0)
    )
    return np.mean([np.sign(score - negatives).mean() for score in positives]) / 2 + 0.5


def reference_iou(a: Sequence[float], b: Sequence[float]) -> float:
    """Return the intersection over union of two ``(left, top, right, bottom)`` boxes."""
    overlap_w, overlap_h = (
        max(min(a[k + 2], b[k + 2]) - max(a[k], b[k]), 0) for k in (0, 1)
    )
    area_sum = (a[2] - a[0]) * (a[3] - a[1]) + (b[2] - b[0]) * (b[3] - b[1])
    return overlap_w * overlap_h and overlap_w * overlap_h / (
        area_sum - overlap_w * overlap_h
    )


def _sort_key(row: Sequence) -> list:
    return [_comparable(value) for value in row]


def _comparable(value: object) -> tuple:
    if value is None:
        return (0,)
    if isinstance(value, float):
        return (1,) if math.isnan(value) else (2, round(value, 7))
    return (2, _sort_key(value) if isinstance(value, (list, tuple)) else value)


def _values_equal(left: object, right: object) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
