"""Helpers for comparing results and simulating job failures."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tillroll.sources import exports

EXPORTS = (
    exports.SALES,
    exports.LATE_SALES,
    exports.CUSTOMERS,
    exports.ARTICLES,
    exports.CHART_DEFINITIONS,
)

Table = DataFrame | pa.Table | Iterable[Sequence]


class SimulatedCrash(Exception):
    """Raised to simulate a driver crash during a job."""


def crash_before(target: object, attribute: str) -> AbstractContextManager:
    """Return a context manager that patches `target.attribute` to raise `SimulatedCrash` instead of running."""
    return patch.object(target, attribute, side_effect=SimulatedCrash)


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query with the exports in `folder` registered as views."""
    with duckdb.connect() as connection:
        for name in EXPORTS:
            path = Path(folder, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def sorted_rows(table: Table) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by value."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(map(tuple, table), key=lambda row: list(map(_sort_key, row)))


def assert_same_rows(actual: Table, expected: Table, tolerance: float = 1e-11) -> None:
    """Assert that rows match in any order, including duplicates. Floats may differ by the relative `tolerance`."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        value_pairs = zip(actual_row, expected_row, strict=True)
        assert all(
            _same_value(*pair, tolerance) for pair in value_pairs
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def final_plan(df: DataFrame) -> str:
    """Return the final physical plan. The DataFrame must already have been collected."""
    return df._jdf.queryExecution().executedPlan().toString()


def executed_operators(df: DataFrame, operator_name: str) -> list:
    """Execute a DataFrame and list its physical operators of one type. Reused exchanges and subqueries count once."""

    def walk(plan) -> Iterator:
        class_name = plan.getClass().getSimpleName()
        if class_name == operator_name:
            yield plan
        if class_name == "AdaptiveSparkPlanExec":
            yield from walk(plan.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            yield from walk(plan.plan())
        elif not class_name.startswith("Reused"):
            for subplans in (plan.children(), plan.subqueries()):
                for index in range(subplans.size()):
                    yield from walk(subplans.apply(index))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(sql, folder)
    assert {field.name: field.type for field in actual.schema} == {
        field.name: field.type for field in expected.schema
    }
    assert_same_rows(actual, expected.select(actual.column_names))


def _sort_key(value: object) -> tuple:
    if value is None or _is_nan(value):
        return True, str(value)
    return False, round(value, 7) if isinstance(value, float) else value


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)


def _same_value(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=1e-12) or (
            _is_nan(actual) and _is_nan(expected)
        )
    return actual == expected
