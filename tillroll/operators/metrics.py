"""Declarative metric queries with filters, grouping, aggregates, a time dimension and a row limit.

Column names are matched exactly. Any unknown name raises `QueryError` before Spark starts a job.
"""

import operator
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import exact_ratio, total


class QueryError(ValueError):
    """Raised when a query is incomplete or references an unknown dataset, column, aggregate or operator."""


def as_list(value: Any) -> list:
    return list(value) if isinstance(value, (list, tuple, set, frozenset)) else [value]


FILTER_OPERATORS: dict[str, Callable[[Column, Any], Column]] = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "IN": lambda column, values: column.isin(as_list(values)),
    "NOT IN": lambda column, values: column.isNotNull() & ~column.isin(as_list(values)),
    # Only % and _ are special in a pattern, so Spark's escape character is itself escaped.
    "LIKE": lambda column, pattern: F.like(
        column, F.replace(F.lit(pattern), F.lit("\\"), F.lit("\\\\"))
    ),
    "IS NULL": lambda column, _: column.isNull(),
    "IS NOT NULL": lambda column, _: column.isNotNull(),
}

AGGREGATES: dict[str, Callable[[Column], Column]] = {
    "SUM": F.sum,
    "AVG": F.avg,
    "COUNT_DISTINCT": F.count_distinct,
}

# Maps each time grain (an ISO 8601 duration) to the calendar unit used for truncation.
TIME_GRAINS = {
    "P1D": "day",
    "P1W": "week",
    "P1M": "month",
    "P3M": "quarter",
    "P1Y": "year",
}


@dataclass(frozen=True)
class Filter:
    """A predicate on one column. Null values match only `IS NULL`."""

    column: str
    operator: str = "=="
    value: Any = None

    def predicate(self, df: DataFrame) -> Column:
        operator_fn = resolve_choice("operator", self.operator, FILTER_OPERATORS)
        return operator_fn(resolve_column(df, self.column), self.value)


@dataclass(frozen=True)
class Metric:
    column: str
    aggregate: str
    label: str

    def expression(self, df: DataFrame) -> Column:
        aggregate_fn = resolve_choice("aggregate", self.aggregate, AGGREGATES)
        column = resolve_column(df, self.column)
        if aggregate_fn is F.count_distinct or dict(df.dtypes)[self.column] != "double":
            return aggregate_fn(column)
        return (
            total(column)
            if aggregate_fn is F.sum
            else exact_ratio(total(column), F.count(column))
        )


@dataclass(frozen=True)
class MetricQuery:
    """A metric query specification. `metrics` and `group_by` each accept a single value or a sequence.

    `time_range` filters to `start <= time_column < end`, where either bound may be `None`. `grain` truncates the
    time column to the start of its period and adds it to the grouping keys. `limit` keeps the top groups by the
    first metric, breaking ties by the group columns, nulls last.
    """

    metrics: Metric | Sequence[Metric]
    group_by: str | Sequence[str] = ()
    filters: Sequence[Filter] = ()
    time_column: str | None = None
    grain: str | None = None
    time_range: tuple[date | None, date | None] | None = None
    limit: int | None = None

    def __post_init__(self) -> None:
        for name in ("metrics", "group_by", "filters"):
            object.__setattr__(self, name, tuple(as_list(getattr(self, name))))
        if not self.metrics:
            raise QueryError("the query has no metric")
        if not all(isinstance(name, str) for name in self.group_by):
            raise QueryError("group columns must be given by name")
        if self.time_column is None and (self.grain or self.time_range):
            raise QueryError("a time grain or time range needs a time column")
        if self.limit is not None and self.limit < 1:
            raise QueryError(f"the row limit must be positive, got {self.limit}")

    @property
    def group_columns(self) -> list[str]:
        needs_time_column = self.grain and self.time_column not in self.group_by
        return list(
            dict.fromkeys(
                [self.time_column, *self.group_by]
                if needs_time_column
                else self.group_by
            )
        )

    def without_grain(self) -> "MetricQuery":
        """Return a copy grouped only by `group_by`. The time column is kept only if `time_range` is set."""
        return replace(
            self, grain=None, time_column=self.time_column if self.time_range else None
        )


def resolve_column(df: DataFrame, name: str) -> Column:
    """Resolve a column by exact name, treating dots and backticks as literal characters."""
    if name not in df.columns:
        raise QueryError(f"unknown column {name!r}")
    return F.col("`" + name.replace("`", "``") + "`")


def cast_to_date(df: DataFrame, column: str) -> DataFrame:
    """Cast a date, timestamp or `yyyy-MM-dd` column to a date. Unparseable strings become null."""
    return df.withColumn(column, resolve_column(df, column).try_cast("date"))


def apply_filters(df: DataFrame, filters: Iterable[Filter]) -> DataFrame:
    """Return the rows that match every filter."""
    return df.where(
        reduce(
            operator.and_,
            (row_filter.predicate(df) for row_filter in filters),
            F.lit(True),
        )
    )


def metric_query(df: DataFrame, query: MetricQuery) -> DataFrame:
    """Return one row per group: the group columns, then one column per metric. Null keys form their own group."""
    df = apply_filters(df, query.filters)
    if query.time_column is not None:
        df = _apply_time_grain(df, query)
    keys = [resolve_column(df, name) for name in query.group_columns]
    # Apply labels last, since a label may collide with the name of a group column.
    result = df.groupBy(*keys).agg(
        *(
            metric.expression(df).alias(f"_metric_{index}")
            for index, metric in enumerate(query.metrics)
        )
    )
    if query.limit is not None:
        result = result.orderBy(
            F.desc_nulls_last("_metric_0"), *map(F.asc_nulls_last, keys)
        ).limit(query.limit)
    return result.toDF(
        *query.group_columns, *(metric.label for metric in query.metrics)
    )


def _apply_time_grain(df: DataFrame, query: MetricQuery) -> DataFrame:
    column = query.time_column
    bounds = zip((">=", "<"), query.time_range or (None, None), strict=True)
    df = apply_filters(
        cast_to_date(df, column),
        (Filter(column, op, day) for op, day in bounds if day is not None),
    )
    unit = (
        resolve_choice("time grain", query.grain, TIME_GRAINS) if query.grain else "day"
    )
    return (
        df
        if unit == "day"
        else df.withColumn(column, F.trunc(resolve_column(df, column), unit))
    )


def resolve_choice(kind: str, name: Any, choices: dict[str, Any]) -> Any:
    """Look up a query-supplied name in `choices`, raising `QueryError` if it is unknown."""
    if not isinstance(name, str) or name not in choices:
        raise QueryError(f"unknown {kind} {name!r}")
    return choices[name]
