"""Chart definitions: a metric query on a named dataset, stored as JSON parameters."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import share_of_total
from tillroll.functions.labels import channel_label
from tillroll.operators.metrics import (
    Filter,
    Metric,
    MetricQuery,
    QueryError,
    as_list,
    resolve_choice,
    metric_query,
    resolve_column,
)

HEATMAPS = ("heatmap_v2", "echarts_heatmap")
NO_TIME_RANGE = "No filter"

# The JSON key for derived columns, namespaced to avoid collisions with keys added by dashboard tools.
DERIVED = "tillroll_derived"

# The largest row limit that Spark accepts.
_MAX_ROW_LIMIT = 2**31 - 1

DERIVATIONS: dict[str, Callable[..., Column]] = {
    "share_of_total": share_of_total,
    "ratio": F.try_divide,
    "channel_label": channel_label,
}


@dataclass(frozen=True)
class DerivedColumn:
    """A column computed from a chart's result, such as a pie slice's share, inserted after its last input column."""

    label: str
    function: str
    inputs: Sequence[str]

    def add_to(self, df: DataFrame) -> DataFrame:
        derive = resolve_choice("derivation", self.function, DERIVATIONS)
        columns = [resolve_column(df, name) for name in df.columns]
        derived = derive(*(resolve_column(df, name) for name in self.inputs)).alias(
            self.label
        )
        columns.insert(df.columns.index(self.inputs[-1]) + 1, derived)
        return df.select(*columns)


@dataclass(frozen=True)
class Chart:
    name: str | None
    viz_type: str | None
    dataset: str | None
    query: MetricQuery
    derived: Sequence[DerivedColumn] = ()

    def rows(self, dataset: DataFrame) -> DataFrame:
        """Apply the chart's query to `dataset` and add its derived columns."""
        result_df = metric_query(dataset, self.query)
        for column in self.derived:
            result_df = column.add_to(result_df)
        return result_df

    def params(self) -> str:
        """Serialize the query to the JSON format that `from_params` reads."""
        query = self.query
        bounds = (day.isoformat() if day else "" for day in query.time_range or ())
        return json.dumps(
            {
                "metrics": [_serialize_metric(metric) for metric in query.metrics],
                "groupby": query.group_columns,
                "adhoc_filters": [
                    _serialize_filter(query_filter) for query_filter in query.filters
                ],
                "granularity_sqla": query.time_column,
                "time_grain_sqla": query.grain,
                "time_range": " : ".join(bounds) or NO_TIME_RANGE,
                "row_limit": query.limit,
                DERIVED: [asdict(column) for column in self.derived],
            },
            ensure_ascii=False,
            default=str,
        )

    @classmethod
    def from_params(
        cls,
        name: str | None,
        viz_type: str | None,
        dataset: str | None,
        params: str | None,
    ) -> "Chart":
        """Parse a saved chart, or raise `QueryError`. Custom SQL and HAVING filters are ignored."""
        try:
            config = json.loads(params or "{}", parse_int=_parse_integer)
            derived = tuple(
                DerivedColumn(spec["label"], spec["function"], tuple(spec["inputs"]))
                for spec in config.get(DERIVED) or ()
            )
            return cls(name, viz_type, dataset, _parse_query(viz_type, config), derived)
        except QueryError:
            raise
        except (ValueError, TypeError, KeyError, AttributeError) as error:
            raise QueryError(f"unreadable parameters: {error}") from error


def _serialize_metric(metric: Metric) -> dict[str, Any]:
    column = {"column_name": metric.column}
    return {
        "expressionType": "SIMPLE",
        "column": column,
        "aggregate": metric.aggregate,
        "label": metric.label,
    }


def _serialize_filter(query_filter: Filter) -> dict[str, Any]:
    predicate = {
        "subject": query_filter.column,
        "operator": query_filter.operator,
        "comparator": query_filter.value,
    }
    return {"expressionType": "SIMPLE", "clause": "WHERE", **predicate}


def _parse_query(viz_type: str | None, config: dict[str, Any]) -> MetricQuery:
    options = {name: value for name, value in config.items() if value}
    axes = [
        options[axis]
        for axis in ("x_axis", "y_axis")
        if axis in options and viz_type in HEATMAPS
    ]
    time_column = options.get("granularity_sqla")
    return MetricQuery(
        metrics=[
            _parse_metric(spec)
            for spec in as_list(options.get("metrics", options.get("metric", ())))
        ],
        group_by=axes or as_list(options.get("groupby", ())),
        filters=[
            Filter(
                spec.get("subject"), spec.get("operator", "=="), spec.get("comparator")
            )
            for spec in options.get("adhoc_filters", ())
            if (spec.get("expressionType"), spec.get("clause")) == ("SIMPLE", "WHERE")
        ],
        time_column=time_column,
        grain=options.get("time_grain_sqla") if time_column else None,
        time_range=_parse_time_range(options.get("time_range", NO_TIME_RANGE)),
        limit=int(min(max(float(options.get("row_limit", 0)), 0), _MAX_ROW_LIMIT))
        or None,
    )


def _parse_integer(digits: str) -> int | float:
    """Parse an integer, using a float beyond 64 bits: Spark has no such integer literal but can compare doubles."""
    return int(digits) if abs(float(digits)) < 2**63 else float(digits)


def _parse_metric(spec: dict[str, Any]) -> Metric:
    column = (spec.get("column") or {}).get("column_name")
    aggregate = spec.get("aggregate")
    return Metric(column, aggregate, str(spec.get("label") or f"{aggregate}({column})"))


def _parse_time_range(text: str) -> tuple[date | None, date | None] | None:
    if text == NO_TIME_RANGE:
        return None
    start, end = (
        date.fromisoformat(bound.strip()) if bound.strip() else None
        for bound in text.split(":")
    )
    return start, end
