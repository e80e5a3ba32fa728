"""Validate saved charts against a row-by-row reference implementation in plain Python."""

import json
import operator
import re
from collections import defaultdict
from contextlib import suppress
from datetime import date
from fractions import Fraction

import pytest

from tests.support import assert_same_rows, run_sql
from tillroll.queries import audiences, categories, retention, sales, segments, storage
from tillroll.queries.publishing import publish_saved_charts, verify_dashboard
from tillroll.sources.exports import CHART_DEFINITIONS

DATASETS = {
    "dim_article": storage.DIM_ARTICLE_SQL,
    "dim_customer": storage.DIM_CUSTOMER_SQL,
    "daily_sales": sales.DAILY_SALES_SQL,
    "monthly_metrics": sales.MONTHLY_METRICS_SQL,
    "rfm": segments.RFM_SQL,
    "cohort_retention": retention.COHORT_RETENTION_SQL,
    "category_monthly": categories.CATEGORY_MONTHLY_SQL,
    "age_group_spend": audiences.AGE_GROUP_SPEND_SQL,
    "member_news_value": audiences.MEMBER_NEWS_VALUE_SQL,
}

FILTER_OPERATORS = {
    "==": operator.eq,
    "!=": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
    "IN": lambda value, choices: value in choices,
    "NOT IN": lambda value, choices: value not in choices,
    "LIKE": lambda value, pattern: re.fullmatch(
        re.escape(pattern).replace("%", ".*").replace("_", "."), value, re.S
    ),
    "IS NULL": lambda *_: False,
    "IS NOT NULL": lambda *_: True,
}


def select_chart_data(
    chart: dict, datasets: dict[str, list[dict]]
) -> tuple[dict, list[str], list[dict]]:
    """Return a chart's parameters, grouping keys and filtered rows. Raise `KeyError` or `ValueError` if invalid."""
    params, rows = (
        json.loads(chart["params"] or "{}"),
        datasets[chart["datasource_name"]],
    )
    keys = params.get("groupby") or []
    keys = [keys] if isinstance(keys, str) else keys
    if "heatmap" in (chart["viz_type"] or ""):
        keys = [
            params[axis] for axis in ("x_axis", "y_axis") if params.get(axis)
        ] or keys
    for metric in params.get("metrics") or [params["metric"]]:
        column = metric["column"]["column_name"]
        if column not in rows[0] or metric["aggregate"] not in (
            "SUM",
            "AVG",
            "COUNT_DISTINCT",
        ):
            raise ValueError(metric)
    filters = [
        (spec["subject"], spec.get("operator", "=="), spec.get("comparator"))
        for spec in params.get("adhoc_filters", [])
        if spec["expressionType"] == "SIMPLE" and spec["clause"] == "WHERE"
    ]
    if " : " in params.get("time_range", ""):
        filters += zip(
            [params["granularity_sqla"]] * 2,
            [">=", "<"],
            params["time_range"].split(" : "),
        )
    for column, op, operand in filters:
        predicate = FILTER_OPERATORS[op]
        rows = [
            row
            for row in rows
            if (
                op == "IS NULL"
                if row[column] is None
                else predicate(row[column], operand)
            )
        ]
    return params, keys, rows


def expected_row_count(chart: dict, datasets: dict[str, list[dict]]) -> int:
    params, keys, rows = select_chart_data(chart, datasets)
    group_count = len({tuple(row[key] for key in keys) for row in rows}) if keys else 1
    return min(group_count, params.get("row_limit") or 1000)


def aggregate(metric: dict, rows: list[dict]) -> Fraction | int | None:
    values = [
        value
        for row in rows
        if (value := row[metric["column"]["column_name"]]) is not None
    ]
    if metric["aggregate"] == "COUNT_DISTINCT":
        return len(set(values))
    if not values:
        return None
    return sum(Fraction(str(value)) for value in values) / (
        len(values) if metric["aggregate"] == "AVG" else 1
    )


def expected_export_rows(chart: dict, datasets: dict[str, list[dict]]) -> list[tuple]:
    params, keys, rows = select_chart_data(chart, datasets)
    if params.get("time_grain_sqla") == "P1M" and (
        axis := params.get("granularity_sqla")
    ):
        keys, rows = [axis, *keys], [
            row | {axis: row[axis] and f"{row[axis][:8]}01"} for row in rows
        ]
    groups = defaultdict(list, {} if keys else {(): []})
    for row in rows:
        groups[tuple(row[key] for key in dict.fromkeys(keys))].append(row)
    metrics = params.get("metrics") or [params["metric"]]
    values = {
        group: [aggregate(metric, group_rows) for metric in metrics]
        for group, group_rows in groups.items()
    }

    def sort_key(group: tuple) -> list:
        return [
            (part is None, part)
            for part in (values[group][0] and -values[group][0], *group)
        ]

    def to_json(group: tuple) -> str:
        return json.dumps(
            [part if part is None else str(part) for part in group],
            ensure_ascii=False,
            separators=",:",
        )

    return [
        (
            chart["chart_id"],
            to_json(group),
            position,
            metric["label"],
            value if value is None else float(value),
        )
        for group in sorted(groups, key=sort_key)[: params.get("row_limit") or None]
        for position, (metric, value) in enumerate(zip(metrics, values[group]), 1)
    ]


def stringify_dates(rows: list[dict]) -> list[dict]:
    return [
        {
            name: str(value) if isinstance(value, date) else value
            for name, value in row.items()
        }
        for row in rows
    ]


@pytest.fixture(scope="module")
def datasets(sample_folder) -> dict[str, list[dict]]:
    return {
        name: stringify_dates(run_sql(sql, sample_folder).to_pylist())
        for name, sql in DATASETS.items()
    }


def test_exported_chart_values_match_reference(spark, sample_folder, datasets):
    expected = []
    for chart in run_sql(f"FROM {CHART_DEFINITIONS}", sample_folder).to_pylist():
        with suppress(KeyError, ValueError):
            expected += expected_export_rows(chart, datasets)
    assert_same_rows(publish_saved_charts(spark, sample_folder), expected)


def test_chart_statuses_and_row_counts_match_reference(spark, sample_folder, datasets):
    expected = []
    for chart in run_sql(f"FROM {CHART_DEFINITIONS}", sample_folder).to_pylist():
        try:
            expected.append(
                (
                    chart["chart_id"],
                    chart["slice_name"],
                    "OK",
                    expected_row_count(chart, datasets),
                )
            )
        except (KeyError, ValueError):
            expected.append((chart["chart_id"], chart["slice_name"], "FAIL", None))
    assert {status for _, _, status, _ in expected} == {"OK", "FAIL"}
    assert_same_rows(verify_dashboard(spark, sample_folder).drop("detail"), expected)
