import json
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.support import sorted_rows
from tillroll.operators.metrics import Filter, Metric, MetricQuery
from tillroll.plans import dashboard
from tillroll.plans.charts import Chart
from tillroll.plans.datasets import open_datasets, register_datasets
from tillroll.plans.saved_charts import publish_saved_charts, read_saved_charts
from tillroll.plans.standard_charts import STANDARD_CHARTS
from tillroll.sources.parquet import create_literal_df, scan_parquet

# The synthetic chart definitions below include deliberately invalid ones.
GMV = {
    "expressionType": "SIMPLE",
    "column": {"column_name": "gmv"},
    "aggregate": "SUM",
    "label": "takings",
}


def where(subject, clause="WHERE", **condition):
    return {
        "adhoc_filters": [
            {
                "expressionType": "SIMPLE",
                "clause": clause,
                "subject": subject,
                **condition,
            }
        ]
    }


def make_saved_chart(viz_type="table", dataset="daily_sales", **params):
    return viz_type, dataset, json.dumps({"metric": GMV, **params})


# Each saved chart with its expected row count in the shop warehouse, or a substring of its expected error.
CHECKS = {
    "ungrouped": (make_saved_chart(metrics=[]), 1),
    "ungrouped without rows": (make_saved_chart(**where("channel", comparator=77)), 1),
    "grouped without rows": (
        make_saved_chart(groupby="date", **where("channel", comparator=77)),
        0,
    ),
    "limited": (make_saved_chart(groupby=["date", "channel"], row_limit=4), 4),
    "limit of zero": (make_saved_chart(groupby=["date", "channel"], row_limit=0), 11),
    "heatmap axes": (
        make_saved_chart("heatmap_v2", groupby="date", x_axis="channel"),
        2,
    ),
    "axes of a table": (make_saved_chart(groupby="date", x_axis="channel"), 8),
    "grain": (
        make_saved_chart(
            groupby="date", granularity_sqla="date", time_grain_sqla="P1M"
        ),
        8,
    ),
    "range": (
        make_saved_chart(
            groupby="date",
            granularity_sqla="date",
            time_range="2020-01-01 : 2020-03-01",
        ),
        2,
    ),
    "having": (
        make_saved_chart(groupby="channel", **where("nothing", "HAVING", operator=">")),
        2,
    ),
    "huge comparator": (
        make_saved_chart(
            groupby="channel", **where("items", operator="<", comparator=10**19)
        ),
        2,
    ),
    "infinite limit": (make_saved_chart(groupby="date", row_limit=float("inf")), 8),
    "unknown member": (make_saved_chart(derived=True), 1),
    "object for a number": (
        make_saved_chart(**where("channel", comparator={"a": 1})),
        "",
    ),
    "cut short": (("table", "daily_sales", '{"metric": {'), "unreadable"),
    "not an object": (("table", "daily_sales", "[]"), "unreadable"),
    "no parameters": (("table", "daily_sales", None), "no metric"),
    "fact table": (make_saved_chart(dataset="fact_transaction"), "unknown dataset"),
    "no dataset": (make_saved_chart(dataset=None), "unknown dataset"),
    "null operator": (
        make_saved_chart(**where("channel", operator=None)),
        "unknown operator",
    ),
    "range without axis": (
        make_saved_chart(time_range="2020-01-01 : 2020-03-01"),
        "needs a time column",
    ),
    "text for a number": (
        make_saved_chart(**where("channel", comparator="store")),
        "CAST_INVALID_INPUT",
    ),
}


@pytest.fixture(scope="module")
def datasets(shop_warehouse):
    return register_datasets(shop_warehouse)


@pytest.fixture(scope="module")
def definitions(spark):
    rows = [
        (chart_id, name, *chart)
        for chart_id, (name, (chart, _)) in enumerate(CHECKS.items())
    ]
    return create_literal_df(spark, rows, dashboard.DEFINITIONS_SCHEMA)


@pytest.fixture(scope="module")
def verification(datasets, definitions):
    return dashboard.verify_dashboard(datasets, definitions)


@pytest.mark.parametrize("name", CHECKS)
def test_each_chart_is_verified_independently(verification, name):
    check = next(check for check in verification.checks if check.slice_name == name)
    expected = CHECKS[name][1]
    if isinstance(expected, int):
        assert (check.status, check.row_count, check.detail) == ("OK", expected, None)
    else:
        assert (check.status, check.row_count) == (
            "FAIL",
            None,
        ) and expected in check.detail


def test_verification_fails_if_any_chart_fails(verification):
    assert not verification.ok
    assert verification.summary() == "FAIL: 13 of 22 charts passed"


def test_verification_filters_by_name_or_id_and_rejects_unknown_names(
    datasets, definitions
):
    report = dashboard.verify_dashboard(
        datasets, definitions, names=["limited"], ids=[0]
    )
    assert report.ok and [check.slice_name for check in report.checks] == [
        "ungrouped",
        "limited",
    ]
    with pytest.raises(ValueError, match="renamed"):
        dashboard.verify_dashboard(datasets, definitions, names=["limited", "renamed"])


def test_registration_rejects_mart_without_time_column(shop_warehouse, tmp_path):
    invalid_warehouse = replace(
        shop_warehouse,
        folder=str(shutil.copytree(shop_warehouse.folder, tmp_path / "warehouse")),
    )
    invalid_warehouse.replace(
        "monthly_metrics", shop_warehouse.read("monthly_metrics").drop("month_date")
    )
    with pytest.raises(ValueError, match="month_date"):
        register_datasets(invalid_warehouse)


def test_corrupt_or_missing_mart_fails_only_dependent_charts(
    spark, shop_warehouse, tmp_path
):
    folder = shutil.copytree(
        shop_warehouse.folder,
        tmp_path / "warehouse",
        ignore=shutil.ignore_patterns("rfm"),
    )
    # Simulate corruption in a file that is only read when a chart query runs.
    (folder / "monthly_metrics" / "part-99999.parquet").write_text("not a Parquet file")
    gmv, spend = (
        {**GMV, "column": {"column_name": column}} for column in ("gmv", "spend")
    )
    sources = [
        ("monthly_metrics", gmv),
        ("rfm", gmv),
        ("age_group_spend", spend),
        ("daily_sales", gmv),
    ]
    rows = [
        (n, name, *make_saved_chart(dataset=name, metric=metric))
        for n, (name, metric) in enumerate(sources)
    ]
    definitions = create_literal_df(spark, rows, dashboard.DEFINITIONS_SCHEMA)
    corrupt_warehouse = replace(shop_warehouse, folder=str(folder))
    for report in (
        dashboard.verify_dashboard(open_datasets(corrupt_warehouse), definitions),
        publish_saved_charts(corrupt_warehouse, definitions, f"{tmp_path}/export"),
    ):
        assert [check.status for check in report.checks] == [
            "FAIL",
            "FAIL",
            "FAIL",
            "OK",
        ]
    assert sorted_rows(read_saved_charts(spark, f"{tmp_path}/export")) == [
        (3, "[]", 1, "takings", 149.01)
    ]


def test_export_writes_valid_charts_and_overwrites_previous_export(
    spark, shop_warehouse, definitions, tmp_path
):
    def get_exported_ids(table: str) -> set[int]:
        return {
            int(folder.name.partition("=")[2])
            for folder in Path(tmp_path, table).glob("chart_id=*")
        }

    chart_ids = {name: chart_id for chart_id, name in enumerate(CHECKS)}
    publish_saved_charts(shop_warehouse, definitions, str(tmp_path))
    valid_ids = {
        chart_ids[name]
        for name, (_, expected) in CHECKS.items()
        if isinstance(expected, int)
    }
    assert get_exported_ids("rows") == get_exported_ids("definitions") == valid_ids
    assert scan_parquet(
        spark, f"{tmp_path}/rows/chart_id={chart_ids['grouped without rows']}"
    ).isEmpty()
    assert scan_parquet(spark, f"{tmp_path}/report").where(
        "detail IS NOT NULL"
    ).count() == len(CHECKS) - len(valid_ids)

    publish_saved_charts(
        shop_warehouse, definitions.where("slice_name = 'grain'"), str(tmp_path)
    )
    assert sorted_rows(read_saved_charts(spark, str(tmp_path))) == [
        (chart_ids["grain"], f'["{month}"]', 1, "takings", revenue)
        for month, revenue in (
            ("2019-12-01", 46.0),
            ("2020-01-01", 32.01),
            ("2020-03-01", 71.0),
        )
    ]


def test_chart_definitions_round_trip_through_params():
    query = MetricQuery(
        Metric("gmv", "AVG", "mean"),
        "date",
        [Filter("channel", "IN", [1, 2])],
        "date",
        "P1W",
        (date(2020, 1, 1), None),
    )
    for chart in [
        *STANDARD_CHARTS.values(),
        Chart("weeks", "table", "daily_sales", query),
    ]:
        assert (
            Chart.from_params(chart.name, chart.viz_type, chart.dataset, chart.params())
            == chart
        )


def test_publish_is_idempotent_and_preserves_edited_chart(spark, datasets, tmp_path):
    standard_chart = STANDARD_CHARTS["top_categories"]
    dashboard.publish_dashboard(
        datasets,
        str(tmp_path),
        [replace(standard_chart, query=replace(standard_chart.query, limit=1))],
    )

    first_rows, second_rows = (
        sorted_rows(dashboard.publish_dashboard(datasets, str(tmp_path)))
        for _ in range(2)
    )
    assert first_rows == second_rows and len(first_rows) == 15
    assert sorted_rows(scan_parquet(spark, f"{tmp_path}/charts/top_categories")) == [
        ("Tops", 95.01)
    ]
    report = dashboard.verify_dashboard(
        datasets, scan_parquet(spark, f"{tmp_path}/chart_definitions")
    )
    assert report.summary() == "OK: 15 of 15 charts passed"
    assert [check.chart_id for check in report.checks] == list(range(1, 16))
