"""The fifteen standard charts of the sales dashboard. Each chart lists its primary metric first."""

from tillroll.operators.metrics import Metric, MetricQuery
from tillroll.plans.charts import Chart, DerivedColumn


def _sum_metric(column: str) -> Metric:
    return Metric(column, "SUM", column)


def _build_kpi_card(label: str, column: str, aggregate: str = "SUM") -> Chart:
    return Chart(
        f"kpi_{label}",
        "big_number_total",
        "monthly_metrics",
        MetricQuery(Metric(column, aggregate, label)),
    )


def _build_monthly_bar_chart(
    name: str, columns: list[str], *derived_cols: DerivedColumn
) -> Chart:
    query = MetricQuery(
        [_sum_metric(column) for column in columns],
        "month_date",
        time_column="month_date",
        grain="P1M",
    )
    return Chart(name, "echarts_timeseries_bar", "monthly_metrics", query, derived_cols)


def _build_pie_chart(
    name: str, dataset: str, group_by: str, metric: Metric, *derived_cols: DerivedColumn
) -> Chart:
    share = DerivedColumn("share", "share_of_total", (metric.label,))
    return Chart(
        name,
        "pie",
        dataset,
        MetricQuery(metric, group_by, limit=10),
        (*derived_cols, share),
    )


_BUYERS_METRIC = Metric("customer_id", "COUNT_DISTINCT", "customers")
_SPEND_METRIC = Metric("monetary", "SUM", "spend")

KPI_CARDS = (
    _build_kpi_card("total_gmv", "gmv"),
    _build_kpi_card("total_items", "items"),
    # Like the monthly mart, this card counts each customer once per month and channel.
    _build_kpi_card("active_customers", "customers"),
    _build_kpi_card("avg_repurchase_rate", "repurchase_rate", "AVG"),
)

_CHARTS = (
    *KPI_CARDS,
    _build_monthly_bar_chart("monthly_gmv_trend", ["gmv"]),
    _build_monthly_bar_chart(
        "monthly_items_customers",
        ["items", "customers"],
        DerivedColumn("items_per_customer", "ratio", ("items", "customers")),
    ),
    _build_pie_chart(
        "channel_sales",
        "monthly_metrics",
        "channel",
        _sum_metric("gmv"),
        DerivedColumn("channel_label", "channel_label", ("channel",)),
    ),
    _build_pie_chart("segment_customers", "rfm", "segment", _BUYERS_METRIC),
    _build_pie_chart("segment_spend", "rfm", "segment", _SPEND_METRIC),
    _build_pie_chart(
        "age_group_sales", "age_group_spend", "age_group", _sum_metric("spend")
    ),
    Chart(
        "retention_heatmap",
        "heatmap_v2",
        "cohort_retention",
        MetricQuery(
            Metric("retention_rate", "AVG", "retention_rate"),
            ["month_index", "cohort_ym"],
        ),
    ),
    Chart(
        "top_categories",
        "treemap_v2",
        "category_monthly",
        MetricQuery(_sum_metric("gmv"), "product_group", limit=10),
    ),
    Chart(
        "category_month_detail",
        "table",
        "category_monthly",
        MetricQuery(
            [_sum_metric("gmv"), _sum_metric("items")],
            ["month", "product_group"],
            limit=20,
        ),
    ),
    Chart(
        "rfm_summary",
        "table",
        "rfm",
        MetricQuery(
            [
                _BUYERS_METRIC,
                _SPEND_METRIC,
                Metric("frequency", "AVG", "avg_frequency"),
            ],
            "segment",
            limit=10,
        ),
    ),
    # Summing shares and averages is valid here only because the dataset has one row per group.
    Chart(
        "member_news_value",
        "table",
        "member_news_value",
        MetricQuery(
            [
                _sum_metric("customers"),
                _sum_metric("spend"),
                _sum_metric("spend_share"),
                _sum_metric("spend_per_customer"),
            ],
            "customer_group",
            limit=10,
        ),
    ),
)

STANDARD_CHARTS = {chart.name: chart for chart in _CHARTS}
