"""Queries that publish and verify the dashboard, analysts' saved charts and the underlying datasets."""

import logging
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.amounts import total
from tillroll.plans import build, dashboard, saved_charts
from tillroll.plans.datasets import open_datasets, register_datasets, save_dataset
from tillroll.queries import dashboard as charts
from tillroll.queries.audiences import MEMBER_NEWS_VALUE_SQL
from tillroll.queries.calendar import AS_OF_DATE
from tillroll.queries.storage import LATE_DELIVERY
from tillroll.queries.warehouse_sql import (
    WAREHOUSE_CTES,
    WAREHOUSE_CTES_WITH_LATE_SALES,
)
from tillroll.session import run_concurrently
from tillroll.sources.datasets import Datasets
from tillroll.sources.exports import CHART_DEFINITIONS, Exports
from tillroll.sources.parquet import folder_digest, create_literal_df
from tillroll.sources.warehouse import Warehouse
from tillroll.sources.workspace import new_scratch_path, shared_root

log = logging.getLogger(__name__)

REACHABLE_BUYERS = "SELECT * FROM rfm WHERE customer_id IN (SELECT customer_id FROM dim_customer WHERE active = 1)"

# Maps each dataset to the column summed for its control total.
CONTROL_TOTALS = {
    "reachable_buyers": "monetary",
    "daily_sales": "gmv",
    "monthly_metrics": "gmv",
    "rfm": "monetary",
    "cohort_retention": "active_customers",
    "category_monthly": "gmv",
    "dim_article": "NULL",
    "dim_customer": "NULL",
    "age_group_spend": "spend",
    "member_news_value": "spend",
}

_IN_USE: dict[str, Lock] = defaultdict(Lock)


def dashboard_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """Return the warehouse that these queries rebuild from a raw folder each time they run.

    Its path and its `open_datasets` names are stable for the lifetime of the Spark application.
    """
    name = (
        f"warehouse-{spark.sparkContext.applicationId}-{folder_digest(spark, folder)}"
    )
    return Warehouse(spark, f"{shared_root(spark)}/tillroll/{name}")


@contextmanager
def _rebuild_warehouse(spark: SparkSession, folder: str) -> Iterator[Warehouse]:
    warehouse = dashboard_warehouse(spark, folder)
    with _IN_USE[warehouse.folder]:
        build.load_star_schema(Exports(spark, folder), warehouse)
        build.refresh_marts(warehouse, AS_OF_DATE)
        yield warehouse


def _log_verification(verification: dashboard.Verification) -> None:
    log.log(
        logging.INFO if verification.ok else logging.WARNING, verification.summary()
    )
    for check in verification.checks:
        if check.detail:
            log.info("chart %d fails: %s", check.chart_id, check.detail)


def publish_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, export the fifteen standard charts, and summarise each export."""
    with _rebuild_warehouse(spark, folder) as warehouse:
        return dashboard.publish_dashboard(
            register_datasets(warehouse), new_scratch_path(spark, "dashboard")
        )


PUBLISH_DASHBOARD_SQL = " UNION ALL ".join(
    f"SELECT '{chart}' AS chart, count(*) AS row_count, sum({metric_col})::DOUBLE AS total FROM ({chart_sql})"
    for chart, metric_col, chart_sql in [
        ("kpi_total_gmv", "total_gmv", charts.KPI_CARDS_SQL),
        ("kpi_total_items", "total_items", charts.KPI_CARDS_SQL),
        ("kpi_active_customers", "active_customers", charts.KPI_CARDS_SQL),
        ("kpi_avg_repurchase_rate", "avg_repurchase_rate", charts.KPI_CARDS_SQL),
        ("monthly_gmv_trend", "gmv", charts.MONTHLY_GMV_TREND_SQL),
        ("monthly_items_customers", "items", charts.MONTHLY_ITEMS_CUSTOMERS_SQL),
        ("channel_sales", "gmv", charts.CHANNEL_SALES_SQL),
        ("segment_customers", "customers", charts.SEGMENT_CUSTOMERS_SQL),
        ("segment_spend", "spend", charts.SEGMENT_SPEND_SQL),
        ("age_group_sales", "spend", charts.AGE_GROUP_SALES_SQL),
        ("retention_heatmap", "retention_rate", charts.RETENTION_HEATMAP_SQL),
        ("top_categories", "gmv", charts.TOP_CATEGORIES_SQL),
        ("category_month_detail", "gmv", charts.CATEGORY_MONTH_DETAIL_SQL),
        ("rfm_summary", "customers", charts.RFM_SUMMARY_SQL),
        ("member_news_value", "customers", MEMBER_NEWS_VALUE_SQL),
    ]
)


def verify_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, run every saved chart, and report which ones pass verification."""
    definitions = Exports(spark, folder).raw(CHART_DEFINITIONS)
    with _rebuild_warehouse(spark, folder) as warehouse:
        verification = dashboard.verify_dashboard(open_datasets(warehouse), definitions)
    _log_verification(verification)
    return verification.table(spark)


def publish_saved_charts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse, export every valid saved chart, and read the export back."""
    definitions = Exports(spark, folder).raw(CHART_DEFINITIONS)
    export_path = new_scratch_path(spark, "saved-charts")
    with _rebuild_warehouse(spark, folder) as warehouse:
        _log_verification(
            saved_charts.publish_saved_charts(warehouse, definitions, export_path)
        )
    return saved_charts.read_saved_charts(spark, export_path)


def query_published_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Save a query as a dataset and return each dataset's control totals before and after ingesting late sales."""
    with _rebuild_warehouse(spark, folder) as warehouse:
        datasets = register_datasets(warehouse)
        dashboard.publish_dashboard(datasets, new_scratch_path(spark, "dashboard"))
        save_dataset(warehouse, "reachable_buyers", REACHABLE_BUYERS)
        before = _compute_control_totals(datasets)
        warehouse.append_sales(LATE_DELIVERY, Exports(spark, folder).late_sales)
        build.refresh_marts(warehouse, AS_OF_DATE)
        after = _compute_control_totals(datasets)
    rows = [
        (name, old[0], new[0], old[1], new[1])
        for name, old, new in zip(CONTROL_TOTALS, before, after)
    ]
    schema = "dataset string, rows_before bigint, rows_after bigint, total_before double, total_after double"
    return create_literal_df(spark, rows, schema)


def _compute_control_totals(datasets: Datasets) -> list[tuple[int, float | None]]:
    def compute_count_and_total(name: str) -> tuple[int, float | None]:
        values_df = datasets.sql(
            f"SELECT double({CONTROL_TOTALS[name]}) AS value FROM {name}"
        )
        return tuple(values_df.agg(F.count("*"), total("value")).first())

    return run_concurrently(datasets.spark, compute_count_and_total, CONTROL_TOTALS)


_CONTROL_TOTALS_SQL = """
SELECT 'reachable_buyers' AS dataset, count(*) AS row_count, sum(monetary)::DOUBLE AS total
FROM buyers WHERE customer_id IN (SELECT customer_id FROM raw_customers WHERE trunc(active) = 1)
UNION ALL SELECT 'daily_sales', count(*), sum(gmv)::DOUBLE FROM daily
UNION ALL SELECT 'monthly_metrics', count(*), sum(gmv)::DOUBLE FROM monthly
UNION ALL SELECT 'rfm', count(*), sum(monetary)::DOUBLE FROM buyers
UNION ALL SELECT 'cohort_retention', count(*), sum(active_customers)::DOUBLE FROM retention
UNION ALL SELECT 'category_monthly', count(*), sum(gmv)::DOUBLE FROM category
UNION ALL SELECT 'dim_article', count(*), NULL FROM raw_articles
UNION ALL SELECT 'dim_customer', count(*), NULL FROM raw_customers
UNION ALL SELECT 'age_group_spend', count(*), sum(round(spend))::DOUBLE FROM age_bands
UNION ALL SELECT 'member_news_value', count(*), sum(round(spend))::DOUBLE FROM audiences"""

QUERY_PUBLISHED_DATASETS_SQL = f"""
SELECT dataset, earlier.row_count AS rows_before, later.row_count AS rows_after,
       earlier.total AS total_before, later.total AS total_after
FROM ({WAREHOUSE_CTES} {_CONTROL_TOTALS_SQL}) earlier
JOIN ({WAREHOUSE_CTES_WITH_LATE_SALES} {_CONTROL_TOTALS_SQL}) later USING (dataset)"""
