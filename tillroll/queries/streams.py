"""Streaming jobs that process the whole sales export and then stop. Each result matches its batch equivalent."""

from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from tillroll.queries.categories import CATEGORY_MONTHLY_SQL
from tillroll.queries.retention import COHORT_RETENTION_SQL
from tillroll.queries.sales import DAILY_SALES_SQL, MONTHLY_METRICS_SQL
from tillroll.queries.warehouse_sql import WAREHOUSE_CTES
from tillroll.sources.exports import SALES, Exports
from tillroll.sources.workspace import new_scratch_path
from tillroll.streaming import marts
from tillroll.streaming.customers import StreamingCustomerTotals
from tillroll.streaming.source import read_sales_stream

Live = TypeVar("Live", marts.StreamingMart, StreamingCustomerTotals)


def _process_available_sales(table: Live, folder: str) -> Live:
    table.start(
        read_sales_stream(table.spark, Exports(table.spark, folder).pattern(SALES))
    ).awaitTermination()
    return table


def stream_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Build the daily sales mart from the sales stream."""
    return _process_available_sales(
        marts.live_daily_sales(spark, new_scratch_path(spark, "live")), folder
    ).read()


STREAM_DAILY_SALES_SQL = DAILY_SALES_SQL


def stream_monthly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Build the monthly metrics mart, including the repurchase rate, from the sales stream."""
    return _process_available_sales(
        marts.live_monthly_metrics(spark, new_scratch_path(spark, "live")), folder
    ).read()


STREAM_MONTHLY_METRICS_SQL = MONTHLY_METRICS_SQL


def stream_category_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Build the category mart from the sales stream, enriched with the article dimension."""
    mart = marts.create_streaming_category_mart(
        spark, new_scratch_path(spark, "live"), Exports(spark, folder).articles
    )
    return _process_available_sales(mart, folder).read().drop("month")


STREAM_CATEGORY_MONTHLY_SQL = f"SELECT * EXCLUDE (month) FROM ({CATEGORY_MONTHLY_SQL})"


def stream_customer_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each customer's cohort, last purchase date, item count and spend from the sales stream."""
    return _process_available_sales(
        StreamingCustomerTotals(spark, new_scratch_path(spark, "live")), folder
    ).read()


STREAM_CUSTOMER_TOTALS_SQL = f"""{WAREHOUSE_CTES}
SELECT customer_id, strftime(min(t_dat), '%Y-%m') AS cohort_ym, max(t_dat) AS last_purchase,
       count(DISTINCT month_date)::INT AS active_months, count(*) AS frequency, round(sum(price), 2)::DOUBLE AS monetary
FROM purchases GROUP BY customer_id"""


def stream_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Build the cohort retention mart from the streaming customer totals."""
    return _process_available_sales(
        StreamingCustomerTotals(spark, new_scratch_path(spark, "live")), folder
    ).cohort_retention()


STREAM_COHORT_RETENTION_SQL = COHORT_RETENTION_SQL
