"""Dashboard chart queries computed directly from the raw exports, and ad hoc metric queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import metrics
from tillroll.operators.categories import category_revenue
from tillroll.operators.metrics import Filter, Metric, MetricQuery
from tillroll.operators.sales import monthly_revenue
from tillroll.plans.standard_charts import KPI_CARDS, STANDARD_CHARTS
from tillroll.queries.audiences import (
    MEMBER_NEWS_VALUE_SQL,
    age_group_spend,
    member_news_value,
)
from tillroll.queries.retention import cohort_retention
from tillroll.queries.sales import monthly_metrics
from tillroll.queries.segments import rfm
from tillroll.queries.warehouse_sql import WAREHOUSE_CTES
from tillroll.sources.exports import Exports

_GMV = Metric("price", "SUM", "gmv")
_CUSTOMERS = Metric("customer_id", "COUNT_DISTINCT", "customers")


def _sales_with_articles(spark: SparkSession, folder: str) -> DataFrame:
    exports = Exports(spark, folder)
    return exports.sales.join(exports.articles, "article_id")


def _category_revenue(spark: SparkSession, folder: str) -> DataFrame:
    exports = Exports(spark, folder)
    return category_revenue(exports.sales, exports.articles)


def kpi_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Return the four KPIs in one row: revenue, items, active customers and mean repurchase rate."""
    kpi_query = MetricQuery(
        [metric for card in KPI_CARDS for metric in card.query.metrics]
    )
    return metrics.metric_query(monthly_metrics(spark, folder), kpi_query)


KPI_CARDS_SQL = f"""{WAREHOUSE_CTES}
SELECT sum(gmv)::DOUBLE AS total_gmv, sum(items)::BIGINT AS total_items, sum(customers)::BIGINT AS active_customers,
       avg(repurchase_rate) AS avg_repurchase_rate
FROM monthly"""


def monthly_gmv_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue across all channels."""
    return STANDARD_CHARTS["monthly_gmv_trend"].rows(
        monthly_revenue(Exports(spark, folder).sales)
    )


MONTHLY_GMV_TREND_SQL = f"{WAREHOUSE_CTES} SELECT month_date, sum(gmv)::DOUBLE AS gmv FROM monthly GROUP BY ALL"


def monthly_items_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return item count, customer count and items per customer for each month."""
    return STANDARD_CHARTS["monthly_items_customers"].rows(
        monthly_metrics(spark, folder)
    )


MONTHLY_ITEMS_CUSTOMERS_SQL = f"""{WAREHOUSE_CTES}
SELECT month_date, sum(m.items)::BIGINT AS items, sum(m.customers)::BIGINT AS customers,
       sum(m.items) / sum(m.customers) AS items_per_customer
FROM monthly m GROUP BY month_date"""


def channel_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten channels by revenue, with their revenue share."""
    return STANDARD_CHARTS["channel_sales"].rows(
        monthly_revenue(Exports(spark, folder).sales)
    )


CHANNEL_SALES_SQL = f"""{WAREHOUSE_CTES}
SELECT *, 100 * gmv / nullif(sum(gmv) OVER (), 0) AS share
FROM (
  SELECT channel, CASE channel WHEN 1 THEN 'online' WHEN 2 THEN 'store' END AS channel_label, sum(gmv)::DOUBLE AS gmv
  FROM monthly GROUP BY channel ORDER BY 3 DESC NULLS LAST, channel NULLS LAST LIMIT 10
)"""


def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number and share of buyers in each RFM segment."""
    return STANDARD_CHARTS["segment_customers"].rows(rfm(spark, folder))


SEGMENT_CUSTOMERS_SQL = f"""{WAREHOUSE_CTES}
SELECT segment, count(*) AS customers, 100 * customers / sum(customers) OVER () AS share FROM rfm GROUP BY segment"""


def segment_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return spend and share of total spend for each RFM segment."""
    return STANDARD_CHARTS["segment_spend"].rows(rfm(spark, folder))


SEGMENT_SPEND_SQL = f"""{WAREHOUSE_CTES}
SELECT segment, sum(monetary)::DOUBLE AS spend, 100 * spend / nullif(sum(sum(monetary)) OVER (), 0) AS share
FROM rfm GROUP BY segment"""


def rfm_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return buyer count, spend and mean item count per RFM segment."""
    return STANDARD_CHARTS["rfm_summary"].rows(rfm(spark, folder))


RFM_SUMMARY_SQL = f"""{WAREHOUSE_CTES}
SELECT segment, count(*) AS customers, sum(monetary)::DOUBLE AS spend, avg(frequency) AS avg_frequency
FROM rfm GROUP BY segment"""


def retention_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention rates by cohort and month index for the heatmap."""
    return STANDARD_CHARTS["retention_heatmap"].rows(cohort_retention(spark, folder))


RETENTION_HEATMAP_SQL = f"""{WAREHOUSE_CTES}
SELECT month_index, cohort_ym, retention_rate::DOUBLE AS retention_rate FROM retention_rates"""


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten product groups by revenue."""
    return STANDARD_CHARTS["top_categories"].rows(_category_revenue(spark, folder))


TOP_CATEGORIES_SQL = f"""{WAREHOUSE_CTES}
SELECT product_group, sum(gmv)::DOUBLE AS gmv
FROM category GROUP BY ALL ORDER BY 2 DESC NULLS LAST, product_group NULLS LAST LIMIT 10"""


def category_month_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top twenty (month, product group) pairs by revenue."""
    return STANDARD_CHARTS["category_month_detail"].rows(
        _category_revenue(spark, folder)
    )


CATEGORY_MONTH_DETAIL_SQL = f"""{WAREHOUSE_CTES}
SELECT month, product_group, sum(gmv)::DOUBLE AS gmv, sum(items)::BIGINT AS items
FROM category GROUP BY ALL ORDER BY 3 DESC NULLS LAST, month NULLS LAST, product_group NULLS LAST LIMIT 20"""


def age_group_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return rounded spend and share of total spend per age group."""
    return STANDARD_CHARTS["age_group_sales"].rows(age_group_spend(spark, folder))


AGE_GROUP_SALES_SQL = f"""{WAREHOUSE_CTES}
SELECT *, 100 * spend / nullif(sum(spend) OVER (), 0) AS share
FROM (SELECT age_group, round(spend)::DOUBLE AS spend FROM age_bands)"""


def member_news_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard table of customer value by membership and newsletter status."""
    return STANDARD_CHARTS["member_news_value"].rows(member_news_value(spark, folder))


MEMBER_NEWS_TABLE_SQL = MEMBER_NEWS_VALUE_SQL


def apply_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Drill through to store sales in the adult and youth index groups that match a list of filters."""
    filters = [
        Filter("sales_channel_id", value=2),
        Filter("t_dat", ">=", date(2019, 1, 1)),
        Filter("t_dat", "<", date(2020, 7, 1)),
        Filter("price", ">", 0.01),
        Filter("price", "<=", 0.1),
        Filter("index_group_name", "IN", ["Women", "Men", "Youth"]),
        Filter("product_group_name", "NOT IN", ["Tops", "Hosiery"]),
        Filter("department_name", "LIKE", "%e_ %"),
        Filter("colour_group_name", "!=", "Soot"),
        Filter("customer_id", "IS NOT NULL"),
    ]
    filtered_df = metrics.apply_filters(_sales_with_articles(spark, folder), filters)
    return filtered_df.select(
        "t_dat", "customer_id", "article_id", "price", "product_group_name"
    )


APPLY_FILTERS_SQL = """
SELECT t.t_dat::DATE AS t_dat, customer_id, article_id, price, product_group_name
FROM raw_transactions t JOIN raw_articles USING (article_id)
WHERE sales_channel_id = 2 AND t.t_dat >= '2019-01-01' AND t.t_dat < '2020-07-01' AND price > 0.01 AND price <= 0.1
  AND index_group_name IN ('Women', 'Men', 'Youth') AND product_group_name NOT IN ('Tops', 'Hosiery')
  AND department_name LIKE '%e_ %' AND colour_group_name != 'Soot' AND customer_id IS NOT NULL"""


def metric_query(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top twenty (department, channel) pairs by revenue in the second trading year."""
    query = MetricQuery(
        metrics=[_GMV, Metric("price", "AVG", "avg_price"), _CUSTOMERS],
        group_by=["department_name", "sales_channel_id"],
        filters=[Filter("sales_channel_id", "IN", [1, 2])],
        time_column="t_dat",
        time_range=(date(2019, 9, 1), date(2020, 9, 1)),
        limit=20,
    )
    return metrics.metric_query(_sales_with_articles(spark, folder), query)


METRIC_QUERY_SQL = f"""{WAREHOUSE_CTES}
SELECT department_name, channel AS sales_channel_id, sum(price)::DOUBLE AS gmv, avg(price) AS avg_price,
       count(DISTINCT customer_id) AS customers
FROM listed_sales WHERE channel IN (1, 2) AND t_dat BETWEEN '2019-09-01' AND '2020-08-31'
GROUP BY ALL ORDER BY gmv DESC NULLS LAST, department_name NULLS LAST, channel LIMIT 20"""


def metric_time_series(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue and distinct article and customer counts, with one series per index group."""
    query = MetricQuery(
        metrics=[_GMV, Metric("article_id", "COUNT_DISTINCT", "articles"), _CUSTOMERS],
        group_by="index_group_name",
        time_column="t_dat",
        grain="P1M",
    )
    return metrics.metric_query(
        _sales_with_articles(spark, folder), query
    ).withColumnRenamed("t_dat", "month_date")


METRIC_TIME_SERIES_SQL = f"""{WAREHOUSE_CTES}
SELECT month_date, index_group_name, sum(price)::DOUBLE AS gmv, count(DISTINCT article_id) AS articles,
       count(DISTINCT customer_id) AS customers
FROM listed_sales GROUP BY ALL"""
