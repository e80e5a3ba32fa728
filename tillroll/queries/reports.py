"""Queries for individual and combined warehouse inspection metrics, and the business report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import overview
from tillroll.operators.rfm import segment_profile
from tillroll.operators.sales import daily_revenue, monthly_revenue
from tillroll.plans import inspection, report
from tillroll.queries.calendar import FIRST_YEAR, DOWNTURN_HALF_YEAR
from tillroll.queries.retention import cohort_retention
from tillroll.queries.sales import monthly_metrics
from tillroll.queries.segments import rfm
from tillroll.queries.storage import create_populated_warehouse
from tillroll.queries.warehouse_sql import WAREHOUSE_CTES
from tillroll.sources.exports import Exports


def overall_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return total revenue, item count and distinct buyer count."""
    sales = Exports(spark, folder).sales
    return overview.overall_totals(sales, monthly_revenue(sales)).drop("label")


OVERALL_TOTALS_SQL = f"""{WAREHOUSE_CTES}
SELECT unnest(['total_gmv', 'total_items', 'buyers']) AS figure,
       unnest([sum(price)::DOUBLE, nullif(count(*), 0), count(DISTINCT customer_id)]) AS value
FROM sales"""


def channel_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each channel's share of revenue in the daily mart."""
    return overview.channel_share(daily_revenue(Exports(spark, folder).sales))


CHANNEL_SHARE_SQL = f"""{WAREHOUSE_CTES}
SELECT channel, CASE channel WHEN 1 THEN 'online' WHEN 2 THEN 'store' END AS channel_label, sum(d.gmv)::DOUBLE AS gmv,
       100 * sum(d.gmv) / (SELECT nullif(sum(gmv), 0) FROM daily) AS share
FROM daily d GROUP BY channel"""


def month_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last sales months and the number of months with sales."""
    return overview.month_coverage(monthly_revenue(Exports(spark, folder).sales))


MONTH_COVERAGE_SQL = f"""{WAREHOUSE_CTES}
SELECT min(month_date) AS first_month, max(month_date) AS last_month, count(DISTINCT month_date) AS months FROM sales"""


def first_last_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, item count and customer count for the first three and last three months."""
    return overview.first_last_months(monthly_metrics(spark, folder))


FIRST_LAST_MONTHS_SQL = f"""{WAREHOUSE_CTES}
SELECT month_date, sum(gmv)::DOUBLE AS gmv, sum(items)::BIGINT AS items, sum(customers)::BIGINT AS customers
FROM monthly WHERE month_date IS NOT NULL GROUP BY month_date
QUALIFY row_number() OVER (ORDER BY month_date) NOT BETWEEN 4 AND count(*) OVER () - 3"""


def segment_value_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Return RFM segments sorted by descending spend, with their buyer count and share of all buyers."""
    profile = segment_profile(rfm(spark, folder))
    return profile.select("segment", "customers", "spend", "customer_share").orderBy(
        F.desc_nulls_last("spend")
    )


SEGMENT_VALUE_RANKING_SQL = f"""{WAREHOUSE_CTES}
SELECT segment, count(*) AS customers, sum(monetary)::DOUBLE AS spend,
       100 * customers / (SELECT count(*) FROM buyers) AS customer_share
FROM rfm GROUP BY segment"""


def retention_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum, maximum and mean retention rate."""
    return overview.retention_overview(cohort_retention(spark, folder))


RETENTION_OVERVIEW_SQL = f"""{WAREHOUSE_CTES}
SELECT min(retention_rate)::DOUBLE AS retention_min, max(retention_rate)::DOUBLE AS retention_max,
       avg(retention_rate) AS retention_mean
FROM retention_rates"""


def repurchase_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the minimum, maximum and mean monthly repurchase rate."""
    return overview.repurchase_overview(monthly_metrics(spark, folder))


REPURCHASE_OVERVIEW_SQL = f"""{WAREHOUSE_CTES}
SELECT min(rate) AS repurchase_min, max(rate) AS repurchase_max, avg(rate) AS repurchase_mean
FROM (SELECT avg(repurchase_rate) AS rate FROM monthly GROUP BY month_date)"""


def top_groups_by_sku(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top eight product groups by catalogue article count."""
    return overview.top_groups_by_sku(Exports(spark, folder).articles)


TOP_GROUPS_BY_SKU_SQL = """
SELECT product_group_name AS product_group, count(*) AS articles
FROM raw_articles GROUP BY ALL ORDER BY articles DESC, product_group NULLS LAST LIMIT 8"""


def inspect_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse and return its summary metrics."""
    return inspection.inspect_warehouse(
        spark,
        create_populated_warehouse(spark, folder, inspection.INSPECTED_MARTS).folder,
    )


INSPECT_WAREHOUSE_SQL = (
    f"SELECT figure, NULL::VARCHAR AS label, value FROM ({OVERALL_TOTALS_SQL})"
    + "".join(
        f" UNION ALL SELECT unnest({metric_names}), ({label_expr})::VARCHAR, unnest([{value_exprs}]::DOUBLE[]) FROM ({sql})"
        for metric_names, label_expr, value_exprs, sql in [
            (["channel_share"], "channel", "share", CHANNEL_SHARE_SQL),
            (
                ["first_month", "last_month", "months"],
                "NULL",
                "strftime(first_month, '%Y%m')::INT, strftime(last_month, '%Y%m')::INT, months",
                MONTH_COVERAGE_SQL,
            ),
            (
                ["month_gmv", "month_items", "month_customers"],
                "strftime(month_date, '%Y-%m')",
                "gmv, items, customers",
                FIRST_LAST_MONTHS_SQL,
            ),
            (
                ["segment_customers", "segment_spend", "segment_share"],
                "segment",
                "customers, spend, customer_share",
                SEGMENT_VALUE_RANKING_SQL,
            ),
            (
                ["retention_min", "retention_max", "retention_mean"],
                "NULL",
                "*COLUMNS(*)",
                RETENTION_OVERVIEW_SQL,
            ),
            (
                ["repurchase_min", "repurchase_max", "repurchase_mean"],
                "NULL",
                "*COLUMNS(*)",
                REPURCHASE_OVERVIEW_SQL,
            ),
            (["group_articles"], "product_group", "articles", TOP_GROUPS_BY_SKU_SQL),
        ]
    )
)


def business_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse and return all business report metrics in long format."""
    warehouse = create_populated_warehouse(spark, folder, report.REPORTED_MARTS)
    return report.to_long_table(
        report.business_report(warehouse, FIRST_YEAR.start, DOWNTURN_HALF_YEAR)
    )
