"""Queries that load the star schema, build the warehouse and ingest late-arriving data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.amounts import total
from tillroll.operators import audit, sales
from tillroll.plans import build, deliveries, inspection
from tillroll.queries.calendar import AS_OF_DATE
from tillroll.queries.warehouse_sql import (
    WAREHOUSE_CTES,
    WAREHOUSE_CTES_WITH_LATE_SALES,
    cleaned_sales_sql,
    warehouse_sql,
)
from tillroll.sources import parquet
from tillroll.sources.exports import ARTICLES, CUSTOMERS, SALES, Exports
from tillroll.sources.tables import FULL_LOAD
from tillroll.sources.warehouse import FACT, MARTS, Warehouse
from tillroll.sources.workspace import new_scratch_path

LATE_DELIVERY = "late"


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in a new scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_populated_warehouse(
    spark: SparkSession, folder: str, marts: Sequence[str] = MARTS
) -> Warehouse:
    """Create a warehouse and load its star schema and `marts`, for queries that read stored tables."""
    warehouse = create_empty_warehouse(spark)
    build.load_star_schema(Exports(spark, folder), warehouse)
    build.refresh_marts(warehouse, AS_OF_DATE, marts)
    return warehouse


def _create_warehouse_with_table(table: str, df: DataFrame) -> Warehouse:
    warehouse = create_empty_warehouse(df.sparkSession)
    warehouse.replace(table, df)
    return warehouse


def _get_sales_sample_size(exports: Exports) -> int:
    return math.ceil(exports.raw(SALES).count() / 10)


def dim_article(spark: SparkSession, folder: str) -> DataFrame:
    """Write the article dimension and read it back."""
    return _create_warehouse_with_table(
        "dim_article", Exports(spark, folder).articles
    ).read("dim_article")


DIM_ARTICLE_SQL = """
SELECT * EXCLUDE (product_type_no, colour_group_code, department_no) REPLACE (coalesce(detail_desc, '') AS detail_desc)
FROM raw_articles"""


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Write the customer dimension and read it back."""
    return _create_warehouse_with_table(
        "dim_customer", Exports(spark, folder).customers
    ).read("dim_customer")


DIM_CUSTOMER_SQL = f"""{WAREHOUSE_CTES}
SELECT c.* REPLACE (if(NOT isnan(fn), fn, 0) AS fn, if(NOT isnan(active), active, 0) AS active, years AS age)
FROM raw_customers c JOIN profiles USING (customer_id)"""


def fact_transaction(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales fact table and read it back."""
    return _create_warehouse_with_table(FACT, Exports(spark, folder).sales).read(FACT)


FACT_TRANSACTION_SQL = """
SELECT * REPLACE (t_dat::DATE AS t_dat, if(isnan(price), NULL, price) AS price) FROM raw_transactions"""


def head_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first 10% of the raw sales in storage order, as a deterministic sample for trial runs."""
    exports = Exports(spark, folder)
    return parquet.head_sample(
        spark, exports.path(SALES), _get_sales_sample_size(exports)
    )


HEAD_SAMPLE_SQL = (
    "FROM raw_transactions LIMIT (SELECT (count(*) + 9) // 10 FROM raw_transactions)"
)


def raw_data_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count raw rows that are duplicated or have missing values, invalid values or unmatched join keys."""
    read_raw = Exports(spark, folder).raw
    return audit.raw_data_audit(
        read_raw(SALES), read_raw(CUSTOMERS), read_raw(ARTICLES)
    )


RAW_DATA_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{check}' AS check_name, '{table}' AS table_name, {count_expr} AS flagged_rows, count(*) AS total_rows "
    f"FROM {table}"
    for table, checks in {
        "raw_transactions": {
            "null_date": "count(*) - count(t_dat)",
            "null_customer": "count(*) - count(customer_id)",
            "null_article": "count(*) - count(article_id)",
            "missing_price": "count(*) FILTER (price IS NULL OR isnan(price))",
            "nonpositive_price": "count(*) FILTER (price <= 0)",
            "unknown_channel": "count(*) - count(*) FILTER (sales_channel_id IN (1, 2))",
            "unlisted_customer": (
                "count(customer_id) FILTER (customer_id NOT IN (SELECT customer_id FROM raw_customers))"
            ),
            "unlisted_article": "count(article_id) FILTER (article_id NOT IN (SELECT article_id FROM raw_articles))",
            "repeated_row": "count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_transactions))",
        },
        "raw_customers": {
            "missing_age": "count(*) FILTER (age IS NULL OR isnan(age))",
            "negative_age": "count(*) FILTER (age < 0)",
        },
        "raw_articles": {
            "missing_group": "count(*) - count(product_group_name)",
            "missing_description": "count(*) - count(detail_desc)",
        },
    }.items()
    for check, count_expr in checks.items()
)


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build the full warehouse and return the row counts of its eight tables."""
    return build.build_warehouse(
        spark, folder, create_empty_warehouse(spark).folder, as_of=AS_OF_DATE
    ).drop("action")


BUILD_WAREHOUSE_SQL = (
    f"{WAREHOUSE_CTES} SELECT table_name, row_count FROM stored_tables"
)


def build_warehouse_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse from the first 10% of sales and return item counts and GMV by month and channel."""
    warehouse = create_empty_warehouse(spark)
    sample_size = _get_sales_sample_size(Exports(spark, folder))
    build.build_warehouse(
        spark, folder, warehouse.folder, sample=sample_size, as_of=AS_OF_DATE
    )
    return warehouse.read("monthly_metrics").select(
        "month_date", "channel", "items", "gmv"
    )


BUILD_WAREHOUSE_SAMPLE_SQL = f"""{warehouse_sql(f"({HEAD_SAMPLE_SQL})")}
SELECT month_date, channel, items, gmv::DOUBLE AS gmv FROM monthly"""


def mart_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Build the warehouse and reconcile each mart's totals against the fact table."""
    return inspection.reconcile_marts(
        spark,
        create_populated_warehouse(spark, folder, inspection.RECONCILED_MARTS).folder,
    )


MART_RECONCILIATION_SQL = f"""{WAREHOUSE_CTES}, marts (mart, items, gmv, kept_items, kept_gmv) AS (
  SELECT 'daily_sales', sum(items), sum(gmv), (SELECT count(*) FROM sales), (SELECT sum(price) FROM sales) FROM daily
  UNION ALL SELECT 'monthly_metrics', sum(items), sum(gmv),
    (SELECT count(*) FROM sales), (SELECT sum(price) FROM sales) FROM monthly
  UNION ALL SELECT 'category_monthly', sum(items), sum(gmv),
    (SELECT count(*) FROM listed_sales), (SELECT sum(price) FROM listed_sales) FROM category
  UNION ALL SELECT 'rfm', sum(frequency), sum(monetary),
    (SELECT count(*) FROM purchases), (SELECT sum(price) FROM purchases) FROM buyers
)
SELECT mart, fact_items, coalesce(items, 0)::BIGINT AS mart_items, fact_items - kept_items AS excluded_items,
       all_gmv::DOUBLE AS fact_gmv, coalesce(gmv, 0)::DOUBLE AS mart_gmv,
       (all_gmv - coalesce(kept_gmv, 0))::DOUBLE AS excluded_gmv, mart_items = kept_items AS balanced
FROM (
  SELECT *, (SELECT count(*) FROM sales) AS fact_items, (SELECT coalesce(sum(price), 0) FROM sales) AS all_gmv
  FROM marts
)"""


def append_fact_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Append late-arriving sales to the fact table and return monthly row counts before and after the append."""
    exports = Exports(spark, folder)
    warehouse = _create_warehouse_with_table(FACT, exports.sales)
    warehouse.append_sales(LATE_DELIVERY, exports.late_sales)
    return (
        warehouse.fact.read_with_delivery()
        .groupBy(sales.sale_month())
        .agg(
            F.count_if(F.col("delivery") == FULL_LOAD).alias("rows_before"),
            F.count_if(F.col("delivery") == LATE_DELIVERY).alias("rows_added"),
            F.count("*").alias("rows_after"),
            total("price").alias("gmv_after"),
        )
    )


APPEND_FACT_BATCH_SQL = f"""
SELECT month_date, count(*) FILTER (NOT is_late) AS rows_before, count(*) FILTER (is_late) AS rows_added,
       count(*) AS rows_after, sum(price)::DOUBLE AS gmv_after
FROM (
  SELECT *, false AS is_late FROM ({cleaned_sales_sql("raw_transactions")})
  UNION ALL SELECT *, true FROM ({cleaned_sales_sql("late_transactions")})
) GROUP BY ALL"""


def merge_late_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert late-arriving sales into the daily sales mart and return each row with its merge action."""
    exports = Exports(spark, folder)
    warehouse = _create_warehouse_with_table(FACT, exports.sales)
    warehouse.replace("daily_sales", sales.daily_sales(warehouse.read(FACT)))
    return deliveries.upsert_daily_sales(warehouse, LATE_DELIVERY, exports.late_sales)


MERGE_LATE_DAILY_SALES_SQL = f"""{WAREHOUSE_CTES_WITH_LATE_SALES}
SELECT * REPLACE (gmv::DOUBLE AS gmv, avg_price::DOUBLE AS avg_price),
       CASE WHEN NOT EXISTS (FROM late_transactions WHERE t_dat::DATE IS NOT DISTINCT FROM date
                             AND sales_channel_id IS NOT DISTINCT FROM channel) THEN 'unchanged'
            WHEN EXISTS (FROM raw_transactions WHERE t_dat::DATE IS NOT DISTINCT FROM date
                         AND sales_channel_id IS NOT DISTINCT FROM channel) THEN 'updated'
            ELSE 'inserted' END AS action
FROM daily"""


def merge_late_rfm(spark: SparkSession, folder: str) -> DataFrame:
    """Merge late-arriving sales into stored customer totals and return customers who are new or changed segment."""
    exports = Exports(spark, folder)
    scores = deliveries.CustomerScores(
        spark, new_scratch_path(spark, "customer-scores")
    )
    scores.load(exports.sales, AS_OF_DATE)
    return scores.merge(LATE_DELIVERY, exports.late_sales, AS_OF_DATE)


MERGE_LATE_RFM_SQL = f"""
SELECT later.customer_id, earlier.customer_id IS NULL AS is_new, earlier.segment AS old_segment,
       later.segment AS new_segment, later.frequency, later.monetary::DOUBLE AS monetary
FROM ({WAREHOUSE_CTES_WITH_LATE_SALES} FROM rfm) later
LEFT JOIN ({WAREHOUSE_CTES} FROM rfm) earlier ON later.customer_id = earlier.customer_id
WHERE earlier.customer_id IS NULL OR earlier.segment IS DISTINCT FROM later.segment"""
