"""Sales queries by product group, department and article."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import articles, categories, sketches
from tillroll.queries.warehouse_sql import WAREHOUSE_CTES
from tillroll.sources.exports import Exports


def category_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue, items and distinct customers by month, product group and department."""
    exports = Exports(spark, folder)
    return categories.category_monthly(exports.sales, exports.articles)


CATEGORY_MONTHLY_SQL = (
    f"{WAREHOUSE_CTES} SELECT * REPLACE (gmv::DOUBLE AS gmv) FROM category"
)


def sku_efficiency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute revenue per SKU for each product group."""
    exports = Exports(spark, folder)
    return categories.sku_efficiency(
        categories.category_revenue(exports.sales, exports.articles), exports.articles
    )


SKU_EFFICIENCY_SQL = f"""{WAREHOUSE_CTES}, ranges AS (
  SELECT product_group_name AS product_group, count(*) AS articles,
         (SELECT sum(gmv)::DOUBLE FROM category c WHERE c.product_group IS NOT DISTINCT FROM product_group_name) AS gmv
  FROM raw_articles GROUP BY product_group_name
)
SELECT *, gmv / articles AS gmv_per_article, rank() OVER (ORDER BY gmv DESC NULLS LAST)::INT AS gmv_rank FROM ranges"""


def category_seasonality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the seasonal index for each product group and calendar month."""
    exports = Exports(spark, folder)
    return categories.category_seasonality(
        categories.category_revenue(exports.sales, exports.articles)
    )


CATEGORY_SEASONALITY_SQL = f"""{WAREHOUSE_CTES}, indexed AS (
  SELECT product_group, month(t_dat)::INT AS month_of_year, count(*) AS items,
         items * sum(items) OVER ()
           / (sum(items) OVER (PARTITION BY month_of_year) * sum(items) OVER (PARTITION BY product_group))
           AS seasonal_index
  FROM listed_sales WHERE t_dat IS NOT NULL GROUP BY product_group, month_of_year
)
SELECT *, row_number() OVER (PARTITION BY product_group ORDER BY seasonal_index DESC, month_of_year) = 1 AS is_peak
FROM indexed"""


def age_category_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each age group's affinity for each product group, relative to all customers."""
    exports = Exports(spark, folder)
    return categories.age_category_affinity(
        exports.sales, exports.customers, exports.articles
    )


AGE_CATEGORY_AFFINITY_SQL = f"""{WAREHOUSE_CTES}
SELECT age_group, product_group, count(*) AS items, count(DISTINCT customer_id) AS customers, sum(price)::DOUBLE AS gmv,
       items * sum(items) OVER ()
         / (sum(items) OVER (PARTITION BY age_group) * sum(items) OVER (PARTITION BY product_group)) AS affinity
FROM listed_sales JOIN profiles USING (customer_id) GROUP BY age_group, product_group"""


def category_cross_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Compute buyer overlap and lift for each pair of product groups."""
    exports = Exports(spark, folder)
    return categories.category_cross_purchase(exports.sales, exports.articles)


CATEGORY_CROSS_PURCHASE_SQL = f"""{WAREHOUSE_CTES}, bought AS (
  SELECT customer_id, product_group, count(*) OVER (PARTITION BY product_group) AS people
  FROM listed_sales WHERE customer_id IS NOT NULL AND product_group IS NOT NULL GROUP BY customer_id, product_group
)
SELECT a.product_group AS group_a, b.product_group AS group_b, a.people AS buyers_a, b.people AS buyers_b,
       count(*) AS buyers_both,
       count(*) * (SELECT count(DISTINCT customer_id) FROM bought) / (a.people * b.people) AS lift
FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_group < b.product_group
GROUP BY a.product_group, b.product_group, a.people, b.people"""


def top_articles_per_group(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five best-selling articles per product group and month."""
    exports = Exports(spark, folder)
    return categories.top_articles_per_group(exports.sales, exports.articles)


TOP_ARTICLES_PER_GROUP_SQL = f"""{WAREHOUSE_CTES}
SELECT month_date, product_group,
       row_number() OVER (PARTITION BY month_date, product_group ORDER BY count(*) DESC, article_id)::INT AS place,
       article_id, prod_name, count(*) AS items, sum(price)::DOUBLE AS gmv,
       100 * items / sum(items) OVER (PARTITION BY month_date, product_group) AS item_share
FROM listed_sales WHERE t_dat IS NOT NULL GROUP BY month_date, product_group, article_id, prod_name
QUALIFY place <= 5"""


def article_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return each article's sales period and peak 90-day window to distinguish seasonal from steady sellers."""
    exports = Exports(spark, folder)
    return articles.article_lifecycle(exports.sales, exports.articles)


ARTICLE_LIFECYCLE_SQL = f"""{WAREHOUSE_CTES}, dated AS (
  SELECT *, count(*) OVER (PARTITION BY article_id) AS sold,
         count(*) OVER (PARTITION BY article_id ORDER BY t_dat) AS so_far,
         count(*) OVER (
           PARTITION BY article_id ORDER BY t_dat RANGE BETWEEN CURRENT ROW AND INTERVAL 89 DAYS FOLLOWING
         ) AS in_span
  FROM sales WHERE t_dat IS NOT NULL
)
SELECT article_id, product_group_name AS product_group, count(t_dat) AS items, sum(price)::DOUBLE AS gmv,
       min(t_dat) AS first_sale, max(t_dat) AS last_sale, count(DISTINCT t_dat)::INT AS selling_days,
       (min(t_dat) FILTER (2 * so_far >= sold) - first_sale)::INT AS days_to_half,
       first(t_dat ORDER BY in_span DESC, t_dat) AS peak_start, 100 * max(in_span) / max(sold) AS peak_share
FROM raw_articles LEFT JOIN dated USING (article_id) GROUP BY article_id, product_group_name"""


def design_hit_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute best-seller rates by garment type, pattern, colour and fabric within each product group."""
    exports = Exports(spark, folder)
    return articles.design_hit_rates(exports.sales, exports.articles)


DESIGN_HIT_RATES_SQL = f"""
WITH counted AS (
  SELECT *, (SELECT count(*) FROM raw_transactions t WHERE t.article_id = a.article_id) AS sold FROM raw_articles a
), judged AS (
  SELECT *, sold > 0 AND 10 * (rank() OVER (PARTITION BY product_group_name ORDER BY sold DESC) - 1)
                         < count(*) OVER (PARTITION BY product_group_name) AS is_hit
  FROM counted
), designs AS (
  SELECT product_group_name AS product_group, sold, is_hit,
         avg(100 * is_hit::INT) OVER (PARTITION BY product_group_name) AS group_rate,
         unnest({list(articles.DESIGN_ATTRIBUTES)}) AS attribute,
         unnest([{", ".join(articles.DESIGN_ATTRIBUTES)}]) AS attribute_value
  FROM judged
)
SELECT product_group, attribute, attribute_value, count(*) AS articles, sum(sold)::BIGINT AS items,
       count(*) FILTER (is_hit) AS hits, 100 * hits / articles AS hit_rate, hit_rate / nullif(group_rate, 0) AS lift
FROM designs GROUP BY product_group, attribute, attribute_value, group_rate"""


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue, items and exact distinct buyers over a cube of month, channel and product group."""
    exports = Exports(spark, folder)
    return categories.sales_cube(exports.sales, exports.articles)


SALES_CUBE_SQL = f"""{WAREHOUSE_CTES}
SELECT grouping(month_date, channel, product_group)::INT AS rollup_level, month_date, channel, product_group,
       sum(price)::DOUBLE AS gmv, count(*) AS items, count(DISTINCT customer_id) AS customers
FROM listed_sales GROUP BY CUBE (month_date, channel, product_group) HAVING count(*) > 0"""


def approx_top_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Find articles with at least 0.2% of a month's items sold, with counts accurate to 0.05% of the monthly total."""
    return sketches.approx_top_articles(Exports(spark, folder).sales)


EXACT_ARTICLE_ITEMS_SQL = f"""{WAREHOUSE_CTES}
SELECT month_date, article_id, count(*), sum(count(*)) OVER (PARTITION BY month_date)::BIGINT
FROM sales WHERE t_dat IS NOT NULL AND article_id IS NOT NULL GROUP BY month_date, article_id"""
