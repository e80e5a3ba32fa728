"""DuckDB CTEs that model the warehouse on top of the raw exports, shared by the queries' reference SQL."""


def quotient_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a quotient rounded to two decimal places.

    DuckDB divides decimals as doubles, so the rounding direction is determined by cross-multiplication.
    """
    quotient = f"({numerator}) / nullif({denominator}, 0)"
    hundredths = f"floor(abs(100 * {quotient}))::BIGINT"
    should_round_up = (
        f"200 * abs({numerator}) >= (2 * {hundredths} + 1) * abs({denominator})"
    )
    return f"(sign({quotient}) * ({hundredths} + ({should_round_up})::INT) * 0.01)"


def cleaned_sales_sql(source: str) -> str:
    return f"""
  SELECT t_dat::DATE AS t_dat, date_trunc('month', t_dat)::DATE AS month_date, customer_id, article_id,
         try_cast(price::VARCHAR AS DECIMAL(38, 20)) AS price, sales_channel_id AS channel
  FROM {source}"""


def scored_sql(measures_table: str) -> str:
    """Return SQL that adds scores and segments to a table of RFM measures, computing quartiles per `as_of` date."""
    return f"""
  SELECT m.*,
         4 - (recency_days > r[1])::INT - (recency_days > r[2])::INT - (recency_days > r[3])::INT AS r_score,
         1 + (frequency > f[1])::INT + (frequency > f[2])::INT + (frequency > f[3])::INT AS f_score,
         1 + (100 * monetary > c[1])::INT + (100 * monetary > c[2])::INT + (100 * monetary > c[3])::INT AS m_score,
         r_score || f_score || m_score AS rfm_score,
         CASE WHEN r_score + f_score + m_score >= 11 THEN 'high_value'
              WHEN r_score + f_score + m_score >= 8 THEN 'potential'
              WHEN r_score + f_score + m_score >= 5 THEN 'regular'
              WHEN r_score + f_score + m_score >= 3 THEN 'churn_risk' END AS segment
  FROM {measures_table} m JOIN (
    SELECT as_of, quantile_cont(recency_days, [0.25, 0.5, 0.75]) AS r, quantile_cont(frequency, [0.25, 0.5, 0.75]) AS f,
           quantile_cont((100 * monetary)::BIGINT, [0.25, 0.5, 0.75]) AS c
    FROM {measures_table} GROUP BY as_of
  ) USING (as_of)"""


def warehouse_sql(raw_sales: str = "raw_transactions") -> str:
    return f"""
WITH sales AS ({cleaned_sales_sql(raw_sales)}
), purchases AS (
  SELECT * FROM sales WHERE customer_id IS NOT NULL AND t_dat IS NOT NULL
), listed_sales AS (
  SELECT *, product_group_name AS product_group, department_name AS department
  FROM sales JOIN raw_articles USING (article_id)
), profiles AS (
  SELECT customer_id,
         CASE WHEN trunc(age) >= 0 THEN try_cast(trunc(age) AS INT) END AS years,
         CASE WHEN years >= 45 THEN '45_plus' WHEN years >= 35 THEN '35_44' WHEN years >= 25 THEN '25_34'
              WHEN years >= 18 THEN '18_24' WHEN years >= 0 THEN 'under_18' ELSE 'unknown' END AS age_group,
         club_member_status IS NOT DISTINCT FROM 'ACTIVE' AS is_member,
         fn IS NOT DISTINCT FROM 1 AS is_subscribed,
         if(is_member, 'member/', 'non_member/') || if(is_subscribed, 'subscribed', 'unsubscribed') AS customer_group
  FROM raw_customers
), daily AS (
  SELECT t_dat AS date, channel, round(sum(price), 2) AS gmv, count(*) AS items,
         count(DISTINCT customer_id) AS customers, count(DISTINCT article_id) AS articles,
         {quotient_sql("sum(price)", "count(price)")} AS avg_price
  FROM sales GROUP BY ALL
), monthly AS (
  SELECT month_date, channel, round(sum(price), 2) AS gmv, count(*) AS items,
         count(*) FILTER (nth_item = 1) AS customers, count(*) FILTER (nth_item = 2) AS repeat_customers,
         {quotient_sql("100 * repeat_customers", "customers")} AS repurchase_rate
  FROM (SELECT *, row_number() OVER (PARTITION BY month_date, channel, customer_id) AS nth_item FROM sales)
  GROUP BY month_date, channel
), buyers AS (
  SELECT DATE '2020-09-22' AS as_of, customer_id, (as_of - max(t_dat))::INT AS recency_days, count(*) AS frequency,
         round(sum(price), 2) AS monetary, min(t_dat) AS first_day, min(month_date) AS cohort,
         strftime(cohort, '%Y-%m') AS cohort_ym
  FROM purchases GROUP BY customer_id
), rfm AS ({scored_sql("buyers")}
), activity AS (
  SELECT DISTINCT customer_id, month_date, cohort_ym, date_diff('month', cohort, month_date)::INT AS month_index
  FROM purchases JOIN buyers USING (customer_id)
), retention AS (
  SELECT cohort_ym, month_index, count(*) AS active_customers,
         (SELECT count(*) FROM buyers b WHERE b.cohort_ym = a.cohort_ym) AS cohort_size
  FROM activity a GROUP BY cohort_ym, month_index
), retention_rates AS (
  SELECT *, {quotient_sql("100 * active_customers", "cohort_size")} AS retention_rate FROM retention
), category AS (
  SELECT strftime(month_date, '%Y-%m') AS month, month_date, product_group, department,
         round(sum(price), 2) AS gmv, count(*) AS items, count(DISTINCT customer_id) AS customers
  FROM listed_sales GROUP BY ALL
), age_bands AS (
  SELECT age_group, count(*) AS customers, sum(monetary) AS spend
  FROM buyers JOIN profiles USING (customer_id) GROUP BY ALL
), audiences AS (
  SELECT customer_group, count(*) AS customers, sum(monetary) AS spend,
         {quotient_sql("spend", "customers")} AS spend_per_customer
  FROM buyers JOIN profiles USING (customer_id) GROUP BY customer_group
), stored_tables (table_name, is_mart, row_count, total) AS (
  SELECT 'dim_article', false, count(*), NULL::BIGINT FROM raw_articles
  UNION ALL SELECT 'dim_customer', false, count(*), NULL FROM raw_customers
  UNION ALL SELECT 'fact_transaction', false, count(*), NULL FROM sales
  UNION ALL SELECT 'daily_sales', true, count(*), sum(items)::BIGINT FROM daily
  UNION ALL SELECT 'monthly_metrics', true, count(*), sum(items)::BIGINT FROM monthly
  UNION ALL SELECT 'rfm', true, count(*), sum(frequency)::BIGINT FROM buyers
  UNION ALL SELECT 'cohort_retention', true, count(*), sum(active_customers)::BIGINT FROM retention
  UNION ALL SELECT 'category_monthly', true, count(*), sum(items)::BIGINT FROM category
)"""


ALL_RAW_SALES_SQL = "(FROM raw_transactions UNION ALL FROM late_transactions)"

WAREHOUSE_CTES = warehouse_sql()
WAREHOUSE_CTES_WITH_LATE_SALES = warehouse_sql(ALL_RAW_SALES_SQL)
