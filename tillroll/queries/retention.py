"""Cohort, retention and repeat purchase queries."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import activity, cohorts
from tillroll.queries.calendar import AS_OF_DATE, LAST_FULL_MONTH
from tillroll.queries.warehouse_sql import WAREHOUSE_CTES, quotient_sql
from tillroll.sources.exports import Exports


def customer_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's active months and cohort."""
    return cohorts.customer_activity(Exports(spark, folder).sales)


CUSTOMER_ACTIVITY_SQL = f"""{WAREHOUSE_CTES}
SELECT customer_id, strftime(month_date, '%Y-%m') AS ym, cohort_ym, month_index FROM activity"""


def first_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month of each buyer's first purchase."""
    return cohorts.first_purchase(Exports(spark, folder).sales)


FIRST_PURCHASE_SQL = f"{WAREHOUSE_CTES} SELECT customer_id, cohort_ym FROM buyers"


def cohort_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count new customers per month."""
    return cohorts.cohort_sizes(Exports(spark, folder).sales)


COHORT_SIZES_SQL = (
    f"{WAREHOUSE_CTES} SELECT DISTINCT cohort_ym, cohort_size FROM retention"
)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return the percentage of each cohort that makes a purchase in each subsequent month."""
    return cohorts.cohort_retention(Exports(spark, folder).sales)


COHORT_RETENTION_SQL = f"""{WAREHOUSE_CTES}
SELECT * REPLACE (retention_rate::DOUBLE AS retention_rate) FROM retention_rates"""


def retention_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Return mean retention by months since first purchase."""
    return cohorts.retention_curve(cohort_retention(spark, folder))


RETENTION_CURVE_SQL = f"""{WAREHOUSE_CTES}
SELECT month_index, count(*) AS cohorts, avg(retention_rate) AS avg_retention FROM retention_rates GROUP BY ALL"""


def mature_cohort_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank cohorts with at least a year of history by mean retention."""
    return cohorts.mature_cohort_ranking(cohort_retention(spark, folder))


MATURE_COHORT_RANKING_SQL = f"""{WAREHOUSE_CTES}
SELECT cohort_ym, count(*) AS cells, sum(100 * retention_rate)::BIGINT / (100 * cells) AS avg_retention,
       rank() OVER (ORDER BY avg_retention DESC)::INT AS retention_rank
FROM retention_rates
WHERE cohort_ym <= (SELECT strftime(max(month_date) - INTERVAL 12 MONTH, '%Y-%m') FROM purchases)
GROUP BY cohort_ym"""


def retention_by_first_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return cohort retention by acquisition channel."""
    return cohorts.retention_by_first_channel(Exports(spark, folder).sales)


RETENTION_BY_FIRST_CHANNEL_SQL = f"""{WAREHOUSE_CTES}, won AS (
  SELECT customer_id, min(channel) AS first_channel, count(*) OVER (PARTITION BY cohort, min(channel)) AS cohort_size
  FROM purchases JOIN buyers USING (customer_id) WHERE t_dat = first_day GROUP BY customer_id, cohort
)
SELECT cohort_ym, first_channel, month_index, count(*) AS active_customers, cohort_size,
       {quotient_sql("100 * active_customers", "cohort_size")}::DOUBLE AS retention_rate
FROM activity JOIN won USING (customer_id) GROUP BY cohort_ym, first_channel, month_index, cohort_size"""


def cohort_cumulative_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return cumulative revenue per acquired customer, by cohort and months since first purchase."""
    return cohorts.cohort_cumulative_value(Exports(spark, folder).sales)


COHORT_CUMULATIVE_VALUE_SQL = f"""{WAREHOUSE_CTES}, grid AS (
  SELECT cohort, cohort_ym, cohort_size,
         unnest(generate_series(0, date_diff('month', cohort, (SELECT max(t_dat) FROM purchases))))::INT AS month_index
  FROM (SELECT cohort, cohort_ym, count(*) AS cohort_size FROM buyers GROUP BY ALL)
), revenue AS (
  SELECT cohort, date_diff('month', cohort, t_dat) AS month_index, sum(price) AS spend
  FROM purchases JOIN buyers USING (customer_id) GROUP BY ALL
)
SELECT cohort_ym, month_index, cohort_size, coalesce(spend, 0)::DOUBLE AS gmv,
       sum(coalesce(spend, 0)) OVER (PARTITION BY cohort ORDER BY month_index)::DOUBLE AS cumulative_gmv,
       cumulative_gmv / cohort_size AS value_per_customer
FROM grid LEFT JOIN revenue USING (cohort, month_index)"""


def cohort_composition(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's channel mix and customer profile."""
    exports = Exports(spark, folder)
    return cohorts.cohort_composition(exports.sales, exports.customers)


COHORT_COMPOSITION_SQL = f"""{WAREHOUSE_CTES}, channel_mix AS (
  SELECT cohort_ym, 100 * count(*) FILTER (channel = 1) / count(*) AS online_pct
  FROM purchases JOIN buyers USING (customer_id) WHERE month_date = cohort GROUP BY ALL
)
SELECT cohort_ym, count(*) AS cohort_size, online_pct, count(is_member) AS listed,
       avg(100 * is_member::INT) AS member_pct, avg(100 * is_subscribed::INT) AS subscribed_pct, avg(years) AS avg_age
FROM buyers JOIN channel_mix USING (cohort_ym) LEFT JOIN profiles USING (customer_id) GROUP BY ALL"""


def customer_growth_accounting(spark: SparkSession, folder: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed customers per month."""
    return activity.customer_growth_accounting(Exports(spark, folder).sales)


CUSTOMER_GROWTH_ACCOUNTING_SQL = f"""{WAREHOUSE_CTES}, months AS (
  SELECT unnest(generate_series(min(month_date), max(month_date), INTERVAL 1 MONTH))::DATE AS month_date FROM purchases
), states AS (
  SELECT month_date, month_index, was_active
  FROM activity
  FULL JOIN (SELECT customer_id, (month_date + INTERVAL 1 MONTH)::DATE AS month_date, true AS was_active FROM activity)
  USING (customer_id, month_date)
)
SELECT month_date, count(month_index) AS active_customers, count(*) FILTER (month_index = 0) AS new_customers,
       count(month_index) FILTER (was_active) AS retained,
       count(*) FILTER (month_index > 0 AND was_active IS NULL) AS reactivated,
       count(was_active) FILTER (month_index IS NULL) AS lapsed
FROM months LEFT JOIN states USING (month_date) GROUP BY ALL"""


def repurchase_by_purchase_day(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly repurchase rate by distinct purchase days, plus multi-item and multi-channel buyer counts."""
    return activity.repurchase_by_purchase_day(Exports(spark, folder).sales)


REPURCHASE_BY_PURCHASE_DAY_SQL = f"""{WAREHOUSE_CTES}
SELECT month_date, count(*) AS customers, count(*) FILTER (items > 1) AS multi_item,
       count(*) FILTER (shopping_days > 1) AS multi_day, count(*) FILTER (channels > 1) AS multi_channel,
       {quotient_sql("100 * multi_day", "customers")}::DOUBLE AS day_repurchase_rate
FROM (
  SELECT month_date, count(*) AS items, count(DISTINCT t_dat) AS shopping_days, count(DISTINCT channel) AS channels
  FROM purchases GROUP BY month_date, customer_id
) GROUP BY month_date"""


def purchase_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return each repeat customer's median and maximum gap between purchases, and whether they are overdue."""
    return activity.purchase_gaps(Exports(spark, folder).sales, AS_OF_DATE)


PURCHASE_GAPS_SQL = f"""{WAREHOUSE_CTES}, gaps AS (
  SELECT customer_id, (t_dat - lag(t_dat) OVER (PARTITION BY customer_id ORDER BY t_dat))::INT AS gap
  FROM (SELECT DISTINCT customer_id, t_dat FROM purchases)
)
SELECT customer_id, count(*) AS purchase_days, median(gap) AS median_gap, max(gap) AS max_gap, recency_days,
       recency_days > max_gap AS overdue
FROM gaps JOIN buyers USING (customer_id) GROUP BY customer_id, recency_days HAVING count(*) > 1"""


def time_to_second_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate time to the second purchase day using Kaplan-Meier to account for right-censored recent customers."""
    return activity.time_to_second_purchase(Exports(spark, folder).sales, AS_OF_DATE)


TIME_TO_SECOND_PURCHASE_SQL = f"""{WAREHOUSE_CTES}, waits AS (
  SELECT min(t_dat) FILTER (t_dat > first_day) - first_day AS back_after, as_of - first_day AS watched
  FROM purchases JOIN buyers USING (customer_id) WHERE t_dat <= as_of GROUP BY customer_id, first_day, as_of
), returns AS (
  SELECT back_after::INT AS days, count(*) AS returned,
         (SELECT count(*) FROM waits o WHERE coalesce(o.back_after, o.watched) >= w.back_after) AS waiting
  FROM waits w WHERE back_after IS NOT NULL GROUP BY back_after
)
SELECT *, 100 * (1 - product(1 - returned / waiting) OVER (ORDER BY days)) AS returned_pct FROM returns"""


def rolling_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return exact distinct buyer counts per day and over trailing 7-, 30- and 90-day windows."""
    return activity.rolling_active_customers(Exports(spark, folder).sales)


ROLLING_ACTIVE_CUSTOMERS_SQL = f"""{WAREHOUSE_CTES}
SELECT date, count(DISTINCT customer_id) FILTER (t_dat = date) AS active_1d,
       count(DISTINCT customer_id) FILTER (t_dat > date - 7) AS active_7d,
       count(DISTINCT customer_id) FILTER (t_dat > date - 30) AS active_30d, count(DISTINCT customer_id) AS active_90d
FROM (SELECT unnest(generate_series(min(t_dat), max(t_dat), INTERVAL 1 DAY))::DATE AS date FROM purchases)
LEFT JOIN (SELECT DISTINCT customer_id, t_dat FROM purchases) ON t_dat BETWEEN date - 89 AND date
GROUP BY date"""


def active_customer_projection(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast how many existing customers will be active or dormant in each of the next twelve months."""
    return activity.active_customer_projection(
        Exports(spark, folder).sales, LAST_FULL_MONTH
    )
