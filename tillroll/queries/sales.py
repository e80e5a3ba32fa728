"""Sales aggregates and trends by day, month and channel."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import audit, sales, sketches, trends
from tillroll.queries.calendar import FIRST_YEAR, DOWNTURN_HALF_YEAR
from tillroll.queries.warehouse_sql import WAREHOUSE_CTES
from tillroll.sources.exports import Exports
from tillroll.sources.parquet import read_committed, write_table
from tillroll.sources.workspace import new_scratch_path


def _monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return sales.monthly_revenue(Exports(spark, folder).sales)


def daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, item count, distinct customer and article counts, and mean price per day and channel."""
    return sales.daily_sales(Exports(spark, folder).sales)


DAILY_SALES_SQL = f"{WAREHOUSE_CTES} SELECT * REPLACE (gmv::DOUBLE AS gmv, avg_price::DOUBLE AS avg_price) FROM daily"


def monthly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, item count, customer count and repurchase rate per month and channel."""
    return sales.monthly_metrics(Exports(spark, folder).sales)


MONTHLY_METRICS_SQL = f"""{WAREHOUSE_CTES}
SELECT * REPLACE (gmv::DOUBLE AS gmv, repurchase_rate::DOUBLE AS repurchase_rate) FROM monthly"""


def customer_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Return item count and spend per customer, month and channel."""
    return sales.customer_monthly(Exports(spark, folder).sales)


CUSTOMER_MONTHLY_SQL = f"""{WAREHOUSE_CTES}
SELECT month_date, channel, customer_id, count(*) AS items, sum(price)::DOUBLE AS customer_gmv
FROM sales GROUP BY ALL"""


def unit_price(spark: SparkSession, folder: str) -> DataFrame:
    """Return total revenue divided by items sold, as a sanity check on prices."""
    return sales.unit_price(Exports(spark, folder).sales)


UNIT_PRICE_SQL = f"""{WAREHOUSE_CTES}
SELECT sum(price)::DOUBLE AS gmv, count(*) AS items, count(price) AS priced_items, gmv / items AS unit_price
FROM sales"""


def price_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return prices that differ from the article's median price by a factor of ten or more."""
    return audit.price_outliers(Exports(spark, folder).sales)


PRICE_OUTLIERS_SQL = """
SELECT article_id, price, count(*) AS items, usual_price, price / usual_price AS ratio
FROM (
  SELECT article_id, price, quantile_disc(price, 0.5) OVER (PARTITION BY article_id) AS usual_price
  FROM raw_transactions WHERE article_id IS NOT NULL AND price > 0 AND NOT isnan(price)
)
WHERE price / usual_price >= 10 OR price / usual_price <= 0.1 GROUP BY ALL"""


def peak_months(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three months by revenue."""
    return trends.peak_months(_monthly_revenue(spark, folder))


PEAK_MONTHS_SQL = f"""{WAREHOUSE_CTES}
SELECT month_date, sum(m.gmv)::DOUBLE AS gmv, row_number() OVER (ORDER BY sum(m.gmv) DESC, month_date)::INT AS place
FROM monthly m WHERE month_date IS NOT NULL AND m.gmv IS NOT NULL GROUP BY month_date QUALIFY place <= 3"""


def monthly_yoy(spark: SparkSession, folder: str) -> DataFrame:
    """Return the year-over-year revenue change for each month."""
    return trends.monthly_yoy(_monthly_revenue(spark, folder))


MONTHLY_YOY_SQL = f"""{WAREHOUSE_CTES}, months AS (
  SELECT month_date, sum(gmv)::DOUBLE AS gmv FROM monthly WHERE month_date IS NOT NULL GROUP BY ALL
)
SELECT m.month_date, m.gmv, p.gmv AS prior_gmv, 100 * (m.gmv - p.gmv) / nullif(p.gmv, 0) AS yoy_pct
FROM months m LEFT JOIN months p ON p.month_date + INTERVAL 1 YEAR = m.month_date"""


def period_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Compare revenue in the first half of 2020 with the first half of 2019."""
    return trends.period_comparison(
        _monthly_revenue(spark, folder),
        DOWNTURN_HALF_YEAR.shifted(-12),
        DOWNTURN_HALF_YEAR,
    )


PERIOD_COMPARISON_SQL = f"""{WAREHOUSE_CTES}
SELECT (sum(gmv) FILTER (month_date BETWEEN '2019-01-01' AND '2019-06-01'))::DOUBLE AS base_gmv,
       (sum(gmv) FILTER (month_date BETWEEN '2020-01-01' AND '2020-06-01'))::DOUBLE AS current_gmv,
       100 * (current_gmv - base_gmv) / nullif(base_gmv, 0) AS change_pct
FROM monthly"""


def channel_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each channel's revenue in the second trading year with the first."""
    return trends.channel_growth(_monthly_revenue(spark, folder), FIRST_YEAR.start)


CHANNEL_GROWTH_SQL = f"""{WAREHOUSE_CTES}
SELECT channel, (sum(gmv) FILTER (month_date < '2019-09-01'))::DOUBLE AS base_gmv,
       (sum(gmv) FILTER (month_date >= '2019-09-01'))::DOUBLE AS current_gmv,
       100 * (current_gmv - base_gmv) / nullif(base_gmv, 0) AS change_pct
FROM monthly WHERE month_date BETWEEN '2018-09-01' AND '2020-08-01' GROUP BY channel"""


def channel_change_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each channel's year-over-year revenue change into buyers, visits, basket size and price."""
    return sales.channel_change_factors(Exports(spark, folder).sales, FIRST_YEAR)


CHANNEL_CHANGE_DRIVERS_SQL = f"""{WAREHOUSE_CTES}, periods AS (
  SELECT channel, t_dat >= '2019-09-01' AS is_current, count(DISTINCT customer_id) AS people,
         count(DISTINCT (customer_id, t_dat)) AS visits, count(*) AS items, sum(price)::DOUBLE AS gmv
  FROM purchases WHERE t_dat BETWEEN '2018-09-01' AND '2020-08-31' GROUP BY ALL
), factors AS (
  SELECT channel, is_current,
         unnest(['buyers', 'visits_per_buyer', 'items_per_visit', 'gmv_per_item', 'gmv']) AS factor,
         unnest([people, visits / people, items / visits, gmv / items, gmv]) AS figure
  FROM periods
)
SELECT channel, factor, max(figure) FILTER (NOT is_current) AS base_value,
       max(figure) FILTER (is_current) AS current_value,
       100 * (current_value - base_value) / nullif(base_value, 0) AS change_pct
FROM factors GROUP BY channel, factor"""


def channel_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise customer and spend migration between channels from the first trading year to the second."""
    return sales.channel_migration(Exports(spark, folder).sales, FIRST_YEAR)


CHANNEL_MIGRATION_SQL = f"""{WAREHOUSE_CTES}, compared AS (
  SELECT customer_id, t_dat >= '2019-09-01' AS is_current, if(channel IN (1, 2), channel, 3) AS code,
         ['online', 'store', 'other'][code] AS name, if(is_current, price, -price) AS change
  FROM purchases WHERE t_dat BETWEEN '2018-09-01' AND '2020-08-31'
), habits AS (
  SELECT customer_id,
         coalesce(string_agg(name, '+' ORDER BY code) FILTER (NOT is_current), 'none') AS base_channels,
         coalesce(string_agg(name, '+' ORDER BY code) FILTER (is_current), 'none') AS current_channels
  FROM (SELECT DISTINCT * EXCLUDE (change) FROM compared) GROUP BY ALL
)
SELECT base_channels, current_channels, count(DISTINCT customer_id) AS customers,
       coalesce(sum(change) FILTER (name = 'online'), 0)::DOUBLE AS online_gmv_change,
       coalesce(sum(change) FILTER (name = 'store'), 0)::DOUBLE AS store_gmv_change,
       coalesce(sum(change) FILTER (name = 'other'), 0)::DOUBLE AS other_gmv_change
FROM compared JOIN habits USING (customer_id) GROUP BY ALL"""


def unusual_trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """Return days when a channel sold at least twice or at most half its same-weekday median for nearby weeks."""
    return trends.daily_sales_anomalies(
        sales.daily_revenue(Exports(spark, folder).sales)
    )


UNUSUAL_TRADING_DAYS_SQL = f"""{WAREHOUSE_CTES}, calendar AS (
  SELECT channel, unnest(generate_series(min(date), (SELECT max(date) FROM daily), INTERVAL 1 DAY))::DATE AS date
  FROM daily GROUP BY channel
), filled AS (
  SELECT c.*, coalesce(items, 0) AS items
  FROM calendar c LEFT JOIN daily d ON c.date = d.date AND c.channel IS NOT DISTINCT FROM d.channel
), compared AS (
  SELECT a.date, a.channel, a.items, median(b.items) AS usual_items
  FROM filled a JOIN filled b
    ON a.channel IS NOT DISTINCT FROM b.channel AND weekday(a.date) = weekday(b.date) AND abs(a.date - b.date) <= 42
  GROUP BY ALL
)
SELECT *, if(items > usual_items, 'surge', 'drop') AS kind
FROM compared WHERE abs(items - usual_items) >= greatest(20, least(items, usual_items))"""


def missing_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the months with no data for a channel, with an estimate of the missing revenue."""
    return trends.missing_periods(_monthly_revenue(spark, folder))


MISSING_PERIODS_SQL = f"""{WAREHOUSE_CTES}, expected AS (
  SELECT unnest((SELECT generate_series(min(month_date), max(month_date), INTERVAL 1 MONTH) FROM monthly))::DATE
           AS month_date, *
  FROM (
    SELECT channel, avg(gmv) AS estimated_gmv, 100 * avg(gmv) / nullif(sum(gmv), 0) AS gap_share
    FROM monthly WHERE month_date IS NOT NULL AND channel IS NOT NULL GROUP BY channel
  )
)
FROM expected ANTI JOIN monthly USING (month_date, channel)"""


def approx_buyers_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write a buyer sketch per day and channel, then merge the sketches to estimate distinct buyers per period."""
    path = new_scratch_path(spark, "buyer-sketches")
    write_table(sketches.buyer_sketches(Exports(spark, folder).sales), path)
    return sketches.buyers_rollup(read_committed(spark, path))


EXACT_BUYERS_SQL = f"""{WAREHOUSE_CTES}
SELECT grain, period_start, count(*), count(DISTINCT customer_id)
FROM (
  SELECT customer_id, unnest(['day', 'month', 'year', 'all']) AS grain,
         unnest([t_dat, month_date, date_trunc('year', t_dat)::DATE, NULL]) AS period_start
  FROM purchases
) GROUP BY ALL"""
