"""Machine learning queries, backtested where the exports contain actual outcomes."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.models import (
    clusters,
    customer_outlook,
    demand,
    newsletter_effect,
    newsletter_trial,
    next_category,
)
from tillroll.queries.calendar import (
    BACKTEST_CUTOFF,
    AS_OF_DATE,
    FORECAST_MONTHS,
    DOWNTURN_PERIOD,
)
from tillroll.queries.segments import rfm_base
from tillroll.queries.warehouse_sql import WAREHOUSE_CTES
from tillroll.sources.exports import Exports


def rfm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group buyers into four k-means clusters by recency, frequency and spend."""
    return clusters.rfm_clusters(rfm_base(spark, folder))


def churn_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's churn probability and actual label (no purchase in the last 90 days of the exports)."""
    return customer_outlook.predict_churn(Exports(spark, folder).sales, BACKTEST_CUTOFF)


def customer_spend_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer's predicted and actual spend in the last 90 days of the exports."""
    return customer_outlook.predict_spend(Exports(spark, folder).sales, BACKTEST_CUTOFF)


OUTCOMES_SQL = f"""{WAREHOUSE_CTES}
SELECT customer_id, DATE '2020-06-24' - max(t_dat) FILTER (t_dat <= '2020-06-24') AS recency_days,
       max(t_dat) <= '2020-06-24' AS churned,
       coalesce(sum(price) FILTER (t_dat BETWEEN '2020-03-27' AND '2020-06-24'), 0)::DOUBLE AS previous_spend,
       coalesce(sum(price) FILTER (t_dat > '2020-06-24'), 0)::DOUBLE AS actual_spend
FROM purchases WHERE t_dat <= '2020-09-22' GROUP BY customer_id HAVING min(t_dat) <= '2020-06-24'"""


def next_category_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the three product groups each customer is most likely to buy in the last 90 days of the exports."""
    exports = Exports(spark, folder)
    return next_category.next_category_prediction(
        exports.sales, exports.articles, BACKTEST_CUTOFF
    )


GROUP_PURCHASES_SQL = f"""{WAREHOUSE_CTES}
SELECT customer_id, product_group, t_dat > '2020-06-24' AS is_later, count(*) AS items FROM listed_sales
WHERE customer_id IS NOT NULL AND product_group IS NOT NULL AND t_dat <= '2020-09-22' GROUP BY ALL"""


def category_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual items sold per product group for summer 2020."""
    exports = Exports(spark, folder)
    return demand.category_demand_forecast(
        exports.sales, exports.articles, FORECAST_MONTHS
    )


GROUP_ITEMS_SQL = f"""{WAREHOUSE_CTES}
SELECT product_group, month, count(*) FILTER (month_date = month),
       count(*) FILTER (t_dat BETWEEN '2019-06-01' AND '2020-05-31') / 12
FROM (SELECT *, unnest(['2020-06-01', '2020-07-01', '2020-08-01']::DATE[]) AS month FROM listed_sales)
WHERE product_group IS NOT NULL GROUP BY ALL HAVING min(t_dat) < '2020-06-01'"""


def demand_shock_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate revenue lost in the spring 2020 downturn, per channel and product group."""
    exports = Exports(spark, folder)
    return demand.demand_shock_impact(exports.sales, exports.articles, DOWNTURN_PERIOD)


def subscription_causal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the newsletter's effect on member spend, visits and repurchase in the last 180 days of the exports."""
    exports = Exports(spark, folder)
    return newsletter_effect.subscription_effect(
        exports.sales, exports.customers, AS_OF_DATE
    )


def newsletter_trial_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run an A/A test on unsubscribed members to estimate the minimum detectable effect of a summer trial."""
    exports = Exports(spark, folder)
    arms = newsletter_trial.assign_arms(exports.customers, "summer")
    return newsletter_trial.trial_readout(exports.sales, arms, FORECAST_MONTHS)


NEWSLETTER_TRIAL_DRY_RUN_SQL = f"""{WAREHOUSE_CTES}, outcomes AS (
  SELECT md5('summer:' || customer_id) < '8' AS is_treated, unnest(['spend', 'visits', 'purchased']) AS outcome,
         unnest([coalesce(sum(price), 0)::DOUBLE, count(DISTINCT t_dat), least(count(t_dat), 1)]) AS figure
  FROM profiles LEFT JOIN (FROM purchases WHERE t_dat BETWEEN '2020-06-01' AND '2020-08-31') USING (customer_id)
  WHERE is_member AND NOT is_subscribed GROUP BY customer_id
)
SELECT outcome, count(*) FILTER (is_treated) AS treatment_size, avg(figure) FILTER (is_treated) AS treatment_mean,
       count(*) FILTER (NOT is_treated) AS control_size, avg(figure) FILTER (NOT is_treated) AS control_mean,
       sqrt(var_samp(figure) FILTER (is_treated) / treatment_size
            + var_samp(figure) FILTER (NOT is_treated) / control_size) AS std_error,
       treatment_mean - control_mean AS effect, 2.8 * std_error AS detectable_effect
FROM outcomes GROUP BY outcome"""
