"""Customer queries by age, club membership and newsletter subscription."""

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import audiences, profiles
from tillroll.plans.datasets import SQL_DATASETS
from tillroll.queries.calendar import AS_OF_DATE
from tillroll.queries.retention import PURCHASE_GAPS_SQL
from tillroll.queries.segments import rfm_base
from tillroll.queries.warehouse_sql import WAREHOUSE_CTES, quotient_sql
from tillroll.sources.datasets import Datasets, view_prefix
from tillroll.sources.exports import Exports

_SPEND_SHARE_SQL = quotient_sql("100 * g.spend", "sum(g.spend) OVER ()") + "::DOUBLE"


def _get_sql_dataset(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Return a SQL dataset, creating or reusing the session's view named `view_prefix(spark, folder) + name`."""
    datasets = Datasets(spark, view_prefix(spark, folder))
    datasets.register("rfm", rfm_base(spark, folder))
    datasets.register("dim_customer", Exports(spark, folder).customers)
    return datasets.define(name, SQL_DATASETS[name])


def customer_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label each registered customer with an age group and a membership/newsletter group."""
    return audiences.customer_labels(Exports(spark, folder).customers)


CUSTOMER_LABELS_SQL = (
    f"{WAREHOUSE_CTES} SELECT customer_id, age_group, customer_group FROM profiles"
)


def customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each registered customer's labels, cohort, RFM metrics and purchase cadence."""
    exports = Exports(spark, folder)
    return profiles.customer_profiles(exports.sales, exports.customers, AS_OF_DATE)


CUSTOMER_PROFILES_SQL = f"""{WAREHOUSE_CTES}
SELECT customer_id, age_group, customer_group, cohort_ym, rfm.recency_days, frequency, monetary::DOUBLE AS monetary,
       segment, median_gap, overdue
FROM profiles LEFT JOIN rfm USING (customer_id) LEFT JOIN ({PURCHASE_GAPS_SQL}) USING (customer_id)"""


def age_group_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SQL dataset of buyer count, spend and spend share per age group."""
    return _get_sql_dataset(spark, folder, "age_group_spend")


AGE_GROUP_SPEND_SQL = f"""{WAREHOUSE_CTES}
SELECT age_group, customers, round(g.spend)::DOUBLE AS spend, {_SPEND_SHARE_SQL} AS spend_share FROM age_bands g"""


def member_news_value(spark: SparkSession, folder: str) -> DataFrame:
    """Return the SQL dataset of buyer count and spend by club membership and newsletter subscription."""
    return _get_sql_dataset(spark, folder, "member_news_value")


MEMBER_NEWS_VALUE_SQL = f"""{WAREHOUSE_CTES}
SELECT customer_group, customers, round(g.spend)::DOUBLE AS spend, {_SPEND_SHARE_SQL} AS spend_share,
       spend_per_customer::DOUBLE AS spend_per_customer
FROM audiences g"""


def age_group_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rank age groups by spend, with spend per buyer and cumulative spend share."""
    return audiences.age_group_profile(
        rfm_base(spark, folder), Exports(spark, folder).customers
    )


AGE_GROUP_PROFILE_SQL = f"""{WAREHOUSE_CTES}
SELECT age_group, customers, {_SPEND_SHARE_SQL} AS spend_share,
       {quotient_sql("spend", "customers")}::DOUBLE AS spend_per_customer, (row_number() OVER ranking)::INT AS place,
       {quotient_sql("100 * sum(spend) OVER ranking", "sum(spend) OVER ()")}::DOUBLE AS running_share
FROM age_bands g WINDOW ranking AS (ORDER BY spend DESC NULLS LAST, age_group)"""


def subscriber_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the uplift in spend per customer of subscribed over unsubscribed club members."""
    return audiences.subscriber_uplift(member_news_value(spark, folder))


SUBSCRIBER_UPLIFT_SQL = f"""{WAREHOUSE_CTES}
SELECT max(spend_per_customer::DOUBLE) FILTER (customer_group = 'member/subscribed') AS subscribed_spend,
       max(spend_per_customer::DOUBLE) FILTER (customer_group = 'member/unsubscribed') AS unsubscribed_spend,
       100 * (subscribed_spend - unsubscribed_spend) / nullif(unsubscribed_spend, 0) AS uplift_pct
FROM audiences"""


def member_subscription_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of purchasing club members who subscribe to the newsletter."""
    return audiences.member_subscription_rate(member_news_value(spark, folder))


MEMBER_SUBSCRIPTION_RATE_SQL = f"""{WAREHOUSE_CTES}
SELECT count(*) AS members, count(*) FILTER (is_subscribed) AS subscribed_members,
       avg(100 * is_subscribed::INT) AS subscription_rate
FROM buyers JOIN profiles USING (customer_id) WHERE is_member"""


def membership_flag_crosscheck(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-tabulate the newsletter flag against club status and mailing frequency."""
    return audiences.membership_flag_crosscheck(Exports(spark, folder).customers)


MEMBERSHIP_FLAG_CROSSCHECK_SQL = """
SELECT club_member_status, fashion_news_frequency, count(*) AS customers, count(*) FILTER (fn = 1) AS subscribed,
       count(*) FILTER (active = 1) AS reachable, 100 * subscribed / customers AS subscribed_pct
FROM raw_customers GROUP BY club_member_status, fashion_news_frequency"""
