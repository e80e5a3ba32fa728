"""Customer counts and spend by age, club membership and newsletter subscription.

`buyers` has one row per `customer_id` with a rounded `monetary` value, like the RFM mart, and `customers` is the
customer dimension. The join is one-to-one, so high-volume customers cannot skew it. Unmatched buyers are excluded.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import labels
from tillroll.functions.amounts import exact_ratio, percent, percent_change, total
from tillroll.functions.ids import compact_id_sql
from tillroll.operators.relational import cumulative_window

_LISTED_BUYERS = "{rfm} JOIN {dim_customer} USING (customer_id)"

# The dashboard's two SQL datasets. Spend is summed in whole cents to keep rounding exact.
AGE_GROUP_SPEND_DATASET = f"""
WITH bands AS (
  SELECT {labels.age_band_sql()} AS age_group, count(*) AS customers, sum(rint(monetary * 100)) AS cents
  FROM {_LISTED_BUYERS}
  GROUP BY ALL
)
SELECT age_group, customers,
       round(cents / 100) AS spend,
       round(try_divide(100 * cents, sum(cents) OVER ()), 2) AS spend_share
FROM bands
"""

MEMBER_NEWS_VALUE_DATASET = f"""
WITH audiences AS (
  SELECT {labels.member_news_group_sql()} AS customer_group, count(*) AS customers, sum(rint(monetary * 100)) AS cents
  FROM {_LISTED_BUYERS}
  GROUP BY ALL
)
SELECT customer_group, customers,
       round(cents / 100) AS spend,
       round(try_divide(100 * cents, sum(cents) OVER ()), 2) AS spend_share,
       round(cents / (100 * customers), 2) AS spend_per_customer
FROM audiences
"""


def adapt_sql_for_stored_tables(dataset: str) -> str:
    """Rewrite either SQL dataset to use compact ids as the join key, for when both tables must be shuffled."""
    join_key = f"{compact_id_sql('string(customer_id)')} AS compact_id"
    buyers, customers = (
        f"(SELECT {join_key}, * FROM {table})" for table in ("{rfm}", "{dim_customer}")
    )
    return dataset.replace(
        _LISTED_BUYERS, f"{buyers} JOIN {customers} USING (compact_id)"
    )


def customer_labels(customers: DataFrame) -> DataFrame:
    """Label each registered customer with their age band and membership/newsletter group."""
    return customers.select(
        "customer_id",
        labels.age_band().alias("age_group"),
        labels.member_news_group().alias("customer_group"),
    )


def age_group_spend(buyers: DataFrame, customers: DataFrame) -> DataFrame:
    """Return buyer count, spend rounded to whole units and spend share per age band."""
    return buyers.sparkSession.sql(
        AGE_GROUP_SPEND_DATASET, rfm=buyers, dim_customer=customers
    )


def member_news_value(buyers: DataFrame, customers: DataFrame) -> DataFrame:
    """Return buyer count, spend, spend share and spend per buyer for each membership/newsletter group."""
    return buyers.sparkSession.sql(
        MEMBER_NEWS_VALUE_DATASET, rfm=buyers, dim_customer=customers
    )


def age_group_profile(buyers: DataFrame, customers: DataFrame) -> DataFrame:
    """Rank age bands by spend, with spend per buyer and cumulative spend share."""
    age_bands = (
        buyers.join(customers, "customer_id")
        .groupBy(labels.age_band().alias("age_group"))
        .agg(F.count("*").alias("customers"), total("monetary").alias("spend"))
    )
    rank_window = cumulative_window(F.desc_nulls_last("spend"), "age_group")
    spend_totals = {
        "all_spend": total("spend", Window.partitionBy()),
        "running_spend": total("spend", rank_window),
    }
    return age_bands.withColumns(spend_totals).select(
        "age_group",
        "customers",
        F.round(exact_ratio("spend", "all_spend", scale=100), 2).alias("spend_share"),
        F.round(exact_ratio("spend", "customers"), 2).alias("spend_per_customer"),
        F.row_number().over(rank_window).alias("place"),
        F.round(exact_ratio("running_spend", "all_spend", scale=100), 2).alias(
            "running_share"
        ),
    )


def subscriber_uplift(group_metrics: DataFrame) -> DataFrame:
    """Compute the per-customer spend uplift of subscribed over unsubscribed members, from `member_news_value`.

    This is a correlation; `models.newsletter_effect` estimates the causal effect.
    """
    spend_per_customer = (
        _member_group_value(kind, "spend_per_customer").alias(f"{kind}_spend")
        for kind in ("subscribed", "unsubscribed")
    )
    return group_metrics.agg(*spend_per_customer).withColumn(
        "uplift_pct", percent_change("unsubscribed_spend", "subscribed_spend")
    )


def member_subscription_rate(group_metrics: DataFrame) -> DataFrame:
    """Compute the percentage of purchasing club members subscribed to the newsletter, from `member_news_value`."""
    subscribed, unsubscribed = (
        F.coalesce(_member_group_value(kind, "customers"), F.lit(0))
        for kind in ("subscribed", "unsubscribed")
    )
    members = group_metrics.agg(
        (subscribed + unsubscribed).alias("members"),
        subscribed.alias("subscribed_members"),
    )
    return members.withColumn(
        "subscription_rate", percent("subscribed_members", "members")
    )


def membership_flag_crosscheck(customers: DataFrame) -> DataFrame:
    """Cross-tabulate the newsletter flag by club status and mailing frequency to show that they are not equivalent."""
    return (
        customers.groupBy("club_member_status", "fashion_news_frequency")
        .agg(
            F.count("*").alias("customers"),
            F.count_if(labels.is_subscribed()).alias("subscribed"),
            F.count_if(F.col("active") == 1).alias("reachable"),
        )
        .withColumn("subscribed_pct", percent("subscribed", "customers"))
    )


def _member_group_value(subscription: str, column: str) -> Column:
    return F.max(
        F.when(F.col("customer_group") == f"member/{subscription}", F.col(column))
    )
