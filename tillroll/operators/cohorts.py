"""Retention and value by cohort, the calendar month of a customer's first purchase.

Sales are aggregated per customer before any window or join, so window partition sizes are bounded by the number of
months, even for a skewed account with a third of all sales.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import exact_ratio, percent, total
from tillroll.functions.dates import month_label, month_number, month_number_to_date
from tillroll.functions.labels import ONLINE, is_member, is_subscribed
from tillroll.operators.cleaning import item_count, purchases
from tillroll.operators.relational import fill_gaps, cumulative_window
from tillroll.operators.timeline import active_months


def customer_activity(sales: DataFrame) -> DataFrame:
    """Return each customer's active months, with their cohort and the months since their first purchase."""
    return active_months(sales).select(
        "customer_id",
        _format_month("month").alias("ym"),
        _cohort_label(),
        _month_index(),
    )


def first_purchase(sales: DataFrame) -> DataFrame:
    """Assign each buyer to a cohort by the month of their first purchase."""
    return (
        purchases(sales)
        .groupBy("customer_id")
        .agg(month_label(F.min("t_dat")).alias("cohort_ym"))
    )


def cohort_sizes(sales: DataFrame) -> DataFrame:
    return (
        first_purchase(sales)
        .groupBy("cohort_ym")
        .agg(F.count("*").alias("cohort_size"))
    )


def compute_retention(
    customer_months: DataFrame, split_by: Sequence[str] = ()
) -> DataFrame:
    """Build the retention mart from one row per customer and active `month`, with their `first_month`.

    Every customer is active in their cohort's first month, so that count gives the cohort size without another pass.
    """
    cohort_size = F.first("active_customers").over(
        cumulative_window("month", within=["first_month", *split_by])
    )
    return (
        customer_months.groupBy("first_month", *split_by, "month")
        .agg(F.count("*").alias("active_customers"))
        .select(
            _cohort_label(),
            *split_by,
            _month_index(),
            "active_customers",
            cohort_size.alias("cohort_size")
        )
        .withColumn(
            "retention_rate", F.round(percent("active_customers", "cohort_size"), 2)
        )
    )


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute the percentage of each cohort that buys in each month. Months with no buyers are omitted."""
    return compute_retention(active_months(sales))


def retention_by_first_channel(sales: DataFrame) -> DataFrame:
    """Compute `cohort_retention` by first-purchase channel, breaking same-day ties by the lowest channel code."""
    # Encode day and channel (nulls last) as one number: ordering by a struct would force a sort-based aggregate.
    channel = F.coalesce("sales_channel_id", F.lit(2**31))
    sort_key = F.unix_date("t_dat") * F.lit(2**33) + channel
    customer_months = active_months(
        sales, first_channel=F.min_by("sales_channel_id", sort_key)
    )
    return compute_retention(customer_months, split_by=["first_channel"])


def cohort_cumulative_value(sales: DataFrame) -> DataFrame:
    """Compute cumulative revenue per acquired customer by cohort and month, including months with no sales."""
    cohort_months = (
        _aggregate_by_customer_month(sales, total("price").alias("spend"))
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy("first_month", "month")
        .agg(
            F.count("*").alias("customers"),
            F.coalesce(total("spend"), F.lit(0.0)).alias("gmv"),
        )
    )
    running_window = cumulative_window("month", within=["first_month"])
    return (
        fill_gaps(cohort_months, "month", within=["first_month"])
        .select(
            _cohort_label(),
            _month_index(),
            F.first("customers").over(running_window).alias("cohort_size"),
            "gmv",
            total("gmv", running_window).alias("cumulative_gmv"),
        )
        .withColumn(
            "value_per_customer", F.col("cumulative_gmv") / F.col("cohort_size")
        )
    )


def cohort_composition(sales: DataFrame, customers: DataFrame) -> DataFrame:
    """Compute each cohort's first-month online share, membership and subscription rates, and average age."""
    online_items = item_count(sales, F.col("sales_channel_id") == ONLINE).alias(
        "online_items"
    )
    first_months = (
        _aggregate_by_customer_month(
            sales, item_count(sales).alias("items"), online_items
        )
        .groupBy("customer_id")
        .agg(
            F.min("month").alias("first_month"),
            F.min_by("items", "month").alias("items"),
            F.min_by("online_items", "month").alias("online_items"),
        )
    )
    profiles = customers.select(
        "customer_id",
        is_member().alias("member"),
        is_subscribed().alias("subscribed"),
        "age",
    )
    matched_count = F.count("member")
    return (
        first_months.join(profiles, "customer_id", "left")
        .groupBy("first_month")
        .agg(
            _cohort_label(),
            F.count("*").alias("cohort_size"),
            percent(F.sum("online_items"), F.sum("items")).alias("online_pct"),
            matched_count.alias("listed"),
            percent(F.count_if("member"), matched_count).alias("member_pct"),
            percent(F.count_if("subscribed"), matched_count).alias("subscribed_pct"),
            F.avg("age").alias("avg_age"),
        )
        .drop("first_month")
    )


def retention_curve(retention: DataFrame) -> DataFrame:
    """Compute the unweighted mean of `cohort_retention` rates by months since the first purchase."""
    return retention.groupBy("month_index").agg(
        F.count("*").alias("cohorts"), _avg_retention_rate()
    )


def mature_cohort_ranking(retention: DataFrame, min_months: int = 12) -> DataFrame:
    """Rank cohorts by mean retention, excluding those under `min_months` old, which have not had time to churn."""
    cohorts = retention.groupBy("cohort_ym").agg(
        F.count("*").alias("cells"),
        _avg_retention_rate(),
        F.max("month_index").alias("last_index"),
    )
    cohort_month = month_number(F.col("cohort_ym").cast("date"))
    latest_month = F.max(cohort_month + F.col("last_index")).over(Window.partitionBy())
    rank = F.rank().over(Window.orderBy(F.desc("avg_retention")))
    return (
        cohorts.withColumn("observed_months", latest_month - cohort_month)
        .where(F.col("observed_months") >= min_months)
        .select("cohort_ym", "cells", "avg_retention", rank.alias("retention_rank"))
    )


def _aggregate_by_customer_month(sales: DataFrame, *aggregates: Column) -> DataFrame:
    return (
        purchases(sales)
        .groupBy("customer_id", month_number("t_dat").alias("month"))
        .agg(*aggregates)
    )


def _format_month(month_column: str) -> Column:
    return month_label(month_number_to_date(month_column))


def _cohort_label() -> Column:
    return _format_month("first_month").alias("cohort_ym")


def _month_index() -> Column:
    return (F.col("month") - F.col("first_month")).alias("month_index")


def _avg_retention_rate() -> Column:
    return exact_ratio(total("retention_rate"), F.count("retention_rate")).alias(
        "avg_retention"
    )
