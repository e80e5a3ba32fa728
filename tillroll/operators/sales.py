"""Sales by day, month and channel.

`sales` is the cleaned fact table. `gmv` (gross merchandise value) is the sum of prices and `items` the number of
rows. Null dates and unknown channels form separate groups, so item counts always reconcile with the input.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import (
    exact_ratio,
    percent,
    percent_change,
    rounded_total,
    total,
)
from tillroll.functions.dates import Period, month_start
from tillroll.functions.labels import CHANNEL_LABELS, channel_label
from tillroll.operators.bitsets import count_distinct_ids
from tillroll.operators.cleaning import item_count, purchases
from tillroll.operators.relational import with_count
from tillroll.operators.timeline import count_distinct_days

# Minimum number of items in one month and channel to count as a repeat customer.
REPEAT_ITEMS = 2

OTHER_CHANNEL = "other"


def sale_day() -> Column:
    return F.col("t_dat").alias("date")


def sale_month() -> Column:
    return month_start("t_dat").alias("month_date")


def sale_channel() -> Column:
    return F.col("sales_channel_id").alias("channel")


def daily_revenue(sales: DataFrame) -> DataFrame:
    """Compute `daily_sales` without the distinct counts, avoiding their shuffles."""
    return sales.groupBy(sale_day(), sale_channel()).agg(
        rounded_total("price").alias("gmv"),
        F.count("*").alias("items"),
        F.round(exact_ratio(total("price"), F.count("price")), 2).alias("avg_price"),
    )


def daily_sales(sales: DataFrame, visits: DataFrame | None = None) -> DataFrame:
    """Compute revenue, items, distinct customers and articles, and the mean price per day and channel.

    Customers are counted from `visits` if given: a smaller table with the same customers for each day and channel.
    """
    visits = sales if visits is None else visits
    daily = daily_revenue(sales).withColumn("day", F.unix_date("date"))
    for count_col, source_df, id_col in (
        ("customers", visits, "customer_id"),
        ("articles", sales, "article_id"),
    ):
        ids_by_day = source_df.select(
            id_col, sale_channel(), F.unix_date("t_dat").alias("day")
        )
        daily = with_count(
            daily, count_distinct_ids(ids_by_day, id_col, ["channel"], "day"), count_col
        )
    return daily.select(
        "date", "channel", "gmv", "items", "customers", "articles", "avg_price"
    )


def customer_visits(sales: DataFrame) -> DataFrame:
    """Aggregate sales to one row per customer, day and channel, with the count as `items` and the total as `price`.

    Operators that depend on neither articles nor individual prices accept this in place of `sales` and return the
    same result.
    """
    return sales.groupBy("t_dat", "customer_id", "sales_channel_id").agg(
        item_count(sales).alias("items"), total("price").alias("price")
    )


def customer_monthly(sales: DataFrame) -> DataFrame:
    """Aggregate items and unrounded spend per month, channel and customer."""
    return sales.groupBy(sale_month(), sale_channel(), "customer_id").agg(
        item_count(sales).alias("items"), total("price").alias("customer_gmv")
    )


def monthly_metrics(sales: DataFrame, repeat_items: int = REPEAT_ITEMS) -> DataFrame:
    """Compute revenue, items, customers and the repurchase rate per month and channel.

    Repeat customers are defined by item count per channel: two items in one basket qualify, but one item in each
    channel does not. All anonymous sales count as a single customer.
    """
    return (
        customer_monthly(sales)
        .groupBy("month_date", "channel")
        .agg(
            rounded_total("customer_gmv").alias("gmv"),
            F.sum("items").alias("items"),
            F.count("*").alias("customers"),
            F.count_if(F.col("items") >= repeat_items).alias("repeat_customers"),
        )
        .withColumn(
            "repurchase_rate", F.round(percent("repeat_customers", "customers"), 2)
        )
    )


def monthly_revenue(sales: DataFrame) -> DataFrame:
    """Compute only the `gmv` and `items` of `monthly_metrics`, avoiding its shuffle by customer."""
    return sales.groupBy(sale_month(), sale_channel()).agg(
        rounded_total("price").alias("gmv"), item_count(sales).alias("items")
    )


def unit_price(sales: DataFrame) -> DataFrame:
    """Compute revenue per item over all sales, as a quick check of what unit the prices are in."""
    return sales.agg(
        total("price").alias("gmv"),
        item_count(sales).alias("items"),
        F.count("price").alias("priced_items"),
    ).withColumn("unit_price", F.try_divide("gmv", "items"))


def channel_change_factors(sales: DataFrame, base: Period) -> DataFrame:
    """Decompose each channel's revenue change from `base` to the next period of the same length.

    Revenue is buyers x visits per buyer x items per visit x revenue per item, where a visit is a day on which a
    customer made a purchase. Each channel has a row for each of the four factors and one for their product.
    """
    current = base.following()
    buyer_totals = (
        purchases(sales)
        .where(Period(base.start, 2 * base.months).contains("t_dat"))
        .groupBy(
            sale_channel(), current.contains("t_dat").alias("is_current"), "customer_id"
        )
        .agg(
            count_distinct_days(max(base.days, current.days)).alias("visits"),
            item_count(sales).alias("items"),
            total("price").alias("gmv"),
        )
    )
    period_totals = buyer_totals.groupBy("channel", "is_current").agg(
        F.count("*").cast("double").alias("buyers"),
        F.sum("visits").alias("visits"),
        F.sum("items").alias("items"),
        total("gmv").alias("gmv"),
    )
    ratios = {
        "visits_per_buyer": F.col("visits") / F.col("buyers"),
        "items_per_visit": F.col("items") / F.col("visits"),
        "gmv_per_item": F.col("gmv") / F.col("items"),
    }
    return (
        period_totals.withColumns(ratios)
        .unpivot(
            ["channel", "is_current"], ["buyers", *ratios, "gmv"], "factor", "value"
        )
        .groupBy("channel", "factor")
        .agg(
            F.max(F.when(~F.col("is_current"), F.col("value"))).alias("base_value"),
            F.max(F.when(F.col("is_current"), F.col("value"))).alias("current_value"),
        )
        .withColumn("change_pct", percent_change("base_value", "current_value"))
    )


def channel_migration(sales: DataFrame, base: Period) -> DataFrame:
    """Count customers by the channels they used in `base` and in the next period, with their change in spend.

    This shows whether a channel's lost revenue moved to the other channel or left the business. Channel usage is
    `none`, or whichever of `online`, `store` and `other` apply, joined by `+`. Unknown and null channels are `other`.
    """
    current = base.following()
    in_period = {"base": base.contains("t_dat"), "current": current.contains("t_dat")}
    channel = F.coalesce(channel_label("sales_channel_id"), F.lit(OTHER_CHANNEL))
    in_channel = {
        label: channel == label for label in (*CHANNEL_LABELS.values(), OTHER_CHANNEL)
    }
    signed_price = F.when(in_period["current"], F.col("price")).otherwise(
        -F.col("price")
    )

    def collect_channels(period: str) -> Column:
        labels = (
            F.when(F.bool_or(in_period[period] & condition), label)
            for label, condition in in_channel.items()
        )
        return F.coalesce(
            F.nullif(F.concat_ws("+", *labels), F.lit("")), F.lit("none")
        ).alias(f"{period}_channels")

    return (
        purchases(sales)
        .where(Period(base.start, 2 * base.months).contains("t_dat"))
        .groupBy("customer_id")
        .agg(
            *map(collect_channels, in_period),
            *(
                total(F.when(condition, signed_price)).alias(label)
                for label, condition in in_channel.items()
            ),
        )
        .groupBy("base_channels", "current_channels")
        .agg(
            F.count("*").alias("customers"),
            *(
                F.coalesce(total(label), F.lit(0.0)).alias(f"{label}_gmv_change")
                for label in in_channel
            ),
        )
    )
