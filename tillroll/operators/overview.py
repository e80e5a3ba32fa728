"""Warehouse summary metrics for dashboard reconciliation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import as_column, share_of_total, total
from tillroll.functions.labels import channel_label
from tillroll.operators.categories import catalogue_sizes


def unpivot_metrics(
    df: DataFrame,
    metrics: Mapping[str, Column | str],
    label: Column | str | None = None,
) -> DataFrame:
    """Unpivot to long format, with one `(figure, label, value)` row per input row and metric."""
    row_label = F.lit(None) if label is None else as_column(label)
    metric_structs = (
        F.struct(
            F.lit(name).alias("figure"),
            row_label.cast("string").alias("label"),
            as_column(value).cast("double").alias("value"),
        )
        for name, value in metrics.items()
    )
    return df.select(F.inline(F.array(*metric_structs)))


def overall_totals(sales: DataFrame, monthly: DataFrame) -> DataFrame:
    """Return revenue and distinct buyers from the fact table and items from the monthly mart, one row per metric."""
    sales_totals = sales.agg(
        total("price").alias("gmv"), F.count_distinct("customer_id").alias("buyers")
    )
    mart_totals = monthly.agg(F.sum("items").alias("items"))
    return unpivot_metrics(
        sales_totals, {"total_gmv": "gmv", "buyers": "buyers"}
    ).unionByName(unpivot_metrics(mart_totals, {"total_items": "items"}))


def channel_share(mart: DataFrame) -> DataFrame:
    """Compute each channel's revenue and percentage of total revenue from the daily or monthly mart."""
    channel_revenue = mart.groupBy("channel").agg(total("gmv").alias("gmv"))
    return channel_revenue.select(
        "channel",
        channel_label().alias("channel_label"),
        "gmv",
        share_of_total("gmv").alias("share"),
    )


def month_coverage(monthly: DataFrame) -> DataFrame:
    """Return the first month, last month and number of distinct months with sales."""
    return monthly.agg(
        F.min("month_date").alias("first_month"),
        F.max("month_date").alias("last_month"),
        F.count_distinct("month_date").alias("months"),
    )


def first_last_months(monthly: DataFrame, num_months: int = 3) -> DataFrame:
    """Return totals across channels for the first and last `num_months` months. Overlapping months appear once."""
    rank_from_nearest_end = F.least(
        *(
            F.row_number().over(Window.orderBy(order("month_date")))
            for order in (F.asc, F.desc)
        )
    )
    return (
        monthly.where(F.col("month_date").isNotNull())
        .groupBy("month_date")
        .agg(
            total("gmv").alias("gmv"),
            F.sum("items").alias("items"),
            F.sum("customers").alias("customers"),
        )
        .withColumn("place", rank_from_nearest_end)
        .where(F.col("place") <= num_months)
        .drop("place")
    )


def retention_overview(retention: DataFrame) -> DataFrame:
    """Return the min, max and mean rate across the retention mart, including each cohort's first month."""
    return _summarize_column(retention, "retention_rate", "retention")


def repurchase_overview(monthly: DataFrame) -> DataFrame:
    """Return the min, max and mean monthly repurchase rate, using each month's unweighted mean across channels."""
    return _summarize_column(
        monthly.groupBy("month_date").agg(F.avg("repurchase_rate").alias("rate")),
        "rate",
        "repurchase",
    )


def top_groups_by_sku(articles: DataFrame, top_n: int = 8) -> DataFrame:
    """Return the `top_n` product groups with the most catalogue articles."""
    return (
        catalogue_sizes(articles)
        .orderBy(F.desc("articles"), F.asc_nulls_last("product_group"))
        .limit(top_n)
    )


def _summarize_column(df: DataFrame, column: str, prefix: str) -> DataFrame:
    return df.agg(
        F.min(column).alias(f"{prefix}_min"),
        F.max(column).alias(f"{prefix}_max"),
        F.avg(column).alias(f"{prefix}_mean"),
    )
