"""Trends and comparisons over the sales marts. `monthly` has one row per `month_date` and `channel`."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import percent, percent_change, total
from tillroll.functions.dates import Period, month_number, month_number_to_date
from tillroll.operators.relational import fill_gaps


def items_per_customer(monthly: DataFrame) -> DataFrame:
    """Compute items, customers and their ratio per month. A customer who used two channels is counted twice."""
    return (
        monthly.groupBy("month_date")
        .agg(F.sum("items").alias("items"), F.sum("customers").alias("customers"))
        .withColumn("items_per_customer", F.try_divide("items", "customers"))
    )


def peak_months(monthly: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` months by revenue, breaking ties by the earlier month."""
    return (
        _month_totals(monthly)
        .where(F.col("gmv").isNotNull())
        .withColumn(
            "place", F.row_number().over(Window.orderBy(F.desc("gmv"), "month_date"))
        )
        .where(F.col("place") <= top_n)
    )


def monthly_yoy(monthly: DataFrame) -> DataFrame:
    """Compute the year-over-year revenue change for each month. Missing months do not shift the comparison."""
    prior_year_window = Window.orderBy(month_number("month_date")).rangeBetween(
        -12, -12
    )
    return (
        _month_totals(monthly)
        .withColumn("prior_gmv", F.first("gmv").over(prior_year_window))
        .withColumn("yoy_pct", percent_change("prior_gmv", "gmv"))
    )


def period_comparison(
    monthly: DataFrame, base: Period, current: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the revenue of two periods and the percentage change between them, overall or per group."""
    in_base = base.contains("month_date")
    in_current = current.contains("month_date")
    return (
        monthly.where(in_base | in_current)
        .groupBy(*by)
        .agg(
            total(F.when(in_base, F.col("gmv"))).alias("base_gmv"),
            total(F.when(in_current, F.col("gmv"))).alias("current_gmv"),
        )
        .withColumn("change_pct", percent_change("base_gmv", "current_gmv"))
    )


def channel_growth(monthly: DataFrame, start: date) -> DataFrame:
    """Compare each channel's revenue in the twelve months from `start` with the following twelve months."""
    first_year = Period(start, 12)
    return period_comparison(
        monthly, first_year, first_year.following(), by=["channel"]
    )


def missing_periods(monthly: DataFrame, by: str = "channel") -> DataFrame:
    """Find the months in which a channel has no data, estimating their revenue as that channel's monthly mean."""
    global_window = Window.partitionBy()
    expected_months = F.sequence(
        F.min(F.array_min("months")).over(global_window),
        F.max(F.array_max("months")).over(global_window),
    )
    return (
        monthly.where(F.col("month_date").isNotNull())
        .groupBy(by)
        .agg(
            F.collect_set(month_number("month_date")).alias("months"),
            F.try_divide(total("gmv"), F.count("gmv")).alias("estimated_gmv"),
            total("gmv").alias("gmv"),
        )
        .withColumn("missing", F.array_except(expected_months, "months"))
        .where(F.col(by).isNotNull())
        .withColumn("month", F.explode("missing"))
        .select(
            month_number_to_date("month").alias("month_date"),
            by,
            "estimated_gmv",
            percent("estimated_gmv", "gmv").alias("gap_share"),
        )
    )


def daily_sales_anomalies(
    daily: DataFrame, weeks: int = 6, factor: float = 2.0, min_items: int = 20
) -> DataFrame:
    """Find days in the daily mart when a channel sold `factor` times more or less than its baseline.

    Typical causes are campaigns and outages. The baseline, `usual_items`, is the median for the same weekday within
    `weeks` weeks either side, counting days without sales as 0. Differences below `min_items` are ignored as noise.
    """
    filled_df = fill_gaps(
        daily.where(F.col("date").isNotNull()).select("channel", "date", "items"),
        "date",
        ["channel"],
    )
    weekday_window = (
        Window.partitionBy("channel", F.weekday("date"))
        .orderBy("date")
        .rowsBetween(-weeks, weeks)
    )
    items = F.col("items")
    baseline = F.col("usual_items")
    return (
        filled_df.select(
            "date",
            "channel",
            "items",
            F.percentile("items", 0.5).over(weekday_window).alias("usual_items"),
        )
        .withColumn(
            "kind",
            F.when(items >= baseline * factor, "surge").when(
                items * factor <= baseline, "drop"
            ),
        )
        .where(F.col("kind").isNotNull() & (F.abs(items - baseline) >= min_items))
    )


def _month_totals(monthly: DataFrame) -> DataFrame:
    return (
        monthly.where(F.col("month_date").isNotNull())
        .groupBy("month_date")
        .agg(total("gmv").alias("gmv"))
    )
