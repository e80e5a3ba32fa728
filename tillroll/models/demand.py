"""Baseline monthly demand, used both as a forecast and as the counterfactual for measuring a demand shock.

The baseline is seasonal naive: the same month a year earlier, scaled by the series' growth. Growth is the median of
the recent year-on-year ratios, which is robust to a single slump or campaign, and is shrunk toward the overall growth
for low-volume series. All series are fitted at once, using window functions over their monthly totals.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import percent, total
from tillroll.functions.dates import Period, month_number, month_number_to_date
from tillroll.operators.categories import article_monthly
from tillroll.operators.relational import with_category
from tillroll.operators.sales import sale_channel

MONTHS_PER_YEAR = 12

# At this many items in the past year, a series' own growth and the overall growth are weighted equally.
SHRINKAGE_PRIOR_ITEMS = 2000

# Z-score for a two-sided 95% confidence interval.
Z_95 = 1.96


def category_demand_forecast(
    sales: DataFrame,
    articles: DataFrame,
    horizon: Period,
    growth_months: int = MONTHS_PER_YEAR,
) -> DataFrame:
    """Forecast items per product group and month of `horizon`, using the growth over the last `growth_months`.

    For backtesting, `actual_items` holds the items sold and `baseline_items` the preceding year's monthly average.
    """
    series = _aggregate_monthly_series(
        article_monthly(sales), articles, ["product_group"]
    ).dropna(subset="product_group")
    return (
        forecast_baseline(series, ["product_group"], "items", horizon, growth_months)
        .where("is_horizon")
        .select(
            "product_group",
            month_number_to_date("month").alias("month_date"),
            F.coalesce("actual", F.lit(0)).alias("actual_items"),
            (F.col("past_year_items") / MONTHS_PER_YEAR).alias("baseline_items"),
            F.col("expected").alias("forecast_items"),
        )
    )


def demand_shock_impact(
    sales: DataFrame,
    articles: DataFrame,
    shock: Period,
    growth_months: int = MONTHS_PER_YEAR,
) -> DataFrame:
    """Estimate revenue lost during `shock` per channel and product group, relative to the pre-shock baseline.

    A month with no data at all for a channel is treated as missing data rather than lost demand, and is excluded. The
    confidence interval is derived from the baseline's residuals in the `growth_months` before the shock.
    """
    keys = ["channel", "product_group"]
    series = _aggregate_monthly_series(
        article_monthly(sales, sale_channel()), articles, keys
    )
    baseline = forecast_baseline(
        series, keys, "gmv", shock, growth_months, source=["channel"]
    )
    residual = F.col("expected") - F.col("actual")
    is_compared = F.col("is_horizon") & F.col("actual").isNotNull()
    pre_shock_residual = F.when(
        ~F.col("is_horizon") & F.col("year_ago").isNotNull(), residual
    )
    num_months = F.count_if(is_compared)
    # Monthly errors during the shock are independent, while the error in the growth estimate is shared by all months.
    variance = F.avg(pre_shock_residual**2) * (
        num_months + F.try_divide(num_months**2, F.count(pre_shock_residual))
    )
    lost_gmv = F.col("expected_gmv") - F.col("actual_gmv")
    return (
        baseline.groupBy(*keys)
        .agg(
            num_months.alias("months_compared"),
            total(F.when(is_compared, F.col("actual"))).alias("actual_gmv"),
            total(F.when(is_compared, F.col("expected"))).alias("expected_gmv"),
            (F.sqrt(variance) * Z_95).alias("margin"),
        )
        .withColumns(
            {
                "lost_gmv": lost_gmv,
                "lost_pct": percent(lost_gmv, "expected_gmv"),
                "lost_low": lost_gmv - F.col("margin"),
                "lost_high": lost_gmv + F.col("margin"),
            }
        )
        .drop("margin")
    )


def forecast_baseline(
    series: DataFrame,
    keys: Sequence[str],
    measure: str,
    horizon: Period,
    growth_months: int = MONTHS_PER_YEAR,
    source: Sequence[str] = (),
) -> DataFrame:
    """Return the `actual`, `year_ago` and `expected` values of a measure for the horizon and the months before it.

    Growth is estimated from the year-on-year ratios of the last `growth_months`.
    `series` must contain `keys`, `month` (a `month_number`), `items` and the measure. No data from the horizon leaks
    into `expected`. A month without sales is filled with 0, but stays null if its entire `source` has no sales or the
    series had not started. If the year-ago value is null, `expected` falls back to the past year's monthly mean.
    """
    if horizon.months > MONTHS_PER_YEAR:
        raise ValueError(
            f"the course reaches at most {MONTHS_PER_YEAR} months ahead, not {horizon.months}"
        )
    month = F.col("month")
    start = month_number(F.lit(horizon.start))
    series_window = Window.partitionBy(*keys)
    is_past_year = month.between(start - MONTHS_PER_YEAR, start - 1)

    def restrict_to_past_year(value: Column) -> Column:
        return F.when(is_past_year, value)

    is_observed = (month >= F.col("first_month")) & (
        F.count("sold").over(Window.partitionBy(*source, "month")) > 0
    )
    entry = F.struct("month", F.struct("items", F.col(measure).alias("value")))
    dense_series = (
        series.groupBy(*keys)
        .agg(
            F.min("month").alias("first_month"),
            F.map_from_entries(F.collect_list(entry)).alias("by_month"),
        )
        .where(F.col("first_month") < start)
        .withColumn(
            "month",
            F.explode(
                F.sequence(
                    start - growth_months - MONTHS_PER_YEAR, start + horizon.months - 1
                )
            ),
        )
        .select(
            *keys,
            "month",
            "first_month",
            F.try_element_at("by_month", "month").alias("sold"),
        )
        .withColumn("actual", F.when(is_observed, F.coalesce("sold.value", F.lit(0))))
        .withColumn(
            "year_ago",
            F.lag("actual", MONTHS_PER_YEAR).over(series_window.orderBy("month")),
        )
    )

    def sum_comparable(column: str) -> Column:
        both_observed = F.col("actual").isNotNull() & F.col("year_ago").isNotNull()
        return F.sum(F.when(both_observed, F.col(column))).over(
            Window.partitionBy("month")
        )

    def historical_median(ratio: Column) -> Column:
        return F.percentile(F.when(month < start, ratio), 0.5).over(series_window)

    overall_growth = F.coalesce(historical_median(F.col("overall_ratio")), F.lit(1.0))
    series_growth = F.coalesce(
        historical_median(F.try_divide("actual", "year_ago")), overall_growth
    )
    past_year_items = F.coalesce(
        F.sum(restrict_to_past_year(F.col("sold.items"))).over(series_window), F.lit(0)
    )
    growth = overall_growth + (series_growth - overall_growth) * past_year_items / (
        past_year_items + SHRINKAGE_PRIOR_ITEMS
    )
    monthly_mean = F.avg(restrict_to_past_year(F.col("actual"))).over(series_window)
    return dense_series.withColumn(
        "overall_ratio",
        F.try_divide(sum_comparable("actual"), sum_comparable("year_ago")),
    ).select(
        *keys,
        "month",
        (month >= start).alias("is_horizon"),
        "actual",
        "year_ago",
        F.coalesce(F.col("year_ago") * growth, monthly_mean, F.lit(0.0)).alias(
            "expected"
        ),
        past_year_items.alias("past_year_items"),
    )


def _aggregate_monthly_series(
    article_sales: DataFrame, articles: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return (
        with_category(article_sales.where(F.col("month_date").isNotNull()), articles)
        .groupBy(*keys, month_number("month_date").alias("month"))
        .agg(F.sum("items").alias("items"), total("gmv").alias("gmv"))
    )
