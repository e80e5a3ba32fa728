"""Customer acquisition, retention and churn over time.

Per-customer aggregation is done by `timeline`. Unpartitioned windows process only one row per day or month.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import as_column, percent
from tillroll.functions.dates import add_months, month_number, month_number_to_date
from tillroll.operators.cleaning import item_count, purchases
from tillroll.operators.relational import fill_gaps, cumulative_window
from tillroll.operators.sales import REPEAT_ITEMS, sale_month
from tillroll.operators.timeline import active_days, active_months


def customer_growth_accounting(sales: DataFrame) -> DataFrame:
    """Count new, retained and reactivated buyers per month, plus the previous month's buyers who lapsed."""
    monthly_counts = (
        active_months(sales)
        .groupBy("month")
        .agg(
            F.count("*").alias("active_customers"),
            F.count_if(F.col("month") == F.col("first_month")).alias("new_customers"),
            F.count_if(F.col("next_month") == F.col("month") + 1).alias("staying"),
        )
    )
    previous_active, retained = (
        F.lag(name, default=0).over(Window.orderBy("month"))
        for name in ("active_customers", "staying")
    )
    return fill_gaps(monthly_counts, "month").select(
        month_number_to_date("month").alias("month_date"),
        "active_customers",
        "new_customers",
        retained.alias("retained"),
        (F.col("active_customers") - F.col("new_customers") - retained).alias(
            "reactivated"
        ),
        (previous_active - retained).alias("lapsed"),
    )


def repurchase_by_purchase_day(sales: DataFrame) -> DataFrame:
    """Count multi-item, multi-day and multi-channel buyers per month, and compute the multi-day repurchase rate."""

    def has_multiple_values(column: str) -> Column:
        return F.min(column) < F.max(column)

    repeat_flags = {
        "multi_item": item_count(sales) >= REPEAT_ITEMS,
        "multi_day": has_multiple_values("t_dat"),
        "multi_channel": has_multiple_values("sales_channel_id"),
    }
    return (
        purchases(sales)
        .groupBy(sale_month(), "customer_id")
        .agg(*(condition.alias(name) for name, condition in repeat_flags.items()))
        .groupBy("month_date")
        .agg(
            F.count("*").alias("customers"),
            *(F.count_if(name).alias(name) for name in repeat_flags),
        )
        .withColumn(
            "day_repurchase_rate", F.round(percent("multi_day", "customers"), 2)
        )
    )


def purchase_gaps(sales: DataFrame, as_of: date) -> DataFrame:
    """Summarise days between purchases per repeat customer, flagging those whose recency exceeds their longest gap."""
    # A customer has at most one gap per day. Sorting that short list is much cheaper than `median` per group.
    return (
        _purchase_days(sales)
        .groupBy("customer_id")
        .agg(
            F.sort_array(F.collect_list("gap")).alias("gaps"),
            (F.unix_date(F.lit(as_of)) - F.max("day")).alias("recency_days"),
        )
        .where("size(gaps) > 0")
        .selectExpr(
            "customer_id",
            "size(gaps) + 1L AS purchase_days",
            "(gaps[(size(gaps) - 1) div 2] + gaps[size(gaps) div 2]) / 2 AS median_gap",
            "array_max(gaps) AS max_gap",
            "recency_days",
            "recency_days > array_max(gaps) AS overdue",
        )
    )


def time_to_second_purchase(sales: DataFrame, as_of: date) -> DataFrame:
    """Estimate the percentage of new customers who repurchase within `days` days, as a Kaplan-Meier curve.

    A naive rate would count recently acquired customers as churned, so customers are right-censored at `as_of` and
    leave the risk set (`waiting`). The result has one row per duration with at least one repurchase.
    """
    end_day = F.coalesce("next_day", F.unix_date(F.lit(as_of)))
    event_table = (
        active_days(sales.where(F.col("t_dat") <= as_of))
        .where(F.col("day") == F.col("first_day"))
        .groupBy((end_day - F.col("day")).alias("days"))
        .agg(F.count("*").alias("customers"), F.count("next_day").alias("returned"))
        .withColumn(
            "waiting", F.sum("customers").over(cumulative_window(F.desc("days")))
        )
        .where(F.col("returned") > 0)
    )
    hazard = F.col("returned") / F.col("waiting")
    survival = F.when(hazard == 1, 0.0).otherwise(
        F.exp(F.sum(F.log1p(-hazard)).over(cumulative_window("days")))
    )
    return event_table.select(
        "days", "waiting", "returned", ((1 - survival) * 100).alias("returned_pct")
    )


def rolling_active_customers(
    sales: DataFrame, spans: Sequence[int] = (1, 7, 30, 90)
) -> DataFrame:
    """Count exact distinct buyers over each trailing span of days, for every date from the first to the last purchase.

    Each purchase opens an activity interval that ends after the span or at the customer's next purchase, whichever
    is first. A customer's intervals never overlap, so the active count is cumulative starts minus cumulative ends.
    This avoids exploding each purchase into every date it covers.
    """
    if not spans or min(spans) < 1:
        raise ValueError(f"spans must be one day or longer, got {list(spans)}")
    intervals = (
        _purchase_days(sales)
        .groupBy("day", F.least("gap", F.lit(max(spans))).alias("gap"))
        .agg(F.count("*").alias("customers"))
    )
    # Span 0 ends on the purchase day itself, so it gives the interval start counts for all other spans.
    daily_counts = (
        intervals.withColumn("span", F.explode(F.lit([0, *spans])))
        .groupBy(
            F.date_from_unix_date(F.col("day") + F.least("gap", "span")).alias("date")
        )
        .agg(
            *(
                _sum_if(F.col("span") == span, "customers").alias(f"ended_{span}")
                for span in (0, *spans)
            )
        )
    )
    starts = F.col("ended_0")
    active = {
        f"active_{span}d": F.sum(starts - F.col(f"ended_{span}")).over(
            cumulative_window("date")
        )
        for span in spans
    }
    last_purchase = F.max(F.when(starts > 0, F.col("date"))).over(Window.partitionBy())
    return (
        fill_gaps(daily_counts, "date")
        .withColumns({**active, "last_purchase": last_purchase})
        .where(F.col("date") <= F.col("last_purchase"))
        .select("date", *active)
    )


def active_customer_projection(
    sales: DataFrame,
    last_full_month: date,
    horizon_months: int = 12,
    dormant_after: int = 6,
) -> DataFrame:
    """Project how many existing customers will be active or dormant in each future month, using a Markov chain.

    A customer's state is the number of months since they were last active, capped at `dormant_after`. Each month,
    customers transition to state 0 at their state's observed return rate, and the rest advance one state.
    """
    history = sales.where(F.col("t_dat") < add_months(last_full_month, 1))
    # An interval runs from one active month to the next, or to the end of the history.
    intervals = active_months(history).select(
        (
            F.coalesce("next_month", month_number(F.lit(last_full_month)))
            - F.col("month")
        ).alias("length"),
        F.col("next_month").isNotNull().alias("returned"),
    )
    length = F.col("length")
    returned = F.col("returned")
    dormant_state = F.lit(dormant_after)

    def return_rate(state: int) -> Column:
        months_in_state = _sum_if(
            length > state, length - state if state == dormant_after else F.lit(1)
        )
        return_count = F.count_if(
            returned & (F.least(length - 1, dormant_state) == state)
        )
        return F.coalesce(F.try_divide(return_count, months_in_state), F.lit(0.0))

    def initial_count(state: int) -> Column:
        return F.count_if(~returned & (F.least(length, dormant_state) == state)).cast(
            "double"
        )

    def advance_one_month(state_counts: Column, _: Column) -> Column:
        returning = F.zip_with(state_counts, "rates", lambda count, rate: count * rate)
        inactive = F.zip_with(
            state_counts, "rates", lambda count, rate: count * (1 - rate)
        )
        return F.concat(
            F.array(F.aggregate(returning, F.lit(0.0), lambda acc, count: acc + count)),
            F.slice(inactive, 1, dormant_after - 1),
            F.array(inactive[dormant_after - 1] + inactive[dormant_after]),
        )

    states = range(dormant_after + 1)
    return (
        intervals.agg(
            F.array(*map(return_rate, states)).alias("rates"),
            F.array(*map(initial_count, states)).alias("now"),
        )
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon_months))))
        .withColumn(
            "then", F.aggregate(F.sequence(F.lit(1), "ahead"), "now", advance_one_month)
        )
        .select(
            F.add_months(F.lit(add_months(last_full_month, 0)), F.col("ahead")).alias(
                "month_date"
            ),
            F.col("then")[0].alias("expected_active"),
            F.col("then")[dormant_after].alias("expected_dormant"),
        )
    )


def _purchase_days(sales: DataFrame) -> DataFrame:
    """Return each customer's purchase days, with the `gap` in days to the next one."""
    return active_days(sales).withColumn("gap", F.col("next_day") - F.col("day"))


def _sum_if(condition: Column, value: Column | str) -> Column:
    return F.sum(F.when(condition, as_column(value)).otherwise(0))
