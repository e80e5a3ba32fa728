"""Estimate the newsletter's effect on club members' purchases, using coarsened exact matching.

Subscribers are self-selected, so each is compared only with non-subscribers in the same stratum. Subscription dates
are not available, so the effect is reported under several adjustments rather than as a single estimate:

- `none` is the unadjusted difference in means.
- `profile` matches on age, tenure and primary channel. Frequent shoppers may be more likely to subscribe, so
  this tends to overstate the effect.
- `profile_and_history` also matches on purchase history. That removes most selection bias, but also any effect the
  newsletter had before the cutoff, so it tends to understate the effect.

Only a randomized experiment can determine where the true effect lies between the last two.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import labels
from tillroll.functions.amounts import percent, percent_change, total
from tillroll.models.demand import Z_95
from tillroll.operators.cleaning import item_count, purchases
from tillroll.operators.timeline import count_distinct_days

OUTCOMES = ("spend", "visits", "repurchased")

# Members are matched on their visit count over this many days before the outcome window.
LOOKBACK_DAYS = 365


def subscription_effect(
    sales: DataFrame, customers: DataFrame, as_of: date, outcome_days: int = 180
) -> DataFrame:
    """Estimate the average effect on subscribers per outcome and adjustment, over the `outcome_days` through `as_of`.

    Only members with a purchase before the outcome window are included. `matched_pct` is the percentage of subscribers
    whose stratum has a control; the estimate applies only to them.
    """
    members = _build_member_features(
        sales, customers, as_of - timedelta(outcome_days), as_of
    )
    strata = _compute_stratum_stats(members)
    is_matched = (F.col("subscribers") > 0) & (F.col("controls") > 0)
    weight = F.when(is_matched, F.col("subscribers"))

    def weighted_mean(column: str) -> Column:
        return (F.sum(weight * F.col(column)) / F.sum(weight)).alias(column)

    effect = F.col("subscriber_mean") - F.col("control_mean")
    return (
        strata.withColumn(
            "gap_variance",
            _variance_of_mean("subscriber") + _variance_of_mean("control"),
        )
        .groupBy("outcome", "adjustment")
        .agg(
            F.coalesce(F.sum(weight), F.lit(0)).alias("subscribers"),
            F.sum(F.when(is_matched, F.col("controls")).otherwise(0)).alias("controls"),
            percent(F.sum(weight), F.sum("subscribers")).alias("matched_pct"),
            weighted_mean("subscriber_mean"),
            weighted_mean("control_mean"),
            (F.sqrt(F.sum(weight**2 * F.col("gap_variance"))) / F.sum(weight)).alias(
                "std_error"
            ),
        )
        .withColumns(
            {
                "effect": effect,
                "effect_pct": percent_change("control_mean", "subscriber_mean"),
                "effect_low": effect - F.col("std_error") * Z_95,
                "effect_high": effect + F.col("std_error") * Z_95,
            }
        )
    )


def _build_member_features(
    sales: DataFrame, customers: DataFrame, cutoff: date, as_of: date
) -> DataFrame:
    """Return one row per member, with covariates as of `cutoff` and the outcomes after it."""
    days_ago = F.col("days_ago")
    is_pre_period = F.col("days_ago") >= 0
    is_online = F.col("sales_channel_id") == labels.ONLINE
    purchase_features = (
        purchases(sales)
        .where(F.col("t_dat") <= as_of)
        .withColumn("days_ago", F.datediff(F.lit(cutoff), "t_dat"))
        .groupBy("customer_id")
        .agg(
            F.max(days_ago).alias("tenure_days"),
            F.min(F.when(is_pre_period, days_ago)).alias("recency_days"),
            count_distinct_days(
                LOOKBACK_DAYS, f"days_ago BETWEEN 0 AND {LOOKBACK_DAYS - 1}"
            ).alias("earlier_visits"),
            (
                item_count(sales, is_pre_period & is_online) * 2
                > item_count(sales, is_pre_period)
            ).alias("mostly_online"),
            F.coalesce(total(F.when(~is_pre_period, F.col("price"))), F.lit(0.0)).alias(
                "spend"
            ),
            count_distinct_days((as_of - cutoff).days, "days_ago < 0")
            .cast("double")
            .alias("visits"),
            F.bool_or(~is_pre_period).cast("double").alias("repurchased"),
        )
        .where(F.col("tenure_days") >= 0)
    )
    members = customers.where(labels.is_member()).select(
        "customer_id",
        labels.is_subscribed().alias("subscribed"),
        labels.age_band().alias("age_group"),
    )
    return purchase_features.join(members, "customer_id")


def _compute_stratum_stats(members: DataFrame) -> DataFrame:
    """Compute the size, mean and variance of the subscriber and control arms per outcome, adjustment and stratum."""
    profile = [
        F.col("age_group"),
        F.floor(F.col("tenure_days") / 90),
        F.col("mostly_online"),
    ]
    history = [
        F.floor(F.log2(F.col("earlier_visits") + 1) * 2),
        F.floor(F.log2(F.col("recency_days") / 30 + 1)),
    ]
    adjustments = {
        "none": [],
        "profile": profile,
        "profile_and_history": profile + history,
    }
    assignments = (
        F.struct(
            F.lit(name).alias("adjustment"),
            F.concat_ws("|", *covariates).alias("stratum"),
        )
        for name, covariates in adjustments.items()
    )

    def aggregate_arm(name: str, is_in_arm: Column) -> list[Column]:
        value = F.when(is_in_arm, F.col("value"))
        return [
            F.count(value).alias(f"{name}s"),
            F.avg(value).alias(f"{name}_mean"),
            F.var_samp(value).alias(f"{name}_variance"),
        ]

    return (
        members.select("subscribed", *OUTCOMES, F.inline(F.array(*assignments)))
        .unpivot(
            ["subscribed", "adjustment", "stratum"], list(OUTCOMES), "outcome", "value"
        )
        .groupBy("outcome", "adjustment", "stratum")
        .agg(
            *aggregate_arm("subscriber", F.col("subscribed")),
            *aggregate_arm("control", ~F.col("subscribed")),
        )
    )


def _variance_of_mean(arm: str) -> Column:
    """Return the variance of an arm's sample mean.

    Sample variance is undefined for a single-member arm, so it is imputed with the mean variance of the other strata.
    """
    fallback_variance = F.avg(f"{arm}_variance").over(
        Window.partitionBy("outcome", "adjustment")
    )
    return F.try_divide(F.coalesce(f"{arm}_variance", fallback_variance), f"{arm}s")
