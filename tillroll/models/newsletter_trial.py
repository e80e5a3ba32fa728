"""Arm assignment and analysis for a randomised trial of newsletter invitations to club members.

Run over months with no invitations (an A/A test), the analysis should find no effect. `detectable_effect` is the
minimum detectable effect (MDE) for a trial of this size and duration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import total
from tillroll.functions.dates import Period
from tillroll.functions.labels import is_member, is_subscribed
from tillroll.operators.cleaning import purchases
from tillroll.operators.timeline import count_distinct_days

ARMS = ("treatment", "control")

# Minimum detectable effect, in standard errors, for a two-sided test at 5% significance and 80% power.
MDE_MULTIPLIER = 2.8


def assign_arms(customers: DataFrame, trial_name: str) -> DataFrame:
    """Assign each unsubscribed member to the treatment or control `arm` with equal probability.

    Assignment uses a hash of the trial name and customer id, so it is stable within a trial and independent
    across trials.
    """
    is_treatment = F.md5(F.concat(F.lit(f"{trial_name}:"), "customer_id")) < "8"
    arm = F.when(is_treatment, "treatment").otherwise("control")
    return customers.where(is_member() & ~is_subscribed()).select(
        "customer_id", arm.alias("arm")
    )


def trial_readout(
    sales: DataFrame, assignments: DataFrame, period: Period
) -> DataFrame:
    """Return arm sizes and means, the mean difference (`effect`) and its standard error per outcome over `period`.

    This is an intention-to-treat analysis: it includes all assigned customers, even if they never subscribed or bought.
    """
    outcomes = {
        "spend": total("price"),
        "visits": count_distinct_days(period.days),
        "purchased": F.lit(1),
    }
    buyer_outcomes = (
        purchases(sales)
        .where(period.contains("t_dat"))
        .groupBy("customer_id")
        .agg(
            *(outcome.cast("double").alias(name) for name, outcome in outcomes.items())
        )
    )

    def arm_values(arm: str) -> Column:
        return F.when(F.col("arm") == arm, F.coalesce("value", F.lit(0.0)))

    arm_stats = (
        aggregate(arm_values(arm)).alias(f"{arm}_{name}")
        for arm in ARMS
        for name, aggregate in (("size", F.count), ("mean", F.avg))
    )
    variance = sum(
        F.try_divide(F.var_samp(arm_values(arm)), F.count(arm_values(arm)))
        for arm in ARMS
    )
    return (
        assignments.join(buyer_outcomes, "customer_id", "left")
        .unpivot("arm", list(outcomes), "outcome", "value")
        .groupBy("outcome")
        .agg(*arm_stats, F.sqrt(variance).alias("std_error"))
        .withColumns(
            {
                "effect": F.col("treatment_mean") - F.col("control_mean"),
                "detectable_effect": F.col("std_error") * MDE_MULTIPLIER,
            }
        )
    )
