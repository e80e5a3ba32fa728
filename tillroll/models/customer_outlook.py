"""Customer churn and spend prediction.

Both models are trained on point-in-time customer snapshots at earlier cutoffs, whose horizons are fully observed in
the history, and then score the current snapshot. Sales after the cutoff affect only the outcome columns, which are
included for backtesting.
"""

import math
from collections.abc import Sequence
from datetime import date, timedelta
from statistics import median

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import purchases
from tillroll.sources.workspace import materialize

HORIZON_DAYS = 90

# Default number of past horizons to train on. Using more than one keeps a single atypical season from dominating.
TRAINING_HORIZONS = 2

# A day with more than this multiple of the median daily item count is an outlier, such as a backlog booked at once.
OUTLIER_DAY_FACTOR = 20

# Exponential decay half-lives, in days, for the short-term and long-term customer activity features.
HALF_LIVES = (60, 240)

# A small ridge penalty keeps the fit well defined under collinearity or perfect separation.
RIDGE_PENALTY = 1e-5


def find_outlier_days(sales: DataFrame, cutoff: date) -> list[date]:
    """Return the days through `cutoff` with more than `OUTLIER_DAY_FACTOR` times the median daily item count.

    The data collected to the driver is bounded at one row per calendar day.
    """
    items_by_day = dict(
        sales.where(F.col("t_dat") <= cutoff).groupBy("t_dat").count().collect()
    )
    median_items = median(items_by_day.values()) if items_by_day else 0
    return sorted(
        day
        for day, item_count in items_by_day.items()
        if item_count > OUTLIER_DAY_FACTOR * median_items
    )


def customer_snapshots(
    sales: DataFrame,
    cutoffs: Sequence[date],
    horizon_days: int,
    ignored_days: Sequence[date] = (),
) -> DataFrame:
    """Build features and the outcomes `next_visits` and `next_spend` for each `cutoff` and customer seen by then.

    Purchases on `ignored_days` count only toward `last_seen_days` and `previous_spend`.
    """
    visits = (
        purchases(sales)
        .where(F.col("t_dat") <= max(cutoffs) + timedelta(horizon_days))
        .groupBy("customer_id", "t_dat")
        .agg(F.sum("price").alias("spend"))
        # Repartition before the explode so each visit is shuffled once rather than once per cutoff. Skew is not a
        # concern, because a customer has at most one visit per day.
        .repartition("customer_id")
    )
    days_ago = F.col("days_ago")
    spend = F.col("spend")
    is_included = ~F.col("t_dat").isin(list(ignored_days))
    is_past = is_included & (days_ago >= 0)
    is_in_horizon = is_included & days_ago.between(-horizon_days, -1)

    def sum_if(condition: Column, value: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, value)), F.lit(0.0))

    def sum_with_decay(value: Column | int, half_life: int) -> Column:
        return sum_if(is_past, F.exp(days_ago * (math.log(0.5) / half_life)) * value)

    return (
        visits.withColumn("cutoff", F.explode(F.lit(list(cutoffs))))
        .withColumn("days_ago", F.datediff("cutoff", "t_dat"))
        .groupBy("customer_id", "cutoff")
        .agg(
            F.min(F.when(is_past, days_ago)).alias("recency_days"),
            F.min(F.when(days_ago >= 0, days_ago)).alias("last_seen_days"),
            F.max(F.when(is_past, days_ago)).alias("tenure_days"),
            F.count_if(is_past).alias("visits"),
            sum_if(is_past, spend).alias("spend"),
            sum_if(days_ago.between(0, horizon_days - 1), spend).alias(
                "previous_spend"
            ),
            *(
                sum_with_decay(1, half_life).alias(f"visits_{half_life}")
                for half_life in HALF_LIVES
            ),
            *(
                sum_with_decay(spend, half_life).alias(f"spend_{half_life}")
                for half_life in HALF_LIVES
            ),
            F.count_if(is_in_horizon).alias("next_visits"),
            sum_if(is_in_horizon, spend).alias("next_spend"),
        )
        .where(F.isnotnull("last_seen_days"))
    )


def predict_churn(
    sales: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    training_horizons: int = TRAINING_HORIZONS,
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the horizon after `cutoff`, by logistic regression.

    The latest historical horizon is held out to calibrate the model trained on the `training_horizons` before it.
    Purchases on outlier days (see `find_outlier_days`) do not reflect purchase frequency, so customers with no other
    purchases get the churn rate of customers with at most one visit.

    `churned` is the observed outcome, and is valid only if `sales` covers the full horizon.
    """
    outlier_days = find_outlier_days(sales, cutoff)
    training_set, scoring_set = _build_training_and_scoring_sets(
        sales, cutoff, horizon_days, training_horizons + 1, outlier_days
    )
    churned = F.col("next_visits") == 0
    features = [
        F.log1p("recency_days"),
        F.log1p("tenure_days"),
        F.log("visits"),
        F.log(_visit_rate()),
        F.log1p(_missed_visits()),
        _alive_score(),
        *(F.log(F.col(f"visits_{half_life}") + 0.01) for half_life in HALF_LIVES),
    ]
    label = churned.cast("double")
    has_visits = F.col("visits") > 0
    is_held_out = F.col("cutoff") == cutoff - timedelta(horizon_days)
    raw_log_odds = _fit_linear_predictor(
        training_set.where(has_visits & ~is_held_out),
        features,
        label,
        family="binomial",
    )
    calibration_features = features if raw_log_odds is None else [raw_log_odds]
    log_odds = _fit_linear_predictor(
        training_set.where(has_visits & is_held_out),
        calibration_features,
        label,
        family="binomial",
    )
    # If no model can be fitted, assume visits follow a Poisson process at the customer's own rate.
    probability = (
        F.exp(-_visit_rate() * horizon_days)
        if log_odds is None
        else 1 / (1 + F.exp(-log_odds))
    )
    cold_start_rate = (
        training_set.where("visits <= 1")
        .agg((F.count_if(churned) + 1) / (F.count("*") + 2))
        .scalar()
    )
    return scoring_set.select(
        "customer_id",
        F.col("last_seen_days").alias("recency_days"),
        churned.alias("churned"),
        F.when(has_visits, probability)
        .otherwise(cold_start_rate)
        .alias("churn_probability"),
    )


def predict_spend(
    sales: DataFrame,
    cutoff: date,
    horizon_days: int = HORIZON_DAYS,
    training_horizons: int = TRAINING_HORIZONS,
) -> DataFrame:
    """Predict each customer's spend in the horizon after `cutoff`, training on the preceding `training_horizons`.

    The regression is fitted on the square-root scale, so the many low spenders influence it as much as the few high
    spenders. It therefore predicts a customer's typical spend, and the predictions sum to less than expected revenue.
    """
    training_set, scoring_set = _build_training_and_scoring_sets(
        sales, cutoff, horizon_days, training_horizons
    )
    sqrt_baseline = _safe_sqrt(
        F.col("spend") / F.col("visits") * _visit_rate() * horizon_days
    )
    features = [
        sqrt_baseline,
        sqrt_baseline * _alive_score(),
        _alive_score(),
        _safe_sqrt(F.col("previous_spend")),
        *(
            _safe_sqrt(F.col(f"{measure}_{half_life}"))
            for measure in ("visits", "spend")
            for half_life in HALF_LIVES
        ),
        F.log1p("recency_days"),
        F.log1p("tenure_days"),
    ]
    sqrt_prediction = _fit_linear_predictor(
        training_set, features, _safe_sqrt(F.col("next_spend")), family="gaussian"
    )
    prediction = F.pow(
        F.greatest(
            sqrt_baseline if sqrt_prediction is None else sqrt_prediction, F.lit(0.0)
        ),
        2,
    )
    return scoring_set.select(
        "customer_id",
        "previous_spend",
        F.col("next_spend").alias("actual_spend"),
        prediction.alias("predicted_spend"),
    )


def _build_training_and_scoring_sets(
    sales: DataFrame,
    cutoff: date,
    horizon_days: int,
    num_horizons: int,
    ignored_days: Sequence[date] = (),
) -> tuple[DataFrame, DataFrame]:
    cutoffs = [
        cutoff - timedelta(horizon_days * lag) for lag in range(num_horizons + 1)
    ]
    snapshots = materialize(
        customer_snapshots(sales, cutoffs, horizon_days, ignored_days),
        "customer-snapshots",
    )
    return snapshots.where(F.col("cutoff") < cutoff), snapshots.where(
        F.col("cutoff") == cutoff
    )


def _fit_linear_predictor(
    examples: DataFrame, features: Sequence[Column], label: Column, family: str
) -> Column | None:
    """Fit a GLM and return its linear predictor as a column, or `None` if there are fewer than two distinct labels."""
    training_set = examples.select(
        array_to_vector(F.array(*features)).alias("features"), label.alias("label")
    )
    min_label, max_label = training_set.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return None
    training_set.persist()
    try:
        model = GeneralizedLinearRegression(
            family=family, regParam=RIDGE_PENALTY, tol=1e-3
        ).fit(training_set)
    finally:
        training_set.unpersist()
    return (
        sum(
            feature * float(weight)
            for feature, weight in zip(features, model.coefficients)
        )
        + model.intercept
    )


def _visit_rate() -> Column:
    """Return visits per day between the first and last purchase, smoothed so that a single visit gives a low rate."""
    return F.col("visits") / (
        F.col("tenure_days") - F.col("recency_days") + HORIZON_DAYS
    )


def _missed_visits() -> Column:
    """Return the expected number of visits since the customer's last one, at their historical visit rate."""
    return _visit_rate() * F.col("recency_days")


def _alive_score() -> Column:
    """Return a score near 1 while a customer's inactivity is typical, decaying toward 0 after a few missed visits."""
    return 1 / (1 + F.pow(_missed_visits() / 3, 2))


def _safe_sqrt(amount: Column) -> Column:
    """Return the square root of an amount, or 0 for negative amounts (refunds) and non-finite values."""
    return F.when((amount > 0) & (amount < float("inf")), F.sqrt(amount)).otherwise(0.0)
