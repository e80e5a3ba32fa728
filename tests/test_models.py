"""Test that models beat baselines on held-out sales, avoid data leakage, and recover known effects in synthetic data."""

import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests import samples
from tests.support import assert_same_rows, sorted_rows, run_sql
from tillroll.functions.dates import Period, add_months
from tillroll.models import (
    clusters,
    customer_outlook,
    demand,
    newsletter_effect,
    newsletter_trial,
    next_category,
)
from tillroll.queries import predictions, segments
from tillroll.queries.calendar import BACKTEST_CUTOFF, FORECAST_MONTHS
from tillroll.queries.predictions import (
    GROUP_ITEMS_SQL,
    GROUP_PURCHASES_SQL,
    OUTCOMES_SQL,
)
from tillroll.session import run_concurrently
from tillroll.sources.exports import SALES, Exports
from tillroll.sources.parquet import create_literal_df


@pytest.fixture
def on_all_exports(spark, large_folder, awkward_folder, empty_folder):
    """Provide a function that runs a check on large, edge-case and empty exports and returns the first result."""
    return lambda check: run_concurrently(
        spark, check, [large_folder, awkward_folder, empty_folder]
    )[0]


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_churn_model_beats_recency_and_base_rate_baselines(spark, on_all_exports):
    def predict_and_validate(folder: str) -> pd.DataFrame:
        result = predictions.churn_prediction(spark, folder).toArrow()
        observed_columns = ["customer_id", "recency_days", "churned"]
        assert_same_rows(
            result.select(observed_columns),
            run_sql(OUTCOMES_SQL, folder).select(observed_columns),
        )
        assert result.to_pandas().churn_probability.between(0, 1).all()
        return result.to_pandas()

    customers = on_all_exports(predict_and_validate)
    probability = customers.churn_probability
    churned = customers.churned
    assert roc_auc(probability, churned) > roc_auc(customers.recency_days, churned)
    assert ((probability - churned) ** 2).mean() < 0.75 * churned.var(ddof=0)


@pytest.mark.parametrize("hot_day", [date(2019, 11, 29), date(2020, 5, 15)])
def test_churn_model_stays_calibrated_under_date_and_customer_skew(
    spark, large_folder, hot_day
):
    hot_keys = {"t_dat": hot_day, "customer_id": "walk-in"}
    skewed_df = Exports(spark, large_folder).sales.withColumns(
        {
            name: F.when(F.rand(seed) < 1 / 3, hot_keys[name]).otherwise(F.col(name))
            for seed, name in zip((0, 99), hot_keys)
        }
    )
    customers = (
        customer_outlook.predict_churn(skewed_df, BACKTEST_CUTOFF).toArrow().to_pandas()
    )
    probability = customers.churn_probability
    churned = customers.churned
    assert roc_auc(probability, churned) > roc_auc(customers.recency_days, churned)
    assert ((probability - churned) ** 2).mean() < 0.75 * churned.var(ddof=0)


def test_spend_model_beats_previous_spend_baseline(spark, on_all_exports):
    def predict_and_validate(folder: str) -> pd.DataFrame:
        result = predictions.customer_spend_prediction(spark, folder).toArrow()
        observed_columns = ["customer_id", "previous_spend", "actual_spend"]
        assert_same_rows(
            result.select(observed_columns),
            run_sql(OUTCOMES_SQL, folder).select(observed_columns),
        )
        assert (
            result.to_pandas()
            .predicted_spend.between(0, np.inf, inclusive="left")
            .all()
        )
        return result.to_pandas().set_index("customer_id")

    sqrt_spend = np.sqrt(on_all_exports(predict_and_validate).clip(lower=0))
    errors = (sqrt_spend.sub(sqrt_spend.actual_spend, axis="index") ** 2).mean()
    assert errors.predicted_spend < 0.9 * errors.previous_spend


def test_recommendations_beat_top_three_popularity_baseline(spark, on_all_exports):
    def validate_and_count_hits(folder: str) -> tuple[int, int]:
        recommendations = (
            predictions.next_category_prediction(spark, folder).toArrow().to_pandas()
        )
        purchases = run_sql(GROUP_PURCHASES_SQL, folder).to_pandas()
        train = purchases[~purchases.is_later]
        holdout = purchases[
            purchases.is_later & purchases.customer_id.isin(train.customer_id)
        ]
        expected_ranks = [
            (customer_id, rank)
            for customer_id in set(train.customer_id)
            for rank in (1, 2, 3)
        ]
        assert sorted(
            zip(recommendations.customer_id, recommendations.place)
        ) == sorted(expected_ranks)
        assert not recommendations.duplicated(["customer_id", "product_group"]).any()
        assert set(recommendations.product_group) <= set(train.product_group)
        top_groups = train.groupby("product_group")["items"].sum().nlargest(3).index
        return (
            len(recommendations.merge(holdout)),
            holdout.product_group.isin(top_groups).sum(),
        )

    model_hits, baseline_hits = on_all_exports(validate_and_count_hits)
    assert model_hits > 1.02 * baseline_hits


def test_recommendation_count_is_capped_by_available_groups(shop):
    recommendations_df = next_category.next_category_prediction(
        shop.sales, shop.articles, date(2019, 12, 31)
    )
    assert [row[:2] for row in sorted_rows(recommendations_df)] == [
        (name, i) for name in ("ann", "bob", "cem") for i in (1, 2)
    ]


def test_demand_forecast_beats_prior_year_monthly_average(spark, on_all_exports):
    def predict_and_validate(folder: str) -> pd.DataFrame:
        result = predictions.category_demand_forecast(spark, folder).toArrow()
        assert_same_rows(
            result.drop_columns("forecast_items"), run_sql(GROUP_ITEMS_SQL, folder)
        )
        assert (
            result.to_pandas().forecast_items.between(0, np.inf, inclusive="left").all()
        )
        return result.to_pandas()

    forecasts = on_all_exports(predict_and_validate)
    errors = (
        forecasts[["forecast_items", "baseline_items"]]
        .sub(forecasts.actual_items, axis="index")
        .abs()
        .sum()
    )
    assert errors.forecast_items < 0.7 * errors.baseline_items


@pytest.mark.parametrize(
    "predict, last_known_day",
    [
        (
            lambda sales_df, _: customer_outlook.predict_churn(
                sales_df, BACKTEST_CUTOFF
            ),
            BACKTEST_CUTOFF,
        ),
        (
            lambda sales_df, _: customer_outlook.predict_spend(
                sales_df, BACKTEST_CUTOFF
            ),
            BACKTEST_CUTOFF,
        ),
        (
            lambda *tables: next_category.next_category_prediction(
                *tables, BACKTEST_CUTOFF
            ),
            BACKTEST_CUTOFF,
        ),
        (
            lambda *tables: demand.category_demand_forecast(*tables, FORECAST_MONTHS),
            date(2020, 5, 31),
        ),
    ],
    ids=["churn", "spend", "next category", "demand"],
)
def test_future_sales_do_not_leak_into_predictions(
    spark, awkward_folder, predict, last_known_day
):
    def collect_predictions(sales_df: DataFrame) -> list[tuple]:
        return sorted_rows(
            predict(sales_df, exports.articles).drop(
                "churned", "actual_spend", "actual_items"
            )
        )

    exports = Exports(spark, awkward_folder)
    inputs = [exports.sales, exports.sales.where(F.col("t_dat") <= last_known_day)]
    with_future, without_future = run_concurrently(spark, collect_predictions, inputs)
    assert with_future
    assert_same_rows(with_future, without_future, tolerance=1e-6)


@pytest.mark.parametrize("copies", [1, 3], ids=["24,000 buyers", "72,000 buyers"])
def test_clusters_converge_with_lower_inertia_than_rfm_segments(
    spark, large_folder, tmp_path, copies
):
    replicated_df = (
        Exports(spark, large_folder)
        .raw(SALES)
        .withColumn("copy", F.explode(F.lit(list(range(copies)))))
    )
    column_overrides = {
        "customer_id": F.concat("customer_id", "copy"),
        "price": F.col("price") * (1 + F.col("copy") / 7),
    }
    replicated_df.withColumns(column_overrides).drop("copy").write.parquet(
        Exports(spark, str(tmp_path)).path(SALES)
    )
    customers = predictions.rfm_clusters(spark, str(tmp_path)).toArrow().to_pandas()
    non_null_rfm = run_sql(segments.RFM_SQL, str(tmp_path)).to_pandas().dropna()
    customers = customers.merge(non_null_rfm, validate="one_to_one")
    assert len(customers) == len(non_null_rfm) > 20_000 * copies
    assert list(customers.groupby("cluster").monetary.mean().sort_values().index) == [
        1,
        2,
        3,
        4,
    ]

    features = [
        customers.recency_days,
        np.log(customers.frequency),
        np.log(customers.monetary.clip(lower=0) + 0.01),
    ]
    points = pd.concat(
        [(feature - feature.mean()) / feature.std(ddof=0) for feature in features],
        axis="columns",
    )
    centroids = points.groupby(customers.cluster).mean().to_numpy()
    nearest_cluster = ((points.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert (nearest_cluster == customers.cluster).mean() > 0.99

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(customers.cluster) < 0.85 * compute_inertia(
        customers.segment
    )


@pytest.mark.parametrize("kinds", [0, 1, 3, 4])
def test_cluster_count_is_capped_by_distinct_feature_vectors(spark, kinds):
    rows = [
        (f"{profile}-{i}", 5, 1, float(profile))
        for profile in range(1, kinds + 1)
        for i in range(profile**3)
    ]
    schema = "customer_id string, recency_days int, frequency bigint, monetary double"
    clustered_df = clusters.rfm_clusters(
        create_literal_df(spark, [*rows, ("unpriced", 1, 1, None)], schema)
    )
    assert_same_rows(clustered_df, [(*row, int(row[-1])) for row in rows])


def test_clustering_raises_if_fit_does_not_converge(spark, sample_folder, monkeypatch):
    monkeypatch.setattr(clusters, "MAX_STEPS", 2)
    monkeypatch.setattr(clusters, "MAX_ATTEMPTS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        predictions.rfm_clusters(spark, sample_folder)


def test_shock_impact_recovers_known_drop_and_ignores_data_gap(spark):
    shock, rows = Period(date(2020, 3, 1), 2), []
    for month in (add_months(date(2018, 1, 1), offset) for offset in range(30)):
        baseline_items = (10 + month.month) * 2 ** (month.year - 2018)
        in_shock = month in (date(2020, 3, 1), date(2020, 4, 1))
        rows += [(month, "ann", 1, 1.0, 2)] * (
            baseline_items * 3 // 4 if in_shock else baseline_items
        )
        rows += [(month, "ann", 1, 1.0, 1)] * (
            0 if month == date(2020, 4, 1) else baseline_items
        )
    impact_df = demand.demand_shock_impact(
        samples.make_sales_df(spark, rows),
        samples.make_articles_df(spark, [(1, "Tops")]),
        shock,
    )
    assert_same_rows(
        impact_df.select("channel", "months_compared", "lost_gmv", "lost_pct"),
        [(1, 1, 0.0, 0.0), (2, 2, 27.0, 25.0)],
    )


def test_matching_removes_selection_bias_and_recovers_known_effect(spark):
    rng = random.Random(1)
    as_of = date(2020, 12, 31)
    customers = []
    sales = []
    for i in range(2000):
        is_frequent_buyer = i % 2
        is_subscribed = rng.random() < (0.8 if is_frequent_buyer else 0.2)
        customers.append((str(i), float(is_subscribed), "ACTIVE", 30))
        sales += [
            (date(2020, 1, 1) + timedelta(day), str(i), 1, 1.0, 2)
            for day in range(8 if is_frequent_buyer else 1)
        ]
        sales.append(
            (
                as_of,
                str(i),
                1,
                rng.gauss(10 + 20 * is_frequent_buyer + 3 * is_subscribed, 1),
                2,
            )
        )
    effects_df = newsletter_effect.subscription_effect(
        samples.make_sales_df(spark, sales),
        samples.make_customers_df(spark, customers),
        as_of,
    )
    spend_effects = {
        row.adjustment: row for row in effects_df.where("outcome = 'spend'").collect()
    }
    matched_effect = spend_effects["profile_and_history"]
    assert spend_effects["none"].effect > 12
    assert 2.7 < matched_effect.effect_low < 3 < matched_effect.effect_high < 3.3


def test_trial_recovers_known_effect_and_includes_non_buyers(spark):
    customers_df = samples.make_customers_df(
        spark, [(str(i), i % 5 // 4, "ACTIVE") for i in range(1000)]
    )
    arms_df = newsletter_trial.assign_arms(customers_df, "spring")
    assignments = dict(sorted_rows(arms_df))
    assert (
        len(assignments) == 800
        and 350 < list(assignments.values()).count("treatment") < 450
    )
    assert assignments != dict(
        sorted_rows(newsletter_trial.assign_arms(customers_df, "autumn"))
    )

    sales = [
        ("2020-01-05", customer_id, 1, 2.0, 1)
        for customer_id, arm in assignments.items()
        if arm == "treatment"
    ] * 2
    readout_df = newsletter_trial.trial_readout(
        samples.make_sales_df(spark, sales), arms_df, Period(date(2020, 1, 1), 1)
    )
    assert sorted_rows(readout_df.select("outcome", "effect")) == [
        ("purchased", 1.0),
        ("spend", 4.0),
        ("visits", 1.0),
    ]


@pytest.mark.parametrize(
    "query, estimate",
    [
        (predictions.demand_shock_impact, "lost"),
        (predictions.subscription_causal_effect, "effect"),
    ],
)
def test_interval_bounds_are_ordered_on_all_exports(
    spark, on_all_exports, query, estimate
):
    def validate_intervals(folder: str) -> pd.DataFrame:
        bounds = (
            query(spark, folder)
            .toArrow()
            .to_pandas()[[f"{estimate}_low", f"{estimate}_high"]]
            .dropna()
        )
        assert (bounds[f"{estimate}_low"] <= bounds[f"{estimate}_high"]).all()
        return bounds

    assert len(on_all_exports(validate_intervals)) > 0
