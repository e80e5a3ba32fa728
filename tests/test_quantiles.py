import numpy as np
import pytest

from tests.support import assert_same_rows, sorted_rows
from tillroll.operators import quantiles
from tillroll.sources.parquet import create_literal_df


def test_exact_quartiles_match_numpy_across_distributions(spark):
    rng = np.random.default_rng(1)
    groups = {
        "long tail": rng.lognormal(0, 3, 5001),
        "both signs": rng.normal(0, 50, 2002),
        "mostly tied": rng.choice([1.0, 1.0, 1.0, 2.0, 7.0], 3003),
        "one band": 1000 + rng.random(500),
        "extremes": np.array([-1e300, -0.0, 0.0, 5e-324, 1e300]),
        "two": np.array([1.0, 2.0]),
        None: np.array([3.0]),
    }
    rows = [
        (name, value)
        for name, values in groups.items()
        for value in [*values.tolist(), None]
    ]
    df = create_literal_df(spark, rows, "name string, amount double").repartition(5)
    assert_same_rows(
        quantiles.exact_quartiles(df, ["amount"], within=["name"]).select(
            "name", "amount.*"
        ),
        [
            (name, len(values), *np.quantile(values, [0.25, 0.5, 0.75]).tolist())
            for name, values in groups.items()
        ],
    )


def test_all_null_measure_has_zero_count(spark):
    df = create_literal_df(spark, [(1, None), (2, None)], "known int, unknown double")
    assert sorted_rows(quantiles.quartile_thresholds(df, ["known", "unknown"])) == [
        ("known", 2, 1.25, 1.5, 1.75),
        ("unknown", 0, None, None, None),
    ]


@pytest.mark.parametrize("reverse, low, high", [(False, 1, 4), (True, 4, 1)])
def test_ties_get_same_score_even_if_other_scores_are_unused(spark, reverse, low, high):
    df = create_literal_df(spark, [(1,)] * 7 + [(9,), (None,)], "visits int")
    scored_df = quantiles.quartile_score(df, "visits", reverse)
    assert sorted_rows(scored_df) == [(1, low)] * 7 + [(9, high), (None, None)]
