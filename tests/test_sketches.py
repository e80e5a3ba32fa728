"""Test that approximate queries stay within their stated error bounds."""

import math

import numpy as np
import pytest

from tests.support import assert_same_rows, sorted_rows, run_sql
from tillroll.operators.rfm import MEASURES
from tillroll.operators.sketches import approx_top_articles
from tillroll.queries import categories, sales, segments


@pytest.fixture(params=["large_folder", "awkward_folder", "empty_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_top_articles(estimates, exact) -> None:
    estimates_by_key = {
        (month, article): counts for month, article, *counts in sorted_rows(estimates)
    }
    for month, article, items, month_items in sorted_rows(exact):
        if (month, article) in estimates_by_key:
            estimate, total = estimates_by_key.pop((month, article))
            assert (
                total == month_items
                and items >= 0.001 * total
                and abs(estimate - items) <= 0.0005 * total
            )
        else:
            assert items < 0.002 * month_items
    assert not estimates_by_key


def test_buyer_estimates_are_within_tolerance_and_item_counts_are_exact(spark, folder):
    estimates = sorted_rows(sales.approx_buyers_rollup(spark, folder))
    exact = sorted_rows(run_sql(sales.EXACT_BUYERS_SQL, folder))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact]
    assert [row[3] for row in estimates] == [
        pytest.approx(row[3], rel=0.03, abs=1) for row in exact
    ]


def test_approx_top_articles_finds_all_heavy_hitters(spark, folder):
    exact = run_sql(categories.EXACT_ARTICLE_ITEMS_SQL, folder)
    assert_top_articles(categories.approx_top_articles(spark, folder), exact)


def test_heavy_hitters_are_found_when_long_tail_exceeds_sketch_capacity(spark):
    # One article accounts for a third of the rows and 100 more for 0.2% each; all other articles appear once.
    id_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 1500 < 450 THEN -2 - (id % 1500) * 2 div 9 ELSE id END"
    df = spark.range(150_000, numPartitions=5).selectExpr(
        "DATE '2020-01-01' AS t_dat", f"{id_expr} AS article_id"
    )
    exact = df.groupBy("t_dat", "article_id").count().selectExpr("*", "150000")
    assert_top_articles(approx_top_articles(df), exact)


def test_error_must_be_less_than_min_share(shop):
    with pytest.raises(ValueError):
        approx_top_articles(shop.sales, min_share=0.01, error=0.01)


def test_approx_rfm_scores_differ_only_near_quartile_boundaries(spark, folder):
    scored = segments.approx_rfm(spark, folder).toArrow()
    assert_same_rows(
        scored.select(["customer_id", *MEASURES]),
        run_sql(segments.RFM_BASE_SQL, folder),
    )
    customers = scored.to_pandas().assign(r_score=lambda pdf: 5 - pdf.r_score)
    for measure in MEASURES if len(customers) else ():
        non_null = customers.dropna(subset=measure).sort_values(measure)
        values, scores = non_null[measure].to_numpy(), non_null[f"{measure[0]}_score"]
        for offset, to_index, within_bound in (
            (0.005, math.ceil, scores.ge),
            (-0.005, math.floor, scores.le),
        ):
            cutoffs = [
                values[to_index((quantile + offset) * (len(values) - 1))]
                for quantile in (0.25, 0.5, 0.75)
            ]
            assert within_bound(1 + np.searchsorted(cutoffs, values)).all()
        assert scores.is_monotonic_increasing
