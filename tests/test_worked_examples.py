"""Test queries against hand-computed results for the 14 sales in `samples`."""

from datetime import date

import pytest

from tests import samples
from tests.support import assert_same_rows, sorted_rows
from tillroll.functions.dates import Period
from tillroll.operators import activity, articles, sales, segment_history
from tillroll.queries.catalog import discover_queries

DECEMBER = date(2019, 12, 1)
JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 1)
MARCH = date(2020, 3, 1)
NEW_YEARS_EVE = date(2019, 12, 31)

EXPECTED = {
    "win_back_tiers": [
        ("cem", NEW_YEARS_EVE, 1, 1.0, "regular"),
        ("dee", date(2020, 1, 15), 1, 1.0, "regular"),
    ],
    "spend_concentration": [
        (15, 1, 95.0, 95.0, 9500 / 149.01),
        (29, 1, 20.0, 20.0, 11500 / 149.01),
        (43, 1, 15.0, 15.0, 13000 / 149.01),
        (58, 1, 13.01, 13.01, 14301 / 149.01),
        (72, 1, 4.0, 4.0, 14701 / 149.01),
        (86, 1, 1.0, 1.0, 14801 / 149.01),
        (100, 1, 1.0, 1.0, 100.0),
    ],
    "cohort_composition": [
        ("2019-12", 3, 60.0, 3, 200 / 3, 200 / 3, 29.0),
        ("2020-01", 2, 0.0, 2, 50.0, 0.0, 18.0),
        ("2020-03", 2, 50.0, 1, 100.0, 100.0, 35.0),
    ],
    "cohort_cumulative_value": [
        ("2019-12", 0, 3, 46.0, 46.0, 46 / 3),
        ("2019-12", 1, 3, 30.0, 76.0, 76 / 3),
        ("2019-12", 2, 3, 0.0, 76.0, 76 / 3),
        ("2019-12", 3, 3, 40.0, 116.0, 116 / 3),
        ("2020-01", 0, 2, 2.01, 2.01, 1.005),
        ("2020-01", 1, 2, 0.0, 2.01, 1.005),
        ("2020-01", 2, 2, 12.0, 14.01, 7.005),
        ("2020-03", 0, 2, 19.0, 19.0, 9.5),
    ],
    "customer_growth_accounting": [
        (DECEMBER, 3, 3, 0, 0, 0),
        (JANUARY, 3, 2, 1, 0, 2),
        (FEBRUARY, 0, 0, 0, 0, 3),
        (MARCH, 5, 2, 0, 3, 0),
    ],
    "repurchase_by_purchase_day": [
        (DECEMBER, 3, 1, 1, 1, 33.33),
        (JANUARY, 3, 0, 0, 0, 0.0),
        (MARCH, 5, 1, 0, 1, 0.0),
    ],
    "age_group_profile": [
        ("25_34", 1, 65.51, 95.0, 1, 65.51),
        ("45_plus", 1, 13.79, 20.0, 2, 79.3),
        ("35_44", 1, 10.34, 15.0, 3, 89.65),
        ("18_24", 1, 8.97, 13.01, 4, 98.62),
        ("under_18", 1, 0.69, 1.0, 5, 99.31),
        ("unknown", 1, 0.69, 1.0, 6, 100.0),
    ],
    "category_seasonality": [
        ("Tops", 1, 2, 13 / 15, False),
        ("Tops", 3, 4, 1.04, True),
        ("Tops", 12, 4, 1.04, False),
        ("Swim", 1, 1, 13 / 9, True),
        ("Swim", 3, 1, 13 / 15, False),
        ("Swim", 12, 1, 13 / 15, False),
    ],
    "age_category_affinity": [
        ("under_18", "Tops", 1, 1, 1.0, 4 / 3),
        ("18_24", "Tops", 1, 1, 1.01, 2 / 3),
        ("18_24", "Swim", 1, 1, 12.0, 2.0),
        ("25_34", "Tops", 4, 1, 65.0, 16 / 15),
        ("25_34", "Swim", 1, 1, 30.0, 0.8),
        ("35_44", "Tops", 1, 1, 15.0, 4 / 3),
        ("45_plus", "Tops", 1, 1, 8.0, 2 / 3),
        ("45_plus", "Swim", 1, 1, 5.0, 2.0),
        ("unknown", "Tops", 1, 1, 1.0, 4 / 3),
    ],
    "category_cross_purchase": [("Swim", "Tops", 3, 7, 3, 1.0)],
    "top_articles_per_group": [
        (DECEMBER, "Tops", 1, 1, None, 3, 21.0, 75.0),
        (DECEMBER, "Tops", 2, 2, None, 1, 20.0, 25.0),
        (DECEMBER, "Swim", 1, 3, None, 1, 5.0, 100.0),
        (JANUARY, "Tops", 1, 1, None, 1, 1.0, 50.0),
        (JANUARY, "Tops", 2, 2, None, 1, 1.01, 50.0),
        (JANUARY, "Swim", 1, 3, None, 1, 30.0, 100.0),
        (MARCH, "Tops", 1, 1, None, 2, 12.0, 50.0),
        (MARCH, "Tops", 2, 2, None, 2, 40.0, 50.0),
        (MARCH, "Swim", 1, 3, None, 1, 12.0, 100.0),
    ],
    "article_lifecycle": [
        (
            1,
            "Tops",
            6,
            34.0,
            date(2019, 12, 30),
            date(2020, 3, 20),
            5,
            1,
            date(2019, 12, 30),
            100.0,
        ),
        (
            2,
            "Tops",
            4,
            61.01,
            NEW_YEARS_EVE,
            date(2020, 3, 31),
            4,
            15,
            NEW_YEARS_EVE,
            75.0,
        ),
        (
            3,
            "Swim",
            3,
            47.0,
            NEW_YEARS_EVE,
            date(2020, 3, 10),
            3,
            1,
            NEW_YEARS_EVE,
            100.0,
        ),
        (4, "Shoes", 0, None, None, None, 0, None, None, None),
    ],
}


def run(query_name: str, shop):
    return discover_queries()[query_name].run(shop.spark, shop.folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_rows(shop, name):
    assert_same_rows(run(name, shop), EXPECTED[name])


def test_raw_data_audit_flags_all_data_quality_issues(shop):
    checks = sorted_rows(run("raw_data_audit", shop))
    assert len(checks) == 13
    assert {
        name: (flagged, total) for name, _, flagged, total in checks if flagged
    } == {
        "unlisted_customer": (1, 14),
        "unlisted_article": (1, 14),
        "repeated_row": (1, 14),
        "missing_age": (1, 7),
        "negative_age": (1, 7),
        "missing_description": (4, 4),
    }


def test_online_gmv_change_decomposes_into_basket_size_and_item_price(shop):
    assert_same_rows(
        sales.channel_change_factors(shop.sales, Period(DECEMBER, 2))
        .where("channel = 1")
        .drop("channel"),
        [
            ("buyers", 2.0, 2.0, 0.0),
            ("visits_per_buyer", 1.0, 1.0, 0.0),
            ("items_per_visit", 1.5, 1.0, -100 / 3),
            ("gmv_per_item", 7.0, 11.0, 400 / 7),
            ("gmv", 21.0, 22.0, 100 / 21),
        ],
    )


def test_segment_migration_counts_transitions_over_quarter(shop):
    assert sorted_rows(
        segment_history.segment_migration(shop.sales, NEW_YEARS_EVE, date(2020, 3, 31))
    ) == [
        ("high_value", "high_value", 1, 100.0),
        ("new", "churn_risk", 1, 25.0),
        ("new", "potential", 2, 50.0),
        ("new", "regular", 1, 25.0),
        ("regular", "churn_risk", 1, 50.0),
        ("regular", "potential", 1, 50.0),
    ]


def test_customer_is_overdue_one_day_after_longest_purchase_gap(shop):
    assert sorted_rows(activity.purchase_gaps(shop.sales, date(2020, 5, 2))) == [
        ("ann", 4, 1.0, 90, 32, False),
        ("bob", 2, 61.0, 61, 62, True),
        ("eva", 2, 55.0, 55, 53, False),
    ]


def test_buyers_expire_at_rolling_window_boundaries(shop):
    counts_by_day = {
        str(day): tuple(counts)
        for day, *counts in sorted_rows(run("rolling_active_customers", shop))
    }
    expected = {
        "2019-12-30": (1, 1, 1, 1),
        "2020-01-01": (1, 3, 3, 3),
        "2020-01-07": (0, 1, 3, 3),
        "2020-02-13": (0, 0, 2, 5),
        "2020-02-14": (0, 0, 0, 5),
        "2020-03-31": (1, 1, 4, 6),
    }
    assert len(counts_by_day) == 93 and expected.items() <= counts_by_day.items()


def test_cube_subtotals_count_distinct_buyers(shop):
    assert sorted_rows(
        run("sales_cube", shop).where("rollup_level IN (3, 5, 6, 7)")
    ) == [
        (3, DECEMBER, None, None, 46.0, 5, 3),
        (3, JANUARY, None, None, 32.01, 3, 3),
        (3, MARCH, None, None, 64.0, 5, 5),
        (5, None, 1, None, 36.0, 4, 3),
        (5, None, 2, None, 106.01, 9, 5),
        (6, None, None, "Swim", 47.0, 3, 3),
        (6, None, None, "Tops", 95.01, 10, 7),
        (7, None, None, None, 142.01, 13, 7),
    ]


def test_hit_rates_include_ties_and_lift_is_null_for_group_without_sales(spark):
    tops = [
        (article_id, "Tops", None, None, "Moss" if article_id < 4 else None)
        for article_id in range(20)
    ]
    articles_df = samples.make_articles_df(
        spark, [*tops, (20, None, None, None, "Moss")]
    )
    sales_df = samples.make_sales_df(
        spark, [(None, None, article_id) for article_id in (0, 0, 0, 1, 1, 5, 5, 6, 99)]
    )
    assert_same_rows(
        articles.design_hit_rates(sales_df, articles_df, ["colour_group_name"]).drop(
            "attribute"
        ),
        [
            ("Tops", "Moss", 4, 5, 2, 50.0, 50 / 15),
            ("Tops", None, 16, 3, 1, 6.25, 6.25 / 15),
            (None, "Moss", 1, 0, 0, 0.0, None),
        ],
    )
