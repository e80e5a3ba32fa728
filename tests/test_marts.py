"""Test the marts and downstream analyses against hand-calculated expected values."""

from datetime import date

import pytest

from tests import samples
from tests.support import assert_same_rows, sorted_rows
from tillroll.functions.dates import Period
from tillroll.operators import (
    audiences,
    audit,
    categories,
    cohorts,
    rfm,
    sales,
    segment_history,
    trends,
)
from tillroll.sources.parquet import create_literal_df

DECEMBER = date(2019, 12, 1)
JANUARY = date(2020, 1, 1)
FEBRUARY = date(2020, 2, 1)
MARCH = date(2020, 3, 1)


def test_daily_sales_counts_duplicate_rows_and_rounds_half_up(shop):
    daily_rows = sorted_rows(sales.daily_sales(shop.sales))
    assert len(daily_rows) == 11
    assert (date(2019, 12, 30), 1, 20.0, 2, 1, 1, 10.0) in daily_rows
    assert (date(2020, 1, 15), 2, 2.01, 2, 2, 2, 1.01) in daily_rows


def test_repeat_purchase_requires_two_items_in_same_channel(shop):
    assert sorted_rows(sales.monthly_metrics(shop.sales)) == [
        (DECEMBER, 1, 21.0, 3, 2, 1, 50.0),
        (DECEMBER, 2, 25.0, 2, 2, 0, 0.0),
        (JANUARY, 2, 32.01, 3, 3, 0, 0.0),
        (MARCH, 1, 22.0, 2, 2, 0, 0.0),
        (MARCH, 2, 49.0, 4, 4, 0, 0.0),
    ]


def test_null_customer_ids_count_as_one_customer_monthly_and_zero_daily(spark):
    anonymous_df = samples.make_sales_df(
        spark, [("2020-01-01", None, None, None, 1)] * 2
    )
    assert sorted_rows(sales.monthly_metrics(anonymous_df)) == [
        (JANUARY, 1, None, 2, 1, 1, 100.0)
    ]
    assert sorted_rows(sales.daily_sales(anonymous_df)) == [
        (JANUARY, 1, None, 2, 0, 0, None)
    ]


def test_value_on_quartile_boundary_gets_lower_score(shop):
    assert sorted_rows(rfm.rfm(shop.sales)) == [
        ("ann", 0, 5, 95.0, 4, 4, 4, "444", "high_value"),
        ("bob", 30, 3, 20.0, 2, 4, 4, "244", "potential"),
        ("cem", 91, 1, 1.0, 1, 1, 1, "111", "churn_risk"),
        ("dee", 76, 1, 1.0, 1, 1, 1, "111", "churn_risk"),
        ("eva", 21, 2, 13.01, 3, 3, 2, "332", "potential"),
        ("fay", 11, 1, 15.0, 4, 1, 3, "413", "potential"),
        ("hal", 11, 1, 4.0, 4, 1, 2, "412", "regular"),
    ]


def test_null_prices_give_null_segment_and_future_sales_give_negative_recency(spark):
    null_price_df = samples.make_sales_df(spark, [("2020-01-03", "ann", 1, None, 1)])
    assert sorted_rows(rfm.rfm(null_price_df, as_of=JANUARY)) == [
        ("ann", -2, 1, None, 4, 1, None, None, None)
    ]


def test_retention_spans_year_boundary_skips_empty_months_and_can_increase(shop):
    assert sorted_rows(cohorts.cohort_retention(shop.sales)) == [
        ("2019-12", 0, 3, 3, 100.0),
        ("2019-12", 1, 1, 3, 33.33),
        ("2019-12", 3, 2, 3, 66.67),
        ("2020-01", 0, 2, 2, 100.0),
        ("2020-01", 2, 1, 2, 50.0),
        ("2020-03", 0, 2, 2, 100.0),
    ]


def test_unmatched_articles_are_excluded_and_unsold_groups_rank_last(shop):
    mart_df = categories.category_monthly(shop.sales, shop.articles)
    assert sum(row.items for row in mart_df.collect()) == 13
    assert_same_rows(
        categories.sku_efficiency(mart_df, shop.articles),
        [
            ("Tops", 2, 95.01, 47.505, 1),
            ("Swim", 1, 47.0, 47.0, 2),
            ("Shoes", 1, None, None, 3),
        ],
    )


def test_audience_shares_include_only_buyers_in_customer_dimension(shop):
    audience_df = audiences.member_news_value(rfm.rfm_base(shop.sales), shop.customers)
    assert sorted_rows(audience_df) == [
        ("member/subscribed", 2, 110.0, 75.86, 55.0),
        ("member/unsubscribed", 2, 33.0, 22.76, 16.51),
        ("non_member/subscribed", 1, 1.0, 0.69, 1.0),
        ("non_member/unsubscribed", 1, 1.0, 0.69, 1.0),
    ]
    assert_same_rows(
        audiences.subscriber_uplift(audience_df),
        [(55.0, 16.51, 100 * (55 / 16.51 - 1))],
    )
    assert sorted_rows(audiences.member_subscription_rate(audience_df)) == [
        (4, 2, 50.0)
    ]


def test_missing_periods_include_months_without_sales_in_any_channel(shop):
    gaps_df = trends.missing_periods(sales.monthly_revenue(shop.sales))
    assert [gap[:2] for gap in sorted_rows(gaps_df)] == [
        (JANUARY, 1),
        (FEBRUARY, 1),
        (FEBRUARY, 2),
    ]


def test_missing_months_do_not_shift_yoy_comparison(spark):
    rows = [
        (date(2019, 1, 1), 0.0),
        (date(2019, 3, 1), 8.0),
        (JANUARY, 5.0),
        (FEBRUARY, 5.0),
        (MARCH, 6.0),
    ]
    yoy_df = trends.monthly_yoy(
        create_literal_df(spark, rows, "month_date date, gmv double")
    )
    assert sorted_rows(yoy_df)[2:] == [
        (JANUARY, 5.0, 0.0, None),
        (FEBRUARY, 5.0, None, None),
        (MARCH, 6.0, 8.0, -25.0),
    ]


def test_later_sales_do_not_change_earlier_snapshots(shop):
    until_january = sorted_rows(
        segment_history.segment_history(
            shop.sales.where("t_dat < '2020-02'"), date(2020, 1, 31)
        )
    )
    until_march = sorted_rows(
        segment_history.segment_history(shop.sales, date(2020, 3, 31))
    )
    assert until_january == [row for row in until_march if row[0] < FEBRUARY] != []


def test_segment_migration_rejects_reversed_dates(shop):
    with pytest.raises(ValueError):
        segment_history.segment_migration(shop.sales, MARCH, JANUARY)


def test_channel_migration_tracks_spend_changes_across_channels(shop):
    assert sorted_rows(sales.channel_migration(shop.sales, Period(DECEMBER, 2))) == [
        ("none", "online", 1, 15.0, 0.0, 0.0),
        ("none", "store", 1, 0.0, 4.0, 0.0),
        ("online", "none", 1, -1.0, 0.0, 0.0),
        ("online+store", "store", 1, -20.0, -25.0, 0.0),
        ("store", "none", 1, 0.0, -1.0, 0.0),
        ("store", "online+store", 1, 7.0, 3.0, 0.0),
        ("store", "store", 1, 0.0, 10.99, 0.0),
    ]


def test_channel_migration_maps_unknown_channels_to_other(spark):
    rows = [
        ("2019-12-05", "ann", 1, 2.0, 9),
        ("2020-02-05", "ann", 1, 3.0, 1),
        ("2020-02-05", "ann", 1, 7.0, None),
    ]
    sales_df = samples.make_sales_df(
        spark, [*rows, ("2020-02-05", "bob", 1, 1.0, None)]
    )
    assert sorted_rows(sales.channel_migration(sales_df, Period(DECEMBER, 2))) == [
        ("none", "other", 1, 0.0, 0.0, 1.0),
        ("other", "online+other", 1, 3.0, 0.0, 5.0),
    ]


def test_price_outliers_include_decimal_point_errors_but_not_markdowns(spark):
    prices = [2.0] * 5 + [1.0, 0.0, 0.02, 200.0, 200.0]
    sales_df = samples.make_sales_df(
        spark,
        [(None, None, 1, price, 1) for price in prices] + [(None, None, 2, 200.0, 1)],
    )
    assert_same_rows(
        audit.price_outliers(sales_df),
        [(1, 0.02, 1, 2.0, 0.01), (1, 200.0, 2, 2.0, 100.0)],
    )


def test_anomalies_include_surges_and_outages_but_not_weekly_seasonality(spark):
    days = [date.fromordinal(JANUARY.toordinal() + offset) for offset in range(100)]
    items_by_day = {day: 300 if day.weekday() == 5 else 100 for day in days} | {
        date(2020, 2, 4): 250
    }
    del items_by_day[date(2020, 2, 8)]
    daily_df = create_literal_df(
        spark,
        [(day, 1, count) for day, count in items_by_day.items()],
        "date date, channel int, items long",
    )
    assert sorted_rows(trends.daily_sales_anomalies(daily_df)) == [
        (date(2020, 2, 4), 1, 250, 100.0, "surge"),
        (date(2020, 2, 8), 1, 0, 300.0, "drop"),
    ]
