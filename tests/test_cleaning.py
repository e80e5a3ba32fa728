import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.support import sorted_rows
from tillroll.functions.dates import Period
from tillroll.functions.labels import channel_label
from tillroll.operators import cleaning
from tillroll.operators.audiences import customer_labels
from tillroll.sources.exports import ARTICLES, CUSTOMERS, SALES, Exports
from tillroll.sources.parquet import create_literal_df


def test_sales_cleaning_preserves_calendar_dates_and_all_rows(spark, tmp_path):
    rows = [("2020-01-31 23:59:59", "ann", 1, math.nan, 1)] * 2 + [
        ("2020-02-01", None, None, -1.0, 9),
        (None,),
    ]
    assert sorted_rows(Exports(spark, samples.write_exports(tmp_path, rows)).sales) == [
        (date(2020, 1, 31), "ann", 1, None, 1),
        (date(2020, 1, 31), "ann", 1, None, 1),
        (date(2020, 2, 1), None, None, -1.0, 9),
        (None, None, None, None, None),
    ]


def test_sales_cleaning_casts_strings_and_drops_extra_columns(spark):
    schema = "till string, T_DAT string, customer_id string, article_id string, price float, sales_channel_id bigint"
    raw_df = create_literal_df(
        spark, [("north", "2020-01-31", "ann", "0042", 0.5, 2)], schema
    )
    assert sorted_rows(cleaning.fact_transaction(raw_df)) == [
        (date(2020, 1, 31), "ann", 42, 0.5, 2)
    ]


def test_ages_are_truncated_before_binning(spark):
    cases = [
        (-1, None, "unknown"),
        (-0.5, 0, "under_18"),
        (17.9, 17, "under_18"),
        (18, 18, "18_24"),
        (24.9, 24, "18_24"),
        (25, 25, "25_34"),
        (44.9, 44, "35_44"),
        (45, 45, "45_plus"),
        (3e9, None, "unknown"),
        (math.nan, None, "unknown"),
        (None, None, "unknown"),
    ]
    customers_df = samples.make_customers_df(
        spark,
        [(f"{i:02}", None, None, raw_age) for i, (raw_age, _, _) in enumerate(cases)],
    )
    labelled_df = customers_df.join(
        customer_labels(customers_df), "customer_id"
    ).select("customer_id", "age", "age_group")
    assert [row[1:] for row in sorted_rows(labelled_df)] == [case[1:] for case in cases]


def test_subscribed_member_label_requires_exact_status_and_flag(spark):
    rows = [
        ("a", 1, "ACTIVE"),
        ("b", 2, "active"),
        ("c", math.nan, "ACTIVE "),
        ("d", None, None),
    ]
    groups = [
        group
        for _, _, group in sorted_rows(
            customer_labels(samples.make_customers_df(spark, rows))
        )
    ]
    assert groups == ["member/subscribed"] + ["non_member/unsubscribed"] * 3


def test_customer_flag_columns_are_case_insensitive_and_extra_columns_pass_through(
    spark,
):
    schema = "customer_id string, FN double, Active double, club_member_status string, age double, region string"
    customers_df = cleaning.dim_customer(
        create_literal_df(spark, [("ann", None, math.nan, None, 30.0, "north")], schema)
    )
    assert sorted_rows(customers_df) == [("ann", 0.0, 0.0, None, 30, "north")]


def test_article_cleaning_fills_nulls_only_in_description(shop):
    article = shop.articles.first()
    assert shop.articles.columns == list(cleaning.ARTICLE_COLUMNS)
    assert (article.detail_desc, article.prod_name) == ("", None)


@pytest.mark.parametrize(
    "export, clean, column",
    [
        (SALES, cleaning.fact_transaction, "price"),
        (CUSTOMERS, cleaning.dim_customer, "age"),
        (ARTICLES, cleaning.dim_article, "section_name"),
    ],
)
def test_missing_column_error_includes_column_name(shop, export, clean, column):
    with pytest.raises(ValueError, match=column):
        clean(shop.raw(export).drop(column))


def test_unknown_channels_have_no_label(spark):
    labels_df = spark.range(1).select(
        *(channel_label(F.lit(code).cast("int")) for code in (1, 2, 9, None))
    )
    assert tuple(labels_df.first()) == ("online", "store", None, None)


def test_periods_are_whole_months():
    period = Period(date(2019, 12, 15), 3)
    assert (period.days, period.following().start, period.shifted(-12).days) == (
        91,
        date(2020, 3, 1),
        90,
    )
    with pytest.raises(ValueError):
        Period(date(2020, 1, 1), 0)
