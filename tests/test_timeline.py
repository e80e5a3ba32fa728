import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.support import assert_same_rows, sorted_rows
from tillroll.functions.dates import EPOCH, add_months
from tillroll.operators import activity, timeline
from tillroll.queries.calendar import LAST_FULL_MONTH
from tillroll.queries.retention import active_customer_projection
from tillroll.sources.exports import Exports


def month_number(day: date) -> int:
    return (day.year - 1970) * 12 + day.month - 1


def day_number(day: date) -> int:
    return (day - EPOCH).days


def steps_per_customer(sales, to_period) -> dict[str, set[int]]:
    periods = defaultdict(set)
    for day, customer, *_ in sales:
        if day is not None and customer is not None:
            periods[customer].add(to_period(day))
    return periods


@pytest.mark.parametrize(
    "unpack, number",
    [(timeline.active_days, day_number), (timeline.active_months, month_number)],
)
def test_bit_packing_is_lossless_at_word_boundaries_and_before_epoch(
    spark, unpack, number
):
    rng = random.Random(1)
    rows = [(EPOCH + timedelta(offset), "daily") for offset in range(-130, 2100)]
    rows += [
        (EPOCH + timedelta(rng.randint(-5000, 25000)), f"rare-{rng.randrange(60)}")
        for _ in range(400)
    ] * 2
    rows += [(None, "undated"), (EPOCH, None)]
    expected = []
    for customer, periods in steps_per_customer(rows, number).items():
        ordered = sorted(periods)
        expected += [
            (customer, period, ordered[0], next_)
            for period, next_ in zip(ordered, [*ordered[1:], None])
        ]
    assert_same_rows(
        unpack(samples.make_sales_df(spark, rows).repartition(3)), expected
    )


def test_first_purchase_columns_come_from_earliest_bitmap_word(spark):
    rows = [
        ("2020-01-01", "ann", 3),
        ("1999-05-02", "ann", 2),
        ("1999-05-01", "ann", 1),
    ]
    months = timeline.active_months(
        samples.make_sales_df(spark, rows),
        first_article=F.min_by("article_id", "t_dat"),
    )
    assert [row.first_article for row in months.collect()] == [1, 1]


@pytest.mark.parametrize("span", [1, 63, 64, 366])
def test_count_distinct_days_counts_each_day_once(spark, span):
    rows = [
        (date(2019, 12, 30) + timedelta(offset), "ann") for offset in range(span)
    ] * 2
    assert sorted_rows(
        samples.make_sales_df(spark, rows).agg(timeline.count_distinct_days(span))
    ) == [(span,)]


def test_time_to_second_purchase_censors_recent_customers(spark):
    rows = [
        ("2020-01-01", "ann"),
        ("2020-01-11", "ann"),
        ("2020-01-01", "bob"),
        ("2020-01-30", "cem"),
    ]
    curve = activity.time_to_second_purchase(
        samples.make_sales_df(spark, rows), as_of=date(2020, 1, 31)
    )
    assert_same_rows(curve, [(10, 2, 1, 50.0)])


def test_rolling_windows_must_be_at_least_one_day(shop):
    with pytest.raises(ValueError):
        activity.rolling_active_customers(shop.sales, spans=[0, 7])


def projection_month_by_month(sales) -> list[tuple]:
    last_month = month_number(LAST_FULL_MONTH)
    observed = Counter()
    returned = Counter()
    state_counts = Counter()
    for months in steps_per_customer(sales, month_number).values():
        state = 0
        for month in range(min(months) + 1, last_month + 1):
            observed[state] += 1
            returned[state] += month in months
            state = 0 if month in months else min(state + 1, 6)
        state_counts[state] += min(months) <= last_month
    projection = []
    for horizon in range(1, 13):
        previous_counts = state_counts
        state_counts = Counter()
        for state, count in previous_counts.items():
            return_rate = returned[state] / observed[state] if observed[state] else 0
            state_counts[0] += count * return_rate
            state_counts[min(state + 1, 6)] += count * (1 - return_rate)
        projection.append(
            (add_months(LAST_FULL_MONTH, horizon), state_counts[0], state_counts[6])
        )
    return projection


@pytest.mark.parametrize("exports", ["sample_folder", "awkward_folder", "empty_folder"])
def test_active_customer_projection_matches_reference(spark, request, exports):
    folder = request.getfixturevalue(exports)
    expected = projection_month_by_month(Exports(spark, folder).sales.collect())
    assert_same_rows(active_customer_projection(spark, folder), expected)
