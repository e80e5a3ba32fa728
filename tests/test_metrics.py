from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.support import sorted_rows
from tillroll.operators.metrics import (
    Filter,
    Metric,
    MetricQuery,
    QueryError,
    apply_filters,
    metric_query,
)
from tillroll.sources.parquet import create_literal_df

REVENUE_METRIC = Metric("amount", "SUM", "takings")


@pytest.fixture(scope="module")
def receipts(spark):
    rows = [
        (1, "2020-01-01", "Tops", 1.0),
        (2, "2020-01-31", "tops", 2.0),
        (3, "2020-02-01", "a\\b", 2.0),
        (4, "2020-04-05", None, 2.0),
        (5, "soon", "Swim", None),
    ]
    return create_literal_df(
        spark, rows, "id int, day string, `range.name` string, amount double"
    )


@pytest.mark.parametrize(
    "test, passing",
    [
        (Filter("range.name", value="Tops"), [1]),
        (Filter("range.name", "!=", "Tops"), [2, 3, 5]),
        (Filter("amount", "<", 2), [1]),
        (Filter("amount", "<=", 2), [1, 2, 3, 4]),
        (Filter("amount", ">", 1), [2, 3, 4]),
        (Filter("id", ">=", 4.5), [5]),
        (Filter("range.name", "IN", ["Tops", "Swim"]), [1, 5]),
        (Filter("range.name", "IN", "Swim"), [5]),
        (Filter("range.name", "IN", []), []),
        (Filter("range.name", "NOT IN", ["Tops", "Swim"]), [2, 3]),
        (Filter("range.name", "NOT IN", []), [1, 2, 3, 5]),
        (Filter("range.name", "LIKE", "_op%"), [1, 2]),
        (Filter("range.name", "LIKE", "a\\b"), [3]),
        (Filter("range.name", "IS NULL"), [4]),
        (Filter("amount", "IS NOT NULL"), [1, 2, 3, 4]),
        (Filter("amount", "==", None), []),
    ],
    ids=str,
)
def test_filters_match_exactly_and_nulls_match_only_is_null(receipts, test, passing):
    assert [row[0] for row in sorted_rows(apply_filters(receipts, [test]))] == passing


def test_limit_returns_top_groups_with_ties_broken_by_name_and_nulls_last(receipts):
    top_df = metric_query(receipts, MetricQuery(REVENUE_METRIC, "range.name", limit=4))
    assert list(map(tuple, top_df.collect())) == [
        ("a\\b", 2.0),
        ("tops", 2.0),
        (None, 2.0),
        ("Tops", 1.0),
    ]


@pytest.mark.parametrize("day_type", ["string", "date", "timestamp", "timestamp_ntz"])
def test_time_grain_supports_all_time_column_types(receipts, day_type):
    typed_df = receipts.withColumn("day", F.col("day").try_cast(day_type))
    query = MetricQuery(
        [REVENUE_METRIC, Metric("amount", "COUNT_DISTINCT", "prices")],
        time_column="day",
        grain="P3M",
    )
    quarterly_rows = sorted_rows(metric_query(typed_df, query))
    assert quarterly_rows == [
        (date(2020, 1, 1), 5.0, 2),
        (date(2020, 4, 1), 2.0, 1),
        (None, None, 0),
    ]


def test_time_range_includes_start_and_excludes_end(receipts):
    query = MetricQuery(
        Metric("id", "AVG", "mean"),
        time_column="day",
        time_range=(date(2020, 1, 1), date(2020, 2, 1)),
    )
    assert sorted_rows(metric_query(receipts, query)) == [(1.5,)]


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        ({"metrics": []}, "no metric"),
        ({"metrics": Metric("Amount", "SUM", "takings")}, "unknown column 'Amount'"),
        ({"metrics": Metric("amount", "MEDIAN", "takings")}, "unknown aggregate"),
        ({"group_by": "county"}, "unknown column 'county'"),
        ({"filters": [Filter("amount", "NEAR", 1)]}, "unknown operator"),
        ({"filters": [Filter("tier", "==", 1)]}, "unknown column 'tier'"),
        ({"time_column": "week", "grain": "P1M"}, "unknown column 'week'"),
        ({"time_column": "day", "grain": "PT1H"}, "unknown time grain"),
        ({"grain": "P1M"}, "needs a time column"),
        ({"limit": 0}, "must be positive"),
    ],
)
def test_invalid_query_raises_descriptive_error(receipts, arguments, complaint):
    with pytest.raises(QueryError, match=complaint):
        metric_query(receipts, MetricQuery(**{"metrics": REVENUE_METRIC, **arguments}))
