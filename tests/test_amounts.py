import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import sorted_rows
from tillroll.functions.amounts import (
    exact_ratio,
    percent,
    percent_change,
    rounded_total,
    total,
)
from tillroll.sources.parquet import create_literal_df


def aggregate_groups(spark, groups, agg_func, num_partitions=1):
    rows = [
        (group_id, amount)
        for group_id, amounts in enumerate(groups)
        for amount in amounts
    ]
    df = create_literal_df(spark, rows, "number int, amount double").repartition(
        num_partitions
    )
    return [
        value for _, value in sorted_rows(df.groupBy("number").agg(agg_func("amount")))
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_rounded_total_matches_decimal_rounding_regardless_of_partitioning(
    spark, partitions
):
    rng = random.Random(1)
    groups = [
        [
            Decimal(rng.randrange(-2000, 9000, 5)) / 1000
            for _ in range(rng.randint(1, 60))
        ]
        for _ in range(400)
    ]
    expected = [
        float(sum(group).quantize(Decimal("0.01"), ROUND_HALF_UP)) for group in groups
    ]
    assert (
        aggregate_groups(
            spark, [map(float, group) for group in groups], rounded_total, partitions
        )
        == expected
    )


def test_total_does_not_accumulate_floating_point_error(spark):
    assert aggregate_groups(spark, [[0.1, 0.2], [0.3], [0.1] * 3], total) == [0.3] * 3


def test_rounded_total_preserves_precision_for_large_and_small_amounts(spark):
    groups = [
        [1e6, 0.0049999999999],
        [1e6, 0.005],
        [-1e6, -0.005],
        [0.0000004] * 25_000,
    ]
    assert aggregate_groups(spark, groups, rounded_total) == [
        1e6,
        1000000.01,
        -1000000.01,
        0.01,
    ]


@pytest.mark.parametrize("aggregate", [total, rounded_total])
def test_totals_ignore_nulls_and_propagate_infinity(spark, aggregate):
    assert aggregate_groups(
        spark, [[None], [None, 1.0], [math.inf, 1.0]], aggregate
    ) == [None, 1.0, math.inf]


def test_ratios_preserve_rounding_ties_and_return_null_on_division_by_zero(spark):
    one, zero = F.lit(1.0), F.lit(0.0)
    rounded_tie = F.round(exact_ratio(F.lit(2.01), F.lit(2)), 2)
    row = (
        spark.range(1)
        .select(
            rounded_tie,
            exact_ratio(one, zero),
            percent(one, zero),
            percent_change(zero, one),
        )
        .first()
    )
    assert tuple(row) == (1.01, None, None, None)
