import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows
from tillroll.operators.bitsets import (
    BITS_PER_WORD,
    count_distinct_ids,
    pack_bitsets,
    unpack_bitsets,
)


@pytest.fixture(scope="module")
def rows(spark):
    """Generate signed values spanning many bitset words, with nulls in every column and one ID in 1/3 of the rows."""
    return spark.range(20_000, numPartitions=3).selectExpr(
        "nullif(pmod(hash(id, 1), 3), 0) AS shop",
        "if(id % 3 = 0, -1, nullif(pmod(hash(id, 2), 40), 0)) AS buyer",
        "nullif(hash(id, 3) % 700, 5) AS day",
    )


def test_pack_unpack_round_trip_returns_distinct_rows(rows):
    assert_same_rows(
        unpack_bitsets(pack_bitsets(rows, ["shop", "buyer"], "day"), "day").select(
            rows.columns
        ),
        rows.distinct(),
    )


@pytest.mark.parametrize(
    "span", [1, BITS_PER_WORD, BITS_PER_WORD + 1, 8 * BITS_PER_WORD]
)
def test_counts_match_count_distinct_for_any_span(rows, span):
    expected_df = (
        rows.dropna(subset="buyer")
        .groupBy("shop", "day")
        .agg(F.count_distinct("buyer"))
    )
    assert_same_rows(
        count_distinct_ids(rows, "buyer", ["shop"], "day", span), expected_df
    )
