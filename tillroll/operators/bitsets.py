"""Bitset encoding for sets of small integers, such as days or months, to reduce shuffle size.

The customer id is by far the largest field in a sale. `distinct` and `count_distinct` shuffle it once for every
day, month or category it occurs with. Bitsets shuffle it once per range of values, with one bit per value.
Results are exact, and the computation uses only hash aggregates over primitive numeric types.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Usable bits per 64-bit word. The sign bit stays clear, so arithmetic on a word cannot overflow.
BITS_PER_WORD = 63


def pack_bitsets(
    df: DataFrame, keys: Sequence[Column | str], number: str, **aggregates: Column
) -> DataFrame:
    """Pack `number` into `bits` and compute any `aggregates`, per group and range of `BITS_PER_WORD` values.

    Each range starts at `origin`. A null value is encoded as bit 0 of a range with a null origin.
    """
    (bits_sql,) = bitset_words_sql(number, BITS_PER_WORD)
    return df.groupBy(*keys, _range_start(number, BITS_PER_WORD)).agg(
        F.expr(bits_sql).alias("bits"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )


def unpack_bitsets(bitsets: DataFrame, number: str) -> DataFrame:
    """Explode the output of `pack_bitsets` into one row per set bit, adding its `position` and decoded `number`."""
    return (
        bitsets.selectExpr(
            "*",
            f"explode(sequence({lowest_bit_sql('bits')}, length(bin(bits)) - 1)) AS position",
        )
        .where("getbit(bits, position) = 1")
        .selectExpr("*", f"origin + position AS {number}")
    )


def count_distinct_ids(
    df: DataFrame,
    id_col: str,
    keys: Sequence[str],
    number: str,
    span: int = BITS_PER_WORD,
) -> DataFrame:
    """Return the exact `count` of distinct non-null `id_col` values per `keys` and `number`.

    Each id is shuffled once per range of `span` values in which it occurs.
    """
    bitsets = (
        df.where(F.col(id_col).isNotNull())
        .groupBy(*keys, id_col, _range_start(number, span))
        .agg(
            F.expr(f"array({', '.join(bitset_words_sql(number, span))})").alias("words")
        )
        .select(*keys, "origin", F.posexplode("words").alias("word", "bits"))
        .where("bits != 0")
        .withColumn("origin", F.expr(f"origin + word * {BITS_PER_WORD}"))
    )
    return unpack_bitsets(bitsets, number).groupBy(*keys, number).count()


def bitset_words_sql(number: str, span: int, condition: str = "true") -> list[str]:
    """Build one SQL aggregate per bitset word, with one bit for each value of `number` modulo `span`."""
    bit_index = f"coalesce(pmod({number}, {span}), 0)"
    return [
        f"bit_or(if(({condition}) AND {bit_index} div {BITS_PER_WORD} = {word}, shiftleft(1L, {bit_index} % {BITS_PER_WORD}), 0))"
        for word in range(math.ceil(span / BITS_PER_WORD))
    ]


def lowest_bit_sql(word: str) -> str:
    """Build a SQL expression for the position of the lowest set bit in a positive word."""
    return f"bit_count(~{word} & ({word} - 1))"


def _range_start(number: str, span: int) -> Column:
    return F.expr(f"{number} - pmod({number}, {span})").alias("origin")
