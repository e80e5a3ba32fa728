"""Customer activity timelines: the days or months in which each customer made a purchase.

`distinct` followed by a window would shuffle a row per customer and active day twice, and then sort them all. With
`bitsets`, a hash aggregate does nearly all of that work in the first shuffle. The subsequent window processes only a
few bitset words per customer, even for a skewed key that accounts for a third of all sales.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.dates import month_number
from tillroll.operators.bitsets import (
    BITS_PER_WORD,
    lowest_bit_sql,
    pack_bitsets,
    unpack_bitsets,
    bitset_words_sql,
)
from tillroll.operators.cleaning import purchases
from tillroll.operators.relational import cumulative_window


def active_months(sales: DataFrame, **at_start: Column) -> DataFrame:
    """Return one row per buyer and active `month`, with `first_month` and `next_month`, all as a `month_number`.

    `at_start` adds first-purchase attributes. Each must be an aggregate that depends only on the customer's
    earliest sales, such as `min_by("price", "t_dat")`.
    """
    return _get_active_periods(
        sales.withColumn("month", month_number("t_dat")), "month", at_start
    )


def active_days(sales: DataFrame) -> DataFrame:
    """Return one row per buyer and active `day`, with `first_day` and `next_day`, all in days since the Unix epoch."""
    return _get_active_periods(sales.withColumn("day", F.unix_date("t_dat")), "day", {})


def collect_active_months(sales: DataFrame, **aggregates: Column) -> DataFrame:
    """Collect the array of active `months` and the aggregates per buyer and bucket of `BITS_PER_WORD` months."""
    bitsets = pack_bitsets(
        purchases(sales).withColumn("month", month_number("t_dat")),
        ["customer_id"],
        "month",
        **aggregates,
    )
    months = F.expr(
        f"filter(sequence(origin, origin + {BITS_PER_WORD - 1}), month -> getbit(bits, month - origin) = 1)"
    )
    return bitsets.withColumn("months", months).drop("origin", "bits")


def count_distinct_days(span_days: int, condition: str = "true") -> Column:
    """Build an exact count of distinct purchase days matching `condition`. All must fall within `span_days` days.

    Unlike `count_distinct`, this aggregate adds no shuffle. Days map to bits by modulo, so days within the span
    never collide.
    """
    return F.expr(
        " + ".join(
            f"bit_count({word})"
            for word in bitset_words_sql("unix_date(t_dat)", span_days, condition)
        )
    )


def _get_active_periods(
    sales: DataFrame, grain: str, at_start: dict[str, Column]
) -> DataFrame:
    first_in_word = F.expr(f"origin + {lowest_bit_sql('bits')}")
    running_window = cumulative_window("origin", within=["customer_id"])
    bitsets = pack_bitsets(
        purchases(sales), ["customer_id"], grain, **at_start
    ).withColumns(
        {
            **{name: F.first(name).over(running_window) for name in at_start},
            f"first_{grain}": F.first(first_in_word).over(running_window),
            "in_next_word": F.lead(first_in_word).over(
                Window.partitionBy("customer_id").orderBy("origin")
            ),
        }
    )
    higher_bits = "shiftright(bits, position + 1)"
    next_period = f"if({higher_bits} = 0, in_next_word, {grain} + 1 + {lowest_bit_sql(higher_bits)}) AS next_{grain}"
    return unpack_bitsets(bitsets, grain).selectExpr(
        "customer_id", grain, f"first_{grain}", next_period, *at_start
    )
