"""Monetary arithmetic with decimal rounding behaviour and the performance of doubles.

The floating-point error of a plain `sum` depends on row order, so a total exactly halfway between two cents rounds
nondeterministically, and equal totals may not tie in a ranking. High-precision decimals fix this but make the
aggregation several times slower. Instead, each amount is split into whole millionths, which doubles sum exactly up
to nine billion currency units, and a remainder whose accumulated error is too small to affect the result.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

MILLION = 1e6
MILLIONTHS_PER_CENT = 1e4


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def _split_amount(amount: Column | str) -> tuple[Column, Column]:
    amount = as_column(amount)
    millionths = F.rint(amount * MILLION)
    return millionths, F.nanvl(amount - millionths / MILLION, F.lit(0.0))


def amount_parts(amount: Column | str) -> list[Column]:
    """Split an amount into `millionths` and `remainder` columns.

    Summing them separately keeps a multi-stage aggregation as precise as `total`.
    """
    millionths, remainder = _split_amount(amount)
    return [millionths.alias("millionths"), remainder.alias("remainder")]


def combine_amount_parts(millionths: Column | str, remainder: Column | str) -> Column:
    """Reconstruct an amount from its `amount_parts`."""
    return as_column(millionths) / MILLION + as_column(remainder)


def _sum_amount_parts(amount: Column | str, over: WindowSpec | None) -> list[Column]:
    sums = map(F.sum, _split_amount(amount))
    return [part if over is None else part.over(over) for part in sums]


def total(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Sum amounts as an aggregate or over a window, ignoring nulls. Return null if there are no values."""
    return combine_amount_parts(*_sum_amount_parts(amount, over))


def rounded_total(amount: Column | str, over: WindowSpec | None = None) -> Column:
    """Return `total` rounded to two decimal places, half away from zero.

    Whole cents are split off first, so large totals do not lose the precision needed to round correctly.
    """
    millionths, remainder = _sum_amount_parts(amount, over)
    subcent_millionths = F.nanvl(millionths % MILLIONTHS_PER_CENT, F.lit(0.0))
    rounding_cents = F.rint(F.round(subcent_millionths / MILLION + remainder, 2) * 100)
    return (
        (millionths - subcent_millionths) / MILLIONTHS_PER_CENT + rounding_cents
    ) / 100


def exact_ratio(
    numerator: Column | str, denominator: Column | str, scale: int = 1
) -> Column:
    """Compute `scale * numerator / denominator` with a single division of whole numbers; null if the denominator is 0.

    Use this when the result is rounded or ranked, so that 2.01 / 2 gives 1.005 rather than slightly less.
    """

    def to_millionths(amount: Column | str) -> Column:
        millionths, remainder = _split_amount(amount)
        return millionths + remainder * MILLION

    return F.try_divide(to_millionths(numerator) * scale, to_millionths(denominator))


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return `part` as a percentage of `whole`, or null if `whole` is 0."""
    return F.try_divide(as_column(part) * 100.0, whole)


def percent_change(base: Column | str, current: Column | str) -> Column:
    """Return the percentage change from `base` to `current`, or null if `base` is 0."""
    return percent(as_column(current) - as_column(base), base)


def share_of_total(amount: Column | str, *within: str) -> Column:
    """Return each row's percentage of the column total. Uses a window, so apply it to aggregated rows only."""
    return percent(amount, total(amount, Window.partitionBy(*within)))
