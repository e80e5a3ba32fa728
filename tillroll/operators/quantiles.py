"""Exact ranks and quartiles without sorting or collecting a column in one task.

Spark's `percentile` merges every distinct value into one buffer, and `ntile` sorts all rows in one partition and
splits ties. Here rows are first counted per value, which collapses duplicates before the shuffle. Values are
then ranked within narrow buckets (bands), and only the band totals are moved to a single partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.relational import null_safe_join, cumulative_window

QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}

# Bands per natural-log unit, making each about 1.6% wide. The full double range needs fewer than 100,000 bands.
BANDS_PER_LOG_UNIT = 64

# Column holding the quartile thresholds used for scoring: a struct with one field per measure.
QUARTILES_COLUMN = "_cuts"

Quartiles = Callable[[DataFrame, Sequence[str]], DataFrame]


def value_ranks(values: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Rank each distinct non-null `value` within its group.

    Returns `within`, `value`, and three row counts: `equal` to it, `below` it, and `size` of the whole group.
    """
    band = F.expr(f"floor(signum(value) * log1p(abs(value)) * {BANDS_PER_LOG_UNIT})")
    counts = (
        values.where("value IS NOT NULL")
        .groupBy(*within, "value")
        .agg(F.count("*").alias("equal"), band.alias("band"))
    )
    row_count = F.sum("equal")
    band_offsets = counts.groupBy(*within, "band").agg(
        (
            F.sum(row_count).over(cumulative_window("band", within=within)) - row_count
        ).alias("below_band"),
        F.sum(row_count).over(Window.partitionBy(*within)).alias("size"),
    )
    ranked = counts.withColumn(
        "through", row_count.over(cumulative_window("value", within=[*within, "band"]))
    )
    return null_safe_join(ranked, band_offsets, [*within, "band"]).select(
        *within,
        "value",
        "equal",
        F.expr("below_band + through - equal").alias("below"),
        "size",
    )


def exact_quartiles(
    rows: DataFrame, measures: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, with a `(size, q1, q2, q3)` struct named after each measure.

    Quartile p is the value at zero-based position p * (size - 1) among the non-null values, interpolated linearly.
    """
    values = rows.select(
        *within,
        F.posexplode(F.array(*_cast_to_double(measures))).alias("measure", "value"),
    )

    def summarize(index: int) -> Column:
        size = f"max(size) FILTER (WHERE measure = {index})"
        fields = [f"coalesce({size}, 0) AS size"]
        for name, fraction in QUARTILES.items():
            low, high = (
                f"max(value) FILTER (WHERE measure = {index} AND below <= {round_fn}((size - 1) * {fraction}D))"
                for round_fn in ("floor", "ceil")
            )
            fields.append(
                f"{low} + ({high} - {low}) * (({size} - 1) * {fraction}D % 1) AS {name}"
            )
        return F.expr(f"struct({', '.join(fields)})")

    ranks = value_ranks(values, [*within, "measure"])
    return ranks.groupBy(*within).agg(
        *(summarize(index).alias(name) for index, name in enumerate(measures))
    )


def approximate_quartiles(
    rows: DataFrame,
    measures: Sequence[str],
    within: Sequence[str] = (),
    rank_error: float = 0.001,
) -> DataFrame:
    """Approximate `exact_quartiles` in a single pass, with each quartile's rank off by at most `rank_error` x size."""

    def summarize(value: Column) -> Column:
        cutoffs = F.percentile_approx(
            value, list(QUARTILES.values()), round(1 / rank_error)
        )
        return F.struct(
            F.count(value).alias("size"),
            *(cutoffs[i].alias(name) for i, name in enumerate(QUARTILES)),
        )

    return rows.groupBy(*within).agg(
        *(
            summarize(value).alias(name)
            for name, value in zip(measures, _cast_to_double(measures), strict=True)
        )
    )


def quartile_thresholds(rows: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Unpivot `exact_quartiles` to one row per measure: `measure`, `size`, `q1`, `q2` and `q3`."""
    unpivoted = exact_quartiles(rows, measures).unpivot(
        [], list(measures), "measure", "cuts"
    )
    return unpivoted.select("measure", "cuts.*")


def with_quartiles(
    rows: DataFrame, measures: Sequence[str], quartile_fn: Quartiles = exact_quartiles
) -> DataFrame:
    """Add `QUARTILES_COLUMN`, holding each measure's quartiles computed over `rows`.

    The quartiles are a scalar subquery. If `rows` is the output of a shuffle, Spark reuses that exchange.
    """
    return rows.withColumn(
        QUARTILES_COLUMN,
        quartile_fn(rows, measures).select(F.struct(*measures)).scalar(),
    )


def score_sql(measure: str, reverse: bool = False) -> str:
    """Build SQL that scores a measure as 1 plus the number of `QUARTILES_COLUMN` thresholds it exceeds.

    With `reverse`, the result is 5 minus that score. Equal values get the same score.
    """
    exceeded = " + ".join(
        f"int(`{measure}` > {QUARTILES_COLUMN}.`{measure}`.{name})"
        for name in QUARTILES
    )
    return f"4 - ({exceeded})" if reverse else f"1 + {exceeded}"


def quartile_score(rows: DataFrame, measure: str, reverse: bool = False) -> DataFrame:
    """Add `score`, from 1 to 4, by comparing a measure with its own exact quartiles."""
    return (
        with_quartiles(rows, [measure])
        .withColumn("score", F.expr(score_sql(measure, reverse)))
        .drop(QUARTILES_COLUMN)
    )


def _cast_to_double(measures: Sequence[str]) -> list[Column]:
    return [F.col(name).cast("double") for name in measures]
