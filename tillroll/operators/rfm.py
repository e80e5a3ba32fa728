"""Customer value by recency, frequency and monetary value (RFM).

Each measure is scored 1 to 4 against its quartiles over all buyers, and the sum of the scores determines the segment.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import percent, share_of_total, total
from tillroll.operators.cleaning import item_count, purchases
from tillroll.operators.quantiles import (
    Quartiles,
    exact_quartiles,
    score_sql,
    value_ranks,
    with_quartiles,
)
from tillroll.operators.relational import cumulative_window

MEASURES = ("recency_days", "frequency", "monetary")

# Segments in ascending order, each mapped to the total RFM scores it covers.
SEGMENTS = {
    "churn_risk": (3, 4),
    "regular": (5, 6, 7),
    "potential": (8, 9, 10),
    "high_value": (11, 12),
}


def customer_totals(sales: DataFrame) -> DataFrame:
    """Aggregate sales into each buyer's `last_purchase`, `frequency` (item count) and unrounded `spend`."""
    aggregates = {
        "last_purchase": F.max("t_dat"),
        "frequency": item_count(sales),
        "spend": total("price"),
    }
    return (
        purchases(sales)
        .groupBy("customer_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )


def combine_totals(totals: DataFrame) -> DataFrame:
    """Merge the `customer_totals` of several batches into one row per customer."""
    return totals.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("frequency").alias("frequency"),
        total("spend").alias("spend"),
    )


def rfm_base(sales: DataFrame, as_of: date | None = None) -> DataFrame:
    """Compute each buyer's RFM measures: days from the last purchase to `as_of`, item count and rounded spend.

    `as_of` defaults to the latest sale date. Purchases after it are still included and make recency negative.
    """
    return _select_rfm_measures(
        customer_totals(sales), as_of or sales.agg(F.max("t_dat")).scalar()
    )


def scores_sql(prefix: str = "") -> dict[str, str]:
    """Build SQL for `r_score`, `f_score` and `m_score` from the `<prefix><measure>` columns and their quartiles."""
    return {
        f"{name[0]}_score": score_sql(prefix + name, reverse=name == "recency_days")
        for name in MEASURES
    }


def segment_from_scores(score_exprs: Iterable[str]) -> Column:
    """Map three SQL score expressions to a segment. The segment is null if the monetary score is null."""
    segments_sql = ", ".join(
        f"'{name}'" for name, score_sums in SEGMENTS.items() for _ in score_sums
    )
    return F.expr(
        f"get(array({segments_sql}), {' + '.join(score_exprs)} - {len(MEASURES)})"
    )


def score_customers(
    base: DataFrame, quartiles: Quartiles = exact_quartiles
) -> DataFrame:
    """Score the rows of `rfm_base` against their own quartiles."""
    score_exprs = scores_sql()
    return (
        with_quartiles(base, MEASURES, quartiles)
        .select(
            *base.columns,
            *(F.expr(sql).alias(name) for name, sql in score_exprs.items()),
        )
        .withColumns(
            {
                "rfm_score": F.concat(*score_exprs),
                "segment": segment_from_scores(score_exprs),
            }
        )
    )


def score_totals(totals: DataFrame, as_of: date | None = None) -> DataFrame:
    """Build the RFM mart from stored `customer_totals`. `as_of` defaults to the latest purchase date overall."""
    return score_customers(
        _select_rfm_measures(
            totals, as_of or totals.agg(F.max("last_purchase")).scalar()
        )
    )


def rfm(
    sales: DataFrame, as_of: date | None = None, quartiles: Quartiles = exact_quartiles
) -> DataFrame:
    """Build the RFM mart with each buyer's measures, scores and segment."""
    return score_customers(rfm_base(sales, as_of), quartiles)


def segment_changes(previous_rfm: DataFrame, current_rfm: DataFrame) -> DataFrame:
    """Return the customers who are new in `current_rfm` or whose segment has changed since `previous_rfm`."""
    previous = previous_rfm.select(
        "customer_id",
        F.lit(False).alias("is_new"),
        F.col("segment").alias("old_segment"),
    )
    return (
        current_rfm.withColumnRenamed("segment", "new_segment")
        .join(previous, "customer_id", "left")
        .fillna(True, subset=["is_new"])
        .where(F.col("is_new") | ~F.col("old_segment").eqNullSafe(F.col("new_segment")))
        .select(
            "customer_id",
            "is_new",
            "old_segment",
            "new_segment",
            "frequency",
            "monetary",
        )
    )


def segment_profile(rfm_df: DataFrame) -> DataFrame:
    """Summarise each segment's buyer count, spend, mean frequency, and percentage of total buyers and spend."""
    return (
        rfm_df.groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            total("monetary").alias("spend"),
            F.avg("frequency").alias("avg_frequency"),
        )
        .withColumns(
            {
                "customer_share": share_of_total("customers"),
                "spend_share": share_of_total("spend"),
            }
        )
    )


def spend_concentration(base: DataFrame) -> DataFrame:
    """Compute spend per buyer percentile, highest spenders first, with the cumulative share of total spend.

    This avoids assigning a row number to every customer. Customers with equal spend share a rank range, which is
    split arithmetically at percentile boundaries.
    """
    rank_ranges = value_ranks(base.select(F.col("monetary").alias("value"))).selectExpr(
        "value",
        "size",
        "size - below - equal AS after_place",
        "size - below AS through_place",
    )
    percentiles_sql = "sequence(100 * after_place div size + 1, (100 * through_place - 1) div size + 1)"
    overlap_sql = "least(through_place, top * size div 100) - greatest(after_place, (top - 1) * size div 100)"
    return (
        rank_ranges.withColumn("top", F.explode(F.expr(percentiles_sql)))
        .withColumn("customers", F.expr(overlap_sql))
        .where(F.col("customers") > 0)
        .groupBy(F.col("top").cast("int").alias("top_percent"))
        .agg(
            F.sum("customers").alias("customers"),
            F.round(total(F.col("customers") * F.col("value")), 2).alias("spend"),
            F.min("value").alias("min_spend"),
        )
        .withColumn(
            "running_share",
            percent(
                total("spend", cumulative_window("top_percent")),
                total("spend", Window.partitionBy()),
            ),
        )
    )


def _select_rfm_measures(totals: DataFrame, as_of: date | Column) -> DataFrame:
    return totals.select(
        "customer_id",
        F.datediff(F.lit(as_of), "last_purchase").alias("recency_days"),
        "frequency",
        F.round("spend", 2).alias("monetary"),
    )
