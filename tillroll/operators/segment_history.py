"""Point-in-time RFM segments, using only the sales up to each snapshot date. Quartiles are computed per snapshot.

All month-end snapshots come from one scan. Sales are aggregated per customer and month, running totals are computed
per customer, and each running total is forward-filled to the month ends before the next purchase. A window partition
therefore holds at most one row per month, regardless of how much the customer bought.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import rounded_total, share_of_total, total
from tillroll.functions.dates import month_number, month_number_to_date
from tillroll.operators.cleaning import item_count, purchases
from tillroll.operators.quantiles import (
    QUARTILES_COLUMN,
    exact_quartiles,
    with_quartiles,
)
from tillroll.operators.relational import null_safe_join, cumulative_window
from tillroll.operators.rfm import MEASURES, scores_sql, segment_from_scores


def segment_history(
    sales: DataFrame, last: date, first: date | None = None
) -> DataFrame:
    """Compute the customer count and spend per segment for each `as_of` snapshot date.

    Snapshots are taken at each month end, starting with the month of `first` or, by default, of the earliest sale.
    The final month's snapshot is taken on `last`.
    """
    snapshots = _build_monthly_snapshots(_running_totals(sales, last, first), last)
    return (
        _with_segment(snapshots, _compute_snapshot_quartiles(snapshots))
        .groupBy("as_of", "segment")
        .agg(F.count("*").alias("customers"), total("monetary").alias("spend"))
    )


def win_back_tiers(sales: DataFrame, as_of: date) -> DataFrame:
    """Return customers at risk of churn, with their segment at the end of the month of their last purchase."""
    totals = _running_totals(sales, as_of)
    quartiles = _compute_snapshot_quartiles(_build_monthly_snapshots(totals, as_of))
    latest_snapshot = _with_month_end_recency(
        totals.where(F.col("next_month").isNull()), "valid_through", as_of
    )
    at_risk = _with_segment(latest_snapshot, quartiles).where(
        F.col("segment") == "churn_risk"
    )
    return _with_segment(
        _with_month_end_recency(at_risk, "month", as_of), quartiles
    ).select(
        "customer_id",
        "last_purchase",
        "frequency",
        "monetary",
        F.col("segment").alias("prior_segment"),
    )


def segment_migration(sales: DataFrame, start: date, end: date) -> DataFrame:
    """Count customers per segment transition from `start` to `end`. Those acquired after `start` move from `new`."""
    if start >= end:
        raise ValueError(f"the start {start} must lie before the end {end}")
    measures = {}
    for prefix, cutoff in (("from_", start), ("to_", end)):
        in_snapshot = F.col("t_dat") <= cutoff
        measures[f"{prefix}recency_days"] = F.datediff(
            F.lit(cutoff), F.max(F.when(in_snapshot, F.col("t_dat")))
        )
        measures[f"{prefix}frequency"] = F.nullif(
            item_count(sales, in_snapshot), F.lit(0)
        )
        measures[f"{prefix}monetary"] = rounded_total(
            F.when(in_snapshot, F.col("price"))
        )
    customers = (
        purchases(sales)
        .where(F.col("t_dat") <= end)
        .groupBy("customer_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    from_segment = F.when(F.col("from_frequency").isNull(), "new").otherwise(
        segment_from_scores(scores_sql("from_").values())
    )
    return (
        with_quartiles(customers, list(measures))
        .groupBy(
            from_segment.alias("from_segment"),
            segment_from_scores(scores_sql("to_").values()).alias("to_segment"),
        )
        .agg(F.count("*").alias("customers"))
        .withColumn("share", share_of_total("customers", "from_segment"))
    )


def _running_totals(
    sales: DataFrame, last: date, first: date | None = None
) -> DataFrame:
    """Compute running totals per customer and active `month`, valid up to and including the month `valid_through`."""
    month = month_number(F.greatest("t_dat", F.lit(first)) if first else "t_dat")
    running_window = cumulative_window("month", within=["customer_id"])
    return (
        purchases(sales)
        .where(F.col("t_dat") <= last)
        .groupBy("customer_id", month.alias("month"))
        .agg(
            F.max("t_dat").alias("last_purchase"),
            item_count(sales).alias("items"),
            total("price").alias("spend"),
        )
        .withColumns(
            {
                "frequency": F.sum("items").over(running_window),
                "monetary": rounded_total("spend", running_window),
                "next_month": F.lead("month").over(
                    Window.partitionBy("customer_id").orderBy("month")
                ),
            }
        )
        .withColumn(
            "valid_through",
            F.coalesce(F.col("next_month") - 1, month_number(F.lit(last))),
        )
    )


def _build_monthly_snapshots(totals: DataFrame, last: date) -> DataFrame:
    return _with_month_end_recency(
        totals.withColumn("month", F.explode(F.sequence("month", "valid_through"))),
        "month",
        last,
    )


def _with_month_end_recency(totals: DataFrame, month_col: str, last: date) -> DataFrame:
    as_of = F.least(
        F.date_sub(month_number_to_date(F.col(month_col) + 1), 1), F.lit(last)
    )
    return totals.withColumn("as_of", as_of).withColumn(
        "recency_days", F.datediff("as_of", "last_purchase")
    )


def _compute_snapshot_quartiles(snapshots: DataFrame) -> DataFrame:
    """Compute quartiles per snapshot. With one row per month regardless of sales volume, this is safe to broadcast."""
    quartiles = exact_quartiles(snapshots, MEASURES, within=["as_of"])
    return F.broadcast(
        quartiles.select("as_of", F.struct(*MEASURES).alias(QUARTILES_COLUMN))
    )


def _with_segment(snapshots: DataFrame, quartiles_by_date: DataFrame) -> DataFrame:
    joined_df = null_safe_join(snapshots, quartiles_by_date, ["as_of"])
    return joined_df.withColumn(
        "segment", segment_from_scores(scores_sql().values())
    ).drop(QUARTILES_COLUMN)
