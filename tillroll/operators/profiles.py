"""Denormalized profiles, one row per customer, for loading into a campaign tool."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import total
from tillroll.functions.dates import month_label
from tillroll.operators.audiences import customer_labels
from tillroll.operators.cleaning import item_count, purchases
from tillroll.operators.rfm import MEASURES, score_customers


def customer_profiles(sales: DataFrame, customers: DataFrame, as_of: date) -> DataFrame:
    """Return each registered customer's labels, cohort, RFM measures and purchase interval metrics.

    Metrics are null where purchase history is insufficient. All derive from a single aggregation per buyer, and
    the collected set of purchase dates is bounded by the number of calendar days.
    """
    purchase_dates = F.sort_array(F.collect_set("t_dat"))
    buyers = (
        purchases(sales)
        .groupBy("customer_id")
        .agg(
            purchase_dates.alias("days"),
            F.datediff(F.lit(as_of), F.array_max(purchase_dates)).alias("recency_days"),
            item_count(sales).alias("frequency"),
            F.round(total("price"), 2).alias("monetary"),
        )
    )
    gaps_sql = "sort_array(transform(slice(days, 2, size(days)), (day, place) -> datediff(day, days[place])))"
    buyer_metrics = (
        score_customers(buyers)
        .withColumn("gaps", F.expr(gaps_sql))
        .select(
            "customer_id",
            month_label(F.array_min("days")).alias("cohort_ym"),
            *MEASURES,
            "segment",
            F.expr(
                "(get(gaps, (size(gaps) - 1) div 2) + get(gaps, size(gaps) div 2)) / 2"
            ).alias("median_gap"),
            (F.col("recency_days") > F.array_max("gaps")).alias("overdue"),
        )
    )
    return customer_labels(customers).join(buyer_metrics, "customer_id", "left")
