"""Approximate aggregations using fixed-size mergeable sketches, which shuffle kilobytes regardless of cardinality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.cleaning import item_count, purchases
from tillroll.operators.sales import sale_channel, sale_day, sale_month

# HyperLogLog with 2^14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
BUYER_SKETCH_BITS = 14

# A frequent-items sketch tracking k items has a count error below this constant divided by k, as a share of its rows.
FREQUENT_ITEMS_ERROR = 3.5

# Each month's article sketches are first merged in this many groups, so that no task receives one from every file.
MERGE_GROUPS = 64


def buyer_sketches(sales: DataFrame) -> DataFrame:
    """Compute the item count and a HyperLogLog sketch of buyers per day and channel."""
    # Ids are hashed first because the sketch would skip an empty string, and hashes are cheaper to sort.
    return (
        purchases(sales)
        .withColumn("buyer", F.xxhash64("customer_id"))
        .groupBy(sale_day(), sale_channel())
        .agg(
            item_count(sales).alias("items"),
            F.hll_sketch_agg("buyer", BUYER_SKETCH_BITS).alias("buyers"),
        )
    )


def buyers_rollup(sketches: DataFrame) -> DataFrame:
    """Roll up `buyer_sketches` to exact item counts and approximate distinct buyers by day, month, year and overall."""
    periods = {
        "day": F.col("date"),
        "month": F.trunc("date", "month"),
        "year": F.trunc("date", "year"),
        "all": F.lit(None).cast("date"),
    }
    grains = (
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in periods.items()
    )
    return (
        sketches.select(F.inline(F.array(*grains)), "items", "buyers")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("items").alias("items"),
            F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"),
        )
    )


def approx_top_articles(
    sales: DataFrame, min_share: float = 0.002, error: float = 0.0005
) -> DataFrame:
    """Find articles with at least `min_share` of each month's items, with counts accurate to `error` of that total.

    There are no false negatives. False positives may have a share as low as `min_share - 2 * error`.
    """
    if not 0 < 2 * error < min_share <= 1:
        raise ValueError(
            "the error must be positive and less than half of the share, which is at most 1"
        )
    cutoff = min_share - error
    max_tracked = round(FREQUENT_ITEMS_ERROR / error)
    top_k = round(1 / (cutoff - error))
    top_k_sql = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {min(top_k, max_tracked)})"
    return (
        sales.where(F.col("t_dat").isNotNull() & F.col("article_id").isNotNull())
        .select(
            sale_month(),
            "article_id",
            (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("month_date", "merge_group")
        .agg(
            F.count("*").alias("items"),
            F.expr(f"approx_top_k_accumulate(article_id, {max_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("month_date")
        .agg(F.sum("items").alias("month_items"), F.expr(top_k_sql).alias("best"))
        .select(
            "month_date", F.inline("best").alias("article_id", "items"), "month_items"
        )
        .where(F.col("items") >= F.col("month_items") * cutoff)
    )
