"""Article lifecycle metrics and best-seller rates by design attribute. Unsold articles are included."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import percent, total
from tillroll.operators.relational import select_article_categories, null_safe_join

DESIGN_ATTRIBUTES = (
    "product_type_name",
    "graphical_appearance_name",
    "colour_group_name",
    "garment_group_name",
)


def article_lifecycle(
    sales: DataFrame, articles: DataFrame, peak_days: int = 90
) -> DataFrame:
    """Summarise each catalogue article's dated sales: totals, selling period, days to 50% of items and peak window.

    The peak is the best-selling `peak_days` window that starts on a selling day, with ties going to the earliest.
    A high `peak_share` indicates sales concentrated in one season. Sales are pre-aggregated by day, so even a best
    seller's window partition has at most one row per date.
    """
    items, day = F.col("items"), F.col("day")
    day_window = Window.partitionBy("article_id").orderBy("day")
    cum_items = F.sum(items).over(day_window)
    daily_sales = (
        sales.dropna(subset=["t_dat", "article_id"])
        .groupBy("article_id", F.unix_date("t_dat").alias("day"))
        .agg(F.count("*").alias("items"), total("price").alias("gmv"))
        .withColumns(
            {
                "past_half": 2 * cum_items
                >= F.sum(items).over(Window.partitionBy("article_id")),
                "ahead": F.sum(items).over(
                    day_window.rangeBetween(Window.unboundedPreceding, peak_days - 1)
                )
                - cum_items,
            }
        )
    )
    window_items = F.col("ahead") + items
    lifecycles = daily_sales.groupBy("article_id").agg(
        F.sum(items).alias("items"),
        total("gmv").alias("gmv"),
        F.date_from_unix_date(F.min(day)).alias("first_sale"),
        F.date_from_unix_date(F.max(day)).alias("last_sale"),
        F.count("*").cast("int").alias("selling_days"),
        (F.min(F.when(F.col("past_half"), day)) - F.min(day)).alias("days_to_half"),
        F.date_from_unix_date(F.max_by(day, F.struct(window_items, -day))).alias(
            "peak_start"
        ),
        percent(F.max(window_items), F.sum(items)).alias("peak_share"),
    )
    catalogue = select_article_categories(articles).drop("department")
    return catalogue.join(lifecycles, "article_id", "left").fillna(
        0, subset=["items", "selling_days"]
    )


def design_hit_rates(
    sales: DataFrame,
    articles: DataFrame,
    attributes: Sequence[str] = DESIGN_ATTRIBUTES,
    top_percent: int = 10,
) -> DataFrame:
    """Return article, item and hit counts, hit rate and lift over the group rate per product group and attribute value.

    An article is a hit if it has sales and less than `top_percent` of its group's articles sold more. Ranking runs
    over each group's distinct sales counts rather than its articles, so large groups do not skew the window.
    """
    items = F.col("items")
    group_window = Window.partitionBy("product_group")
    counts = sales.groupBy("article_id").agg(F.count("*").alias("items"))
    catalogue = (
        select_article_categories(articles, *attributes)
        .join(counts, "article_id", "left")
        .fillna(0, subset=["items"])
    )
    num_higher = F.sum("count").over(group_window.orderBy(items.desc())) - F.col(
        "count"
    )
    hit_thresholds = (
        catalogue.groupBy("product_group", "items")
        .count()
        .withColumn(
            "is_hit",
            (items > 0)
            & (100 * num_higher < top_percent * F.sum("count").over(group_window)),
        )
        .groupBy("product_group")
        .agg(
            F.min(F.when(F.col("is_hit"), items)).alias("bar"),
            percent(
                F.sum(F.when(F.col("is_hit"), F.col("count"))), F.sum("count")
            ).alias("group_rate"),
        )
    )
    attribute_counts = (
        catalogue.unpivot(
            ["product_group", "items"], list(attributes), "attribute", "attribute_value"
        )
        .groupBy("product_group", "attribute", "attribute_value", "items")
        .count()
    )
    hits = F.sum(F.when(items >= F.col("bar"), F.col("count")).otherwise(0))
    hit_rate = percent(hits, F.sum("count"))
    return (
        null_safe_join(attribute_counts, hit_thresholds, ["product_group"])
        .groupBy("product_group", "attribute", "attribute_value")
        .agg(
            F.sum("count").alias("articles"),
            F.sum(items * F.col("count")).alias("items"),
            hits.alias("hits"),
            hit_rate.alias("hit_rate"),
            (hit_rate / F.max("group_rate")).alias("lift"),
        )
    )
