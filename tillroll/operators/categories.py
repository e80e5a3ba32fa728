"""Sales by product group, department and article. Sales of articles missing from the catalogue are excluded.

Where no customer count is needed, sales are pre-aggregated by article before the join to the catalogue.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.amounts import percent, rounded_total, total
from tillroll.functions.dates import month_label, month_number
from tillroll.functions.labels import age_band
from tillroll.operators.bitsets import (
    BITS_PER_WORD,
    count_distinct_ids,
    pack_bitsets,
    unpack_bitsets,
)
from tillroll.operators.relational import (
    select_article_categories,
    null_safe_join,
    with_category,
    with_count,
)
from tillroll.operators.runs import estimate_num_partitions
from tillroll.operators.sales import sale_channel, sale_month
from tillroll.session import get_min_heap_bytes

# Each customer's categories are shuffled as bitsets, in chunks of this many categories.
CATEGORIES_PER_RUN = 8 * BITS_PER_WORD

# Heap required per article to broadcast the category ID lookup, which may use only a fraction of the heap.
HEAP_BYTES_PER_ARTICLE = 400

# Maps each cube dimension to the bit set in `rollup_level` when that dimension is rolled up.
CUBE_DIMENSIONS = {"month_date": 4, "channel": 2, "product_group": 1}

# Number of shards per product group in the first stage of the two-stage top-N ranking.
RANKING_SHARDS = 256


def article_monthly(sales: DataFrame, *extra_keys: Column) -> DataFrame:
    """Aggregate items and unrounded revenue by month, article and any extra grouping keys."""
    return sales.groupBy(sale_month(), "article_id", *extra_keys).agg(
        F.count("*").alias("items"), total("price").alias("gmv")
    )


def category_monthly(
    sales: DataFrame, articles: DataFrame, buyer_sales: DataFrame | None = None
) -> DataFrame:
    """Aggregate revenue, items and distinct customers by month, product group and department.

    Categories are indexed and packed into bitsets, so a customer is shuffled once per month and chunk of IDs.
    Customers are counted from `buyer_sales` if given: a smaller table with the same customers per article and month.
    """
    buyer_sales = sales if buyer_sales is None else buyer_sales
    category_keys = ["product_group", "department"]
    category_ids = _index_categories(articles)
    indexed = null_safe_join(
        with_category(buyer_sales, articles), category_ids, category_keys
    ).select("*", sale_month())
    buyer_counts = count_distinct_ids(
        indexed, "customer_id", ["month_date"], "number", CATEGORIES_PER_RUN
    )
    revenue = null_safe_join(
        category_revenue(sales, articles), category_ids, category_keys
    )
    return with_count(revenue, buyer_counts, "customers").drop("number")


def collapse_articles_by_category(
    sales: DataFrame, articles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return sales and a catalogue with article IDs replaced by category IDs. Unmatched articles get a null ID.

    Per-category results are unchanged, and the category join needs no shuffle of the sales. The lookup holds only two
    IDs per article, so it can be broadcast even when the catalogue far exceeds Spark's threshold. Both inputs are
    returned unchanged if the lookup would not fit in memory, broadcasts are disabled, or article IDs are duplicated.
    """
    spark = sales.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return sales, articles
    article_count, distinct_count = articles.agg(
        F.count("article_id"), F.count_distinct("article_id")
    ).first()
    if (
        article_count > distinct_count
        or article_count * HEAP_BYTES_PER_ARTICLE > get_min_heap_bytes(spark)
    ):
        return sales, articles
    category_ids = _index_categories(articles).withColumn(
        "number", F.col("number").cast("long")
    )
    lookup = null_safe_join(
        select_article_categories(articles),
        F.broadcast(category_ids),
        ["product_group", "department"],
    )
    indexed_sales = sales.join(
        F.broadcast(lookup.select("article_id", "number")), "article_id", "left"
    )
    renames = {
        "number": "article_id",
        "product_group": "product_group_name",
        "department": "department_name",
    }
    catalogue = F.broadcast(category_ids.withColumnsRenamed(renames))
    return (
        indexed_sales.withColumn("article_id", F.col("number")).select(sales.columns),
        catalogue,
    )


def category_revenue(sales: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute `category_monthly` without the `customers` column, avoiding the shuffle by customer."""
    return (
        with_category(article_monthly(sales), articles)
        .groupBy("month_date", "product_group", "department")
        .agg(rounded_total("gmv").alias("gmv"), F.sum("items").alias("items"))
        .select(month_label("month_date").alias("month"), "*")
    )


def catalogue_sizes(articles: DataFrame) -> DataFrame:
    """Count the articles in each product group, including those with no sales."""
    return articles.groupBy(F.col("product_group_name").alias("product_group")).agg(
        F.count("*").alias("articles")
    )


def sku_efficiency(category_mart: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute each product group's revenue per catalogue article and its rank by total revenue."""
    revenue = category_mart.groupBy("product_group").agg(total("gmv").alias("gmv"))
    return null_safe_join(
        catalogue_sizes(articles), revenue, ["product_group"], "left"
    ).withColumns(
        {
            "gmv_per_article": F.col("gmv") / F.col("articles"),
            "gmv_rank": F.rank().over(Window.orderBy(F.desc_nulls_last("gmv"))),
        }
    )


def category_seasonality(category_mart: DataFrame) -> DataFrame:
    """Divide each product group's item share per calendar month by its overall share; 1 means no seasonality."""
    monthly_items = (
        category_mart.where(F.col("month_date").isNotNull())
        .groupBy("product_group", F.month("month_date").alias("month_of_year"))
        .agg(F.sum("items").alias("items"))
    )
    peak_window = Window.partitionBy("product_group").orderBy(
        F.desc("local_share"), "month_of_year"
    )
    return _with_group_shares(monthly_items, "month_of_year").select(
        "product_group",
        "month_of_year",
        "items",
        (F.col("local_share") / F.col("overall_share")).alias("seasonal_index"),
        (F.row_number().over(peak_window) == 1).alias("is_peak"),
    )


def age_category_affinity(
    sales: DataFrame, customers: DataFrame, articles: DataFrame
) -> DataFrame:
    """Divide each product group's item share per age band by its overall share; above 1, the band favours it."""
    customer_totals = (
        with_category(sales, articles)
        .groupBy("customer_id", "product_group")
        .agg(F.count("*").alias("items"), total("price").alias("gmv"))
    )
    age_totals = (
        customer_totals.join(
            customers.select("customer_id", age_band().alias("age_group")),
            "customer_id",
        )
        .groupBy("age_group", "product_group")
        .agg(
            F.sum("items").alias("items"),
            F.count("*").alias("customers"),
            total("gmv").alias("gmv"),
        )
    )
    affinity = F.col("local_share") / F.col("overall_share")
    return _with_group_shares(age_totals, "age_group").select(
        *age_totals.columns, affinity.alias("affinity")
    )


def category_cross_purchase(sales: DataFrame, articles: DataFrame) -> DataFrame:
    """Compute buyer counts, overlap and lift for each pair of product groups with a common buyer.

    To avoid a self-join on sales or customers, customers are counted by the set of groups they bought, and each
    distinct set adds its count to a co-occurrence matrix. The cost of that last step depends on the number of
    product groups, and stops growing with sales volume once every set has been seen.
    """
    group_sets = (
        with_category(sales, articles)
        .select("customer_id", "product_group")
        .dropna()
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_set("product_group")).alias("groups"))
        .groupBy("groups")
        .agg(F.count("*").alias("buyers"))
    )
    # Prepend null as an "any group" wildcard, so the matrix also holds per-group and overall buyer counts.
    cooccurrence = (
        group_sets.withColumn(
            "groups", F.array_prepend("groups", F.lit(None).cast("string"))
        )
        .select("*", F.posexplode("groups").alias("position", "group_a"))
        .withColumn(
            "group_b",
            F.explode(F.slice("groups", F.col("position") + 1, F.size("groups"))),
        )
        .groupBy("group_a", "group_b")
        .agg(F.sum("buyers").alias("buyers_both"))
    )

    def max_buyers_over(*within: str) -> Column:
        return F.max("buyers_both").over(Window.partitionBy(*within))

    return (
        cooccurrence.withColumn("everyone", max_buyers_over())
        .withColumns(
            {
                "buyers_a": max_buyers_over("group_a"),
                "buyers_b": max_buyers_over("group_b"),
            }
        )
        .where(F.col("group_a") < F.col("group_b"))
        .withColumn(
            "lift",
            F.col("buyers_both")
            / F.col("buyers_a")
            * F.col("everyone")
            / F.col("buyers_b"),
        )
        .select("group_a", "group_b", "buyers_a", "buyers_b", "buyers_both", "lift")
    )


def top_articles_per_group(
    sales: DataFrame, articles: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the best-selling articles per month and product group, with their share of the group's items.

    One group can hold much of the catalogue, so ranking is sharded to avoid skew. The final ranking reads each
    shard's total from its top row, which avoids a second pass to compute the shares.
    """
    ordering = (F.desc("items"), F.asc("article_id"))
    by_shard = Window.partitionBy("month_date", "product_group", "shard")
    by_group = Window.partitionBy("month_date", "product_group")
    article_sales = with_category(
        article_monthly(sales.where(F.col("t_dat").isNotNull())), articles, "prod_name"
    )
    candidates = (
        article_sales.withColumn(
            "shard", F.pmod(F.xxhash64("article_id"), F.lit(RANKING_SHARDS))
        )
        .withColumns(
            {
                "shard_place": F.row_number().over(by_shard.orderBy(*ordering)),
                "shard_items": F.sum("items").over(by_shard),
            }
        )
        .where(F.col("shard_place") <= top_n)
    )
    group_items = F.sum(F.when(F.col("shard_place") == 1, F.col("shard_items"))).over(
        by_group
    )
    return (
        candidates.withColumns(
            {
                "place": F.row_number().over(by_group.orderBy(*ordering)),
                "item_share": percent("items", group_items),
            }
        )
        .where(F.col("place") <= top_n)
        .select(
            "month_date",
            "product_group",
            "place",
            "article_id",
            "prod_name",
            "items",
            "gmv",
            "item_share",
        )
    )


def sales_cube(sales: DataFrame, articles: DataFrame) -> DataFrame:
    """Aggregate revenue, items and exact distinct buyers for every grouping set of month, channel and product group.

    `rollup_level` is a bitmask of the rolled-up `CUBE_DIMENSIONS`, which distinguishes subtotals from null values.
    """
    rollup_level = F.grouping_id().cast("int").alias("rollup_level")
    totals = (
        with_category(article_monthly(sales, sale_channel()), articles)
        .cube(*CUBE_DIMENSIONS)
        .agg(rollup_level, total("gmv").alias("gmv"), F.sum("items").alias("items"))
    )
    cube = totals.select(
        "rollup_level",
        *CUBE_DIMENSIONS,
        "gmv",
        "items",
        month_number("month_date").alias("month")
    )
    buyer_counts = _count_cube_buyers(
        with_category(sales, articles), estimate_num_partitions(sales)
    )
    return with_count(cube, buyer_counts, "customers").drop("month")


def _index_categories(articles: DataFrame) -> DataFrame:
    category_keys = ["product_group", "department"]
    category_id = F.row_number().over(Window.orderBy(*category_keys)) - 1
    return (
        select_article_categories(articles)
        .select(*category_keys)
        .distinct()
        .withColumn("number", category_id)
    )


def _count_cube_buyers(category_sales: DataFrame, num_partitions: int) -> DataFrame:
    """Count distinct buyers for every grouping set of the cube.

    `cube` with a distinct count would shuffle each customer's rows once per grouping set. Instead, months are packed
    into bitsets and repartitioned by customer, so all eight levels are deduplicated within a partition. A customer
    has at most a few bitset words per channel and product group. `num_partitions` is explicit because Spark would
    size partitions by compressed bytes, without accounting for the eightfold row expansion.
    """

    def is_grouped_by(dimension: str) -> Column:
        return F.col("rollup_level").bitwiseAND(CUBE_DIMENSIONS[dimension]) == 0

    rollup_columns = {
        "channel": F.when(is_grouped_by("channel"), F.col("channel")),
        "product_group": F.when(is_grouped_by("product_group"), F.col("product_group")),
        "origin": F.when(is_grouped_by("month_date"), F.col("origin")),
        "bits": F.when(is_grouped_by("month_date"), F.col("bits")).otherwise(1),
    }
    buyer_sales = category_sales.where(F.col("customer_id").isNotNull()).withColumn(
        "month", month_number("t_dat")
    )
    bitsets = (
        pack_bitsets(
            buyer_sales, ["customer_id", sale_channel(), "product_group"], "month"
        )
        .repartition(num_partitions, "customer_id")
        .withColumn(
            "rollup_level",
            F.explode(F.sequence(F.lit(0), F.lit(sum(CUBE_DIMENSIONS.values())))),
        )
        .withColumns(rollup_columns)
        .groupBy("customer_id", "rollup_level", "channel", "product_group", "origin")
        .agg(F.bit_or("bits").alias("bits"))
    )
    return (
        unpack_bitsets(bitsets, "month")
        .groupBy("rollup_level", "channel", "product_group", "month")
        .count()
    )


def _with_group_shares(df: DataFrame, dimension: str) -> DataFrame:
    """Add each product group's item share within its `dimension` value, and its share of all items."""

    def sum_items_over(*within: str) -> Column:
        return F.sum("items").over(Window.partitionBy(*within))

    return df.withColumn("all_items", sum_items_over()).withColumns(
        {
            "local_share": F.col("items") / sum_items_over(dimension),
            "overall_share": sum_items_over("product_group") / F.col("all_items"),
        }
    )
