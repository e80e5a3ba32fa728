"""Data quality checks for warehouse inputs and reconciliation checks for the marts."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.amounts import total
from tillroll.functions.labels import CHANNEL_LABELS
from tillroll.operators.cleaning import SALES_TYPES, is_valid_purchase, nan_as_null
from tillroll.operators.quantiles import value_ranks
from tillroll.operators.relational import union_all


def raw_data_audit(
    raw_sales: DataFrame, raw_customers: DataFrame, raw_articles: DataFrame
) -> DataFrame:
    """Count raw rows that are incomplete, invalid, duplicated or unmatched in joins. A row can fail several checks.

    Rows are pre-aggregated before any join, so a hot key joins to its dimension as a single row.
    """
    row_count = F.col("copies")

    def count_sales_by(*columns: str) -> DataFrame:
        return raw_sales.groupBy(*columns).agg(F.count("*").alias("copies"))

    def check_foreign_key(entity: str, dimension: DataFrame) -> DataFrame:
        key = f"{entity}_id"
        checks = {
            f"null_{entity}": F.when(F.col(key).isNull(), row_count),
            f"unlisted_{entity}": F.when(
                F.col(key).isNotNull() & ~F.col("listed"), row_count
            ),
        }
        return _count_check_failures(
            _with_match_flag(count_sales_by(key), dimension, key),
            "raw_transactions",
            checks,
            row_count,
        )

    price = nan_as_null("price")
    age = nan_as_null("age")
    channel = F.col("sales_channel_id")
    sales_checks = {
        "null_date": F.when(F.col("t_dat").isNull(), row_count),
        "missing_price": F.when(price.isNull(), row_count),
        "nonpositive_price": F.when(price <= 0, row_count),
        "unknown_channel": F.when(
            channel.isNull() | ~channel.isin(*CHANNEL_LABELS), row_count
        ),
        "repeated_row": row_count - 1,
    }
    customer_checks = {
        "missing_age": F.when(age.isNull(), 1),
        "negative_age": F.when(age < 0, 1),
    }
    article_checks = {
        "missing_group": F.when(F.col("product_group_name").isNull(), 1),
        "missing_description": F.when(F.col("detail_desc").isNull(), 1),
    }
    return union_all(
        [
            _count_check_failures(
                count_sales_by(*SALES_TYPES),
                "raw_transactions",
                sales_checks,
                row_count,
            ),
            check_foreign_key("customer", raw_customers),
            check_foreign_key("article", raw_articles),
            _count_check_failures(
                raw_customers, "raw_customers", customer_checks, F.lit(1)
            ),
            _count_check_failures(
                raw_articles, "raw_articles", article_checks, F.lit(1)
            ),
        ]
    )


def price_outliers(sales: DataFrame, factor: float = 10.0) -> DataFrame:
    """Return prices at least `factor` times above or below their article's `usual_price`, with item counts.

    `usual_price` is the lower median of the article's positive prices, which is robust to a few misplaced decimal
    points. Sales are pre-aggregated by article and price, so even a best seller has only one row per distinct price.
    """
    # Explicit null checks on both columns give the two uses of `prices` the same plan, so they share a scan and shuffle.
    valid_sales = sales.where(
        "article_id IS NOT NULL AND price IS NOT NULL AND price > 0"
    )
    prices = valid_sales.withColumnRenamed("price", "value")
    median_prices = (
        value_ranks(prices, within=["article_id"])
        .where("(size - 1) div 2 BETWEEN below AND below + equal - 1")
        .select("article_id", F.col("value").alias("usual_price"))
    )
    return (
        prices.groupBy("article_id", "value")
        .agg(F.count("*").alias("items"))
        .join(median_prices, "article_id")
        .withColumnRenamed("value", "price")
        .withColumn("ratio", F.col("price") / F.col("usual_price"))
        .where((F.col("ratio") >= factor) | (F.col("ratio") <= 1 / factor))
    )


def mart_reconciliation(
    sales: DataFrame, articles: DataFrame, marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Reconcile item counts and revenue in the four sales marts against the fact table.

    A mart is `balanced` if its items plus those it intentionally excludes equal the fact table's row count. Revenue
    may still differ because of rounding in the mart.
    """
    exclusion_rules = {
        "daily_sales": F.lit(False),
        "monthly_metrics": F.lit(False),
        "category_monthly": ~F.col("listed"),
        "rfm": ~F.col("is_purchase"),
    }

    def sum_measures(prefix: str, condition: Column) -> list[Column]:
        return [
            F.coalesce(F.sum(F.when(condition, F.col("items"))), F.lit(0)).alias(
                f"{prefix}_items"
            ),
            F.coalesce(total(F.when(condition, F.col("gmv"))), F.lit(0.0)).alias(
                f"{prefix}_gmv"
            ),
        ]

    article_totals = sales.groupBy(
        "article_id", is_valid_purchase().alias("is_purchase")
    ).agg(F.count("*").alias("items"), total("price").alias("gmv"))
    mart_structs = (
        F.struct(
            F.lit(name).alias("mart"),
            *sum_measures("fact", F.lit(True)),
            *sum_measures("excluded", is_excluded),
        )
        for name, is_excluded in exclusion_rules.items()
    )
    expected = _with_match_flag(article_totals, articles, "article_id").agg(
        F.array(*mart_structs).alias("marts")
    )
    actual = union_all(
        marts[name]
        .withColumnsRenamed({"frequency": "items", "monetary": "gmv"})
        .agg(F.lit(name).alias("mart"), *sum_measures("mart", F.lit(True)))
        for name in exclusion_rules
    )
    return (
        expected.select(F.inline("marts"))
        .join(actual, "mart")
        .select(
            "mart",
            *(
                f"{prefix}_{measure}"
                for measure in ("items", "gmv")
                for prefix in ("fact", "mart", "excluded")
            ),
            (
                F.col("mart_items") + F.col("excluded_items") == F.col("fact_items")
            ).alias("balanced"),
        )
    )


def _with_match_flag(df: DataFrame, dimension: DataFrame, join_key: str) -> DataFrame:
    joined = df.join(
        dimension.select(join_key, F.lit(True).alias("listed")), join_key, "left"
    )
    return joined.fillna(False, subset=["listed"])


def _count_check_failures(
    df: DataFrame, table_name: str, checks: Mapping[str, Column], weight: Column
) -> DataFrame:
    """Return one row per check. Each input row represents `weight` raw rows; each check gives the number that fail."""

    def sum_or_zero(count: Column) -> Column:
        return F.coalesce(F.sum(count), F.lit(0))

    counts = df.agg(
        sum_or_zero(weight).alias("total_rows"),
        *(sum_or_zero(n).alias(name) for name, n in checks.items()),
    )
    return counts.unpivot(
        "total_rows", list(checks), "check_name", "flagged_rows"
    ).select(
        "check_name",
        F.lit(table_name).alias("table_name"),
        "flagged_rows",
        "total_rows",
    )
