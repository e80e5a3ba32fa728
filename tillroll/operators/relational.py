"""Join, union and window helpers shared by several operators."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def cumulative_window(
    *order_by: Column | str, within: Sequence[str] = ()
) -> WindowSpec:
    """Return a window from the partition's first row through the current row."""
    return (
        Window.partitionBy(*within)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join with null matching null, as in a `groupBy`. Only the left side's join keys are kept."""
    renames = {key: f"_right_{key}" for key in join_keys}
    condition = reduce(
        and_,
        (F.col(key).eqNullSafe(F.col(right_key)) for key, right_key in renames.items()),
    )
    return left.join(right.withColumnsRenamed(renames), condition, how).drop(
        *renames.values()
    )


def with_count(df: DataFrame, counts: DataFrame, alias: str) -> DataFrame:
    """Left-join a `groupBy(...).count()` result on its grouping keys as column `alias`, with 0 for unmatched rows."""
    keys = [name for name in counts.columns if name != "count"]
    return (
        null_safe_join(df, counts, keys, "left")
        .withColumn(alias, F.coalesce("count", F.lit(0)))
        .drop("count")
    )


def select_article_categories(articles: DataFrame, *extra_columns: str) -> DataFrame:
    """Select each article's ID, `product_group`, `department` and any extra columns."""
    group = F.col("product_group_name").alias("product_group")
    department = F.col("department_name").alias("department")
    return articles.select("article_id", group, department, *extra_columns)


def with_category(
    sales: DataFrame, articles: DataFrame, *extra_columns: str
) -> DataFrame:
    """Add `product_group` and `department` with an inner join on `article_id`, dropping unmatched rows.

    The catalogue grows with the business, so there is no broadcast hint. Spark broadcasts it while it is small
    enough; beyond that, adaptive query execution splits the skewed partitions of best-selling articles.
    """
    return sales.join(select_article_categories(articles, *extra_columns), "article_id")


def fill_gaps(
    series: DataFrame, period_column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Zero-fill missing periods in each aggregated series, from its first period to the last period of any series.

    `period_column` is a date or integer column. All other columns not in `within` are treated as measures.
    """
    next_period = F.lead(period_column).over(
        Window.partitionBy(*within).orderBy(period_column)
    )
    fill_end = F.coalesce(
        next_period - 1, F.max(period_column).over(Window.partitionBy())
    )
    measures = [
        name for name in series.columns if name != period_column and name not in within
    ]
    is_observed = F.col("_filled") == F.col(period_column)
    return (
        series.withColumn("_through", fill_end)
        .withColumn("_filled", F.explode(F.sequence(period_column, "_through")))
        .select(
            *within,
            F.col("_filled").alias(period_column),
            *(
                F.when(is_observed, F.col(name)).otherwise(0).alias(name)
                for name in measures
            ),
        )
    )
