"""DataFrame helpers shared by the operators. None of them collects a large group into a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.text import sanitized_text
from tillroll.sources.workspace import materialize

# Ranges are hash partitioned, which only balances the load if there are several per partition.
RANGES_PER_PARTITION = 8

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key() -> Column:
    """Return a document's join key for intermediate tables. Unlike `doc_id`, it is never null or shared by different texts."""
    return F.struct(
        "doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash")
    ).alias("key")


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(row_key(), sanitized_text().alias("text"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_row_key(
    docs: DataFrame, results: DataFrame, how: str, once: bool = False
) -> DataFrame:
    """Join documents to a narrow table of per-document results whose `key` column holds their `row_key`.

    The results grow with the corpus, so they are never broadcast. A shuffle hash join avoids sorting the texts. With
    `once`, the output is deduplicated on `doc_id` and `text`.
    """
    join_key = unique_column_name(docs, "row_key")
    result_cols = [name for name in results.columns if name != "key"]
    results = results.withColumnRenamed("key", join_key).hint("shuffle_hash")
    joined = (
        docs.withColumn(join_key, row_key())
        .drop(*result_cols)
        .join(results, join_key, how)
    )
    return (joined.dropDuplicates([join_key]) if once else joined).drop(join_key)


def materialize_and_release(df: DataFrame, label: str) -> DataFrame:
    """Materialize a step that shuffles texts, and have Spark delete its shuffle files once the result is stored.

    The files would otherwise fill the executors' disks until a later garbage collection.
    """
    conf = df.sparkSession.conf
    if conf.get(_SHUFFLE_CLEANUP_CONF).lower() == "true":
        return materialize(df, label)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, "false")


def materialize_aggregates(
    df: DataFrame, keys: Sequence[str], *agg_exprs: Column, having: Column | None = None
) -> DataFrame:
    """Materialize per-group aggregates to join back to `df`, avoiding a window that would put a group in one task.

    Materializing gives each side of that join its own shuffle, which adaptive query execution needs in order to split
    a skewed group. Spark also learns the size of the aggregates, and broadcasts them if they are small.
    """
    aggregates = df.groupBy(*keys).agg(*agg_exprs)
    return materialize(
        aggregates if having is None else aggregates.where(having), "group-totals"
    )


def range_count(df: DataFrame) -> int:
    """Return how many ranges to split a sort order into. This scales with session parallelism and never affects results."""
    get_conf = df.sparkSession.conf.get
    num_partitions = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return RANGES_PER_PARTITION * int(
        num_partitions or get_conf("spark.sql.shuffle.partitions")
    )


class PrefixSums:
    """Running totals of `amount` within each `group`, where `part` numbers consecutive ranges of the sort order.

    A first pass sums each range. Rows are then sorted only within their range and offset by the total of the
    preceding ranges, so a group of any size is distributed across the cluster.
    """

    def __init__(self, df: DataFrame, amount: Column, group: Column, part: Column):
        self._rows, self._amount = df, amount
        self._cell = F.struct(group.alias("group"), part.alias("part"))
        range_totals = df.groupBy(self._cell.alias("cell")).agg(
            F.sum(amount).alias("amount")
        )
        running_total = F.sum("amount").over(
            Window.partitionBy("cell.group").orderBy("cell.part")
        )
        self._ranges = materialize(
            range_totals.withColumn("before", running_total - F.col("amount")),
            "prefix-sums",
        )

    def totals(self) -> DataFrame:
        """Return one `(group, total)` row per group."""
        return self._ranges.groupBy(F.col("cell.group").alias("group")).agg(
            F.sum("amount").alias("total")
        )

    def before(self, order_by: Column, output_col: str) -> DataFrame:
        """Add `output_col` with the exclusive prefix sum: the total of the preceding rows in each row's group."""
        range_col, sort_col, offset_col = (
            unique_column_name(self._rows, name)
            for name in ("range_cell", "range_rank", "range_start")
        )
        range_offsets = self._ranges.select(
            F.col("cell").alias(range_col), F.col("before").alias(offset_col)
        )
        preceding_rows = (
            Window.partitionBy(range_col)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            self._rows.withColumns({range_col: self._cell, sort_col: order_by})
            .join(range_offsets, range_col)
            .withColumn(
                output_col,
                F.col(offset_col)
                + F.coalesce(F.sum(self._amount).over(preceding_rows), F.lit(0)),
            )
            .drop(range_col, sort_col, offset_col)
        )


def content_hash(df: DataFrame) -> Column:
    """Hash all hashable columns, as a deterministic tiebreaker for rows that share an id."""
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    return F.xxhash64(
        *(F.col(f"`{name.replace('`', '``')}`") for name in hashable_cols)
    )
