"""Incrementally update the sales marts from a stream, with exact distinct counts and without dropping late data.

Streaming aggregations do not support distinct counts, and `dropDuplicates` would send all rows of a hot customer
key to one task and keep every ID in executor state indefinitely. Each micro-batch uses a batch aggregation instead:

1. Pre-aggregate to one row per mart key and counted ID, and materialize the result so that Spark knows its size.
2. Join against the IDs already seen in the same months to find the new IDs for each mart key.
3. Merge the increments into the mart, then upsert the new IDs into the seen IDs, one compact set per month.

Both writes are keyed by batch name, so replays are idempotent. Months unaffected by a batch are never read.
The joins have no hints: Spark broadcasts a small batch, and shuffles the affected months only for a large one.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillroll.functions.amounts import (
    amount_parts,
    exact_ratio,
    combine_amount_parts,
    percent,
    total,
)
from tillroll.functions.dates import month_label
from tillroll.operators.relational import null_safe_join, with_category
from tillroll.operators.runs import aggregate_partition_chunks, estimate_num_partitions
from tillroll.operators.sales import REPEAT_ITEMS, sale_channel, sale_day, sale_month
from tillroll.sources.tables import KeyedTable
from tillroll.sources.warehouse import MART_SCHEMAS
from tillroll.sources.workspace import scratch_table
from tillroll.streaming.source import foreach_named_batch, start

# Chunk size for pre-aggregating sales before the shuffle; large enough to mitigate skew from a hot customer key.
RUN_BYTES = 64 << 20


@dataclass(frozen=True)
class DistinctCountSpec:
    """Defines a distinct count of the `column` values that have at least `min_items` rows in a group."""

    label: str
    column: str
    min_items: int = 1
    null_counts: bool = False

    def gained(self) -> Column:
        """Return an aggregate over per-ID totals that counts the IDs first reaching `min_items` in this batch."""
        prior = F.col("earlier_items")
        items = F.col("items")
        eligible = (F.col("id_column") == self.column) & (
            F.col("id").isNotNull() | F.lit(self.null_counts)
        )
        return F.count_if(
            eligible & (prior < self.min_items) & (prior + items >= self.min_items)
        ).alias(self.label)


@dataclass(frozen=True)
class StreamingMart:
    """A mart stored at `<folder>/<name>` with the schema of the matching warehouse mart, plus unrounded sums.

    `prepare` adds the `key` columns to the sales; the first must be a date. `finish` adds the columns derived
    from each group's sums and counts.
    """

    spark: SparkSession
    folder: str
    name: str
    key: Sequence[str]
    counts: Sequence[DistinctCountSpec]
    prepare: Callable[[DataFrame], DataFrame]
    finish: Callable[[DataFrame], DataFrame]

    def start(self, sales: DataFrame, every: str | None = None) -> StreamingQuery:
        checkpoint_path = f"{self.folder}/{self.name}_checkpoint"
        return start(
            self.spark,
            foreach_named_batch(sales, self.add_batch),
            self._table.path,
            checkpoint_path,
            every,
        )

    def add_batch(self, name: str, sales: DataFrame) -> None:
        state = self.seen_ids
        with scratch_table(
            self._sightings(self.prepare(sales), estimate_num_partitions(sales)),
            "sightings",
        ) as batch_df:
            prior_df = null_safe_join(
                state.read(state.partitions_of(batch_df)),
                batch_df,
                state.key,
                "left_semi",
            )
            id_totals = null_safe_join(batch_df, prior_df, state.key, "left").fillna(
                0, subset=["earlier_items"]
            )
            # Write the mart first, so a replay never computes increments from state containing this batch's IDs.
            self._table.upsert(
                name, self._finished(self._increments(id_totals)), self._combine
            )
            state.upsert(name, self._news(id_totals))

    def read(self) -> DataFrame:
        return self._table.read().drop("revenue", "priced_items")

    @property
    def _table(self) -> KeyedTable:
        schema = f"{MART_SCHEMAS[self.name]}, revenue double, priced_items bigint"
        return KeyedTable(
            self.spark,
            f"{self.folder}/{self.name}",
            schema,
            self.key,
            "year",
            f"year({self.key[0]})",
        )

    @property
    def seen_ids(self) -> KeyedTable:
        """The ids of each cell, partitioned by month. They lie inside the mart's folder and share its fate."""
        mart_schema = StructType.fromDDL(MART_SCHEMAS[self.name])
        key_ddl = ", ".join(
            f"{name} {mart_schema[name].dataType.simpleString()}" for name in self.key
        )
        return KeyedTable(
            self.spark,
            f"{self._table.path}/_state/seen_ids",
            f"{key_ddl}, id_column string, id string, earlier_items bigint",
            key=[*self.key, "id_column", "id"],
            partition="year_month",
            partition_sql=f"year({self.key[0]}) * 100 + month({self.key[0]})",
        )

    def _sightings(self, sales: DataFrame, num_partitions: int) -> DataFrame:
        """Aggregate by mart key and ID, in chunks to bound task memory: a fine grain has nearly one group per sale."""
        keys = [*self.key, "id_column", "id"]
        sum_cols = ["items", "priced_items", "millionths", "remainder"]

        def aggregate_chunk(chunk: pa.Table) -> pa.Table:
            totals = chunk.group_by(keys, use_threads=False).aggregate(
                [(name, "sum") for name in sum_cols]
            )
            return totals.select(
                [*keys, *(f"{name}_sum" for name in sum_cols)]
            ).rename_columns([*keys, *sum_cols])

        id_cols = [
            F.col(name).cast("string").alias(name)
            for name in dict.fromkeys(spec.column for spec in self.counts)
        ]
        unpivoted_df = sales.unpivot(
            [*self.key, "price"], id_cols, "id_column", "id"
        ).select(
            *keys,
            F.expr("1L AS items"),
            F.expr("bigint(price IS NOT NULL) AS priced_items"),
            *amount_parts("price"),
        )
        return (
            aggregate_partition_chunks(
                unpivoted_df,
                aggregate_chunk,
                unpivoted_df.schema.toNullable(),
                RUN_BYTES,
            )
            # Co-locate rows with the same date and ID so repeated IDs compress well in shuffle and output files.
            .repartition(num_partitions, self.key[0], "id")
            .groupBy(*keys)
            .agg(*(F.sum(name).alias(name) for name in sum_cols))
            .select(
                *keys,
                "items",
                "priced_items",
                combine_amount_parts("millionths", "remainder").alias("revenue"),
            )
        )

    def _increments(self, id_totals: DataFrame) -> DataFrame:
        # Unpivoting repeats each sale per ID column, so sum over only the first to avoid double counting.
        is_first_id = F.col("id_column") == self.counts[0].column
        return id_totals.groupBy(*self.key).agg(
            *_sum_aggregates(is_first_id), *(spec.gained() for spec in self.counts)
        )

    def _news(self, id_totals: DataFrame) -> DataFrame:
        """Return the state rows whose item count changed, capping counts at the highest `min_items` threshold."""
        max_threshold = max(spec.min_items for spec in self.counts)
        capped_items = F.least(
            F.col("earlier_items") + F.col("items"), F.lit(max_threshold)
        ).alias("earlier_items")
        return id_totals.where(F.col("earlier_items") < max_threshold).select(
            *self.seen_ids.key, capped_items
        )

    def _combine(self, df: DataFrame) -> DataFrame:
        count_aggs = (F.sum(spec.label).alias(spec.label) for spec in self.counts)
        return self._finished(
            df.groupBy(*self.key).agg(*_sum_aggregates(F.lit(True)), *count_aggs)
        )

    def _finished(self, df: DataFrame) -> DataFrame:
        return self.finish(df.withColumn("gmv", F.round("revenue", 2)))


def live_daily_sales(spark: SparkSession, folder: str) -> StreamingMart:
    return StreamingMart(
        spark,
        folder,
        "daily_sales",
        key=("date", "channel"),
        counts=(
            DistinctCountSpec("customers", "customer_id"),
            DistinctCountSpec("articles", "article_id"),
        ),
        prepare=lambda sales: sales.select("*", sale_day(), sale_channel()),
        finish=lambda df: df.withColumn(
            "avg_price", F.round(exact_ratio("revenue", "priced_items"), 2)
        ),
    )


def live_monthly_metrics(spark: SparkSession, folder: str) -> StreamingMart:
    return StreamingMart(
        spark,
        folder,
        "monthly_metrics",
        key=("month_date", "channel"),
        counts=(
            DistinctCountSpec("customers", "customer_id", null_counts=True),
            DistinctCountSpec(
                "repeat_customers",
                "customer_id",
                min_items=REPEAT_ITEMS,
                null_counts=True,
            ),
        ),
        prepare=lambda sales: sales.select("*", sale_month(), sale_channel()),
        finish=lambda df: df.withColumn(
            "repurchase_rate", F.round(percent("repeat_customers", "customers"), 2)
        ),
    )


def create_streaming_category_mart(
    spark: SparkSession, folder: str, articles: DataFrame
) -> StreamingMart:
    """Create the monthly category mart, using `articles` as a static dimension table."""
    return StreamingMart(
        spark,
        folder,
        "category_monthly",
        key=("month_date", "product_group", "department"),
        counts=(DistinctCountSpec("customers", "customer_id"),),
        prepare=lambda sales: with_category(sales, articles).select("*", sale_month()),
        finish=lambda df: df.withColumn("month", month_label("month_date")),
    )


def _sum_aggregates(condition: Column) -> list[Column]:
    return [
        F.sum(F.when(condition, F.col("items"))).alias("items"),
        F.sum(F.when(condition, F.col("priced_items"))).alias("priced_items"),
        total(F.when(condition, F.col("revenue"))).alias("revenue"),
    ]
