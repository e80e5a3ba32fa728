"""Incrementally merge late-arriving sales into stored marts without a full rebuild.

Merges are idempotent by delivery ID, so retrying or replaying a delivery does not double-count its sales.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import rfm
from tillroll.operators.relational import null_safe_join
from tillroll.operators.sales import daily_sales, sale_channel, sale_day
from tillroll.sources import parquet
from tillroll.sources.tables import (
    DEFAULT_CUSTOMER_BUCKETS,
    KeyedTable,
    validate_name,
    customer_table,
)
from tillroll.sources.warehouse import MART_SCHEMAS, Warehouse
from tillroll.sources.workspace import materialize, shared_root

TOTALS_SCHEMA = "customer_id string, last_purchase date, frequency bigint, spend double"


def upsert_daily_sales(
    warehouse: Warehouse, delivery_id: str, sales: DataFrame
) -> DataFrame:
    """Append cleaned sales to the fact table and upsert the aggregates for the affected dates and channels.

    Returns the full daily mart with an `action` of inserted, updated or unchanged. Distinct counts are not
    additive, so the affected dates are recomputed from the fact table, scanning only the affected months.
    If the mart is missing or its build was interrupted, it is fully rebuilt.
    """
    # Fail fast before writing anything: the merge requires shared storage.
    shared_root(warehouse.spark)
    warehouse.append_sales(delivery_id, sales)
    join_keys = ["t_dat", "sales_channel_id"]
    delivery_counts_df = materialize(
        warehouse.fact.read([delivery_id])
        .groupBy(*join_keys)
        .agg(F.count("*").alias("delivered")),
        "touched-days",
    )
    if warehouse.daily_sales.is_stored():
        affected_months_df = warehouse.fact.read(
            months=warehouse.fact.months(delivery_id)
        )
        affected_sales_df = null_safe_join(
            affected_months_df, delivery_counts_df, join_keys, "left_semi"
        )
    else:
        affected_sales_df = warehouse.fact.read()
    warehouse.daily_sales.upsert(delivery_id, daily_sales(affected_sales_df))

    action = (
        F.when(F.col("delivered").isNull(), "unchanged")
        .when(F.col("delivered") == F.col("items"), "inserted")
        .otherwise("updated")
    )
    delivery_counts_df = delivery_counts_df.select(
        sale_day(), sale_channel(), "delivered"
    )
    merged_df = null_safe_join(
        warehouse.daily_sales.read(), delivery_counts_df, ["date", "channel"], "left"
    )
    return merged_df.withColumn("action", action).drop("delivered")


@dataclass(frozen=True)
class CustomerScores:
    """An RFM mart updated incrementally from per-customer running totals, so merges never scan historical sales.

    `folder` contains the `customer_totals` and `rfm` tables. Totals are stored unrounded and rounded when scored.
    """

    spark: SparkSession
    folder: str
    buckets: int = DEFAULT_CUSTOMER_BUCKETS

    @property
    def totals(self) -> KeyedTable:
        return customer_table(
            self.spark, f"{self.folder}/customer_totals", TOTALS_SCHEMA, self.buckets
        )

    def read(self) -> DataFrame:
        """Read the stored RFM mart."""
        return parquet.read_committed(self.spark, self._rfm_path, MART_SCHEMAS["rfm"])

    def load(self, sales: DataFrame, as_of: date | None = None) -> None:
        """Rebuild the customer totals and RFM mart from the full history of cleaned sales."""
        self.totals.replace(rfm.customer_totals(sales))
        parquet.write_table(rfm.score_totals(self.totals.read(), as_of), self._rfm_path)

    def merge(
        self, delivery_id: str, sales: DataFrame, as_of: date | None = None
    ) -> DataFrame:
        """Merge cleaned sales, rescore all customers, and return those who are new or changed segment.

        Quartile boundaries can shift, so customers without new purchases may also change segment. The changes
        are written before the mart is overwritten, so a retry still returns them.
        """
        if not self.totals.is_stored():
            raise LookupError(
                f"{self.folder} holds no customer totals to merge into; load the history first"
            )
        self.totals.upsert(
            delivery_id, rfm.customer_totals(sales), combine=rfm.combine_totals
        )
        changes_path = (
            f"{self.totals.path}/_segment_changes/delivery={validate_name(delivery_id)}"
        )
        scores_df = rfm.score_totals(self.totals.read(), as_of).persist()
        try:
            if not parquet.is_committed(self.spark, changes_path):
                parquet.write_table(
                    rfm.segment_changes(self.read(), scores_df), changes_path
                )
            parquet.write_table(scores_df, self._rfm_path)
        finally:
            scores_df.unpersist()
        return parquet.scan_parquet(self.spark, changes_path)

    @property
    def _rfm_path(self) -> str:
        return f"{self.folder}/rfm"
