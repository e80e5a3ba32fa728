"""Maintain per-customer running totals from a sales stream."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.amounts import total
from tillroll.functions.dates import month_label, month_number_to_date
from tillroll.operators.cleaning import purchases
from tillroll.operators.cohorts import compute_retention
from tillroll.operators.rfm import score_totals
from tillroll.operators.timeline import collect_active_months
from tillroll.sources.tables import DEFAULT_CUSTOMER_BUCKETS, KeyedTable, customer_table
from tillroll.streaming.source import foreach_named_batch, start

TOTALS_SCHEMA = "customer_id string, months array<int>, last_purchase date, frequency bigint, spend double"


@dataclass(frozen=True)
class StreamingCustomerTotals:
    """Running totals with one row per customer, independent of arrival order. State never expires.

    The table itself is the state: each batch is aggregated by customer and merged into it, so customers are not
    duplicated in a state store. The RFM and retention marts are derived from it without rereading sales.
    """

    spark: SparkSession
    folder: str
    buckets: int = DEFAULT_CUSTOMER_BUCKETS

    @property
    def table(self) -> KeyedTable:
        return customer_table(
            self.spark, f"{self.folder}/customer_totals", TOTALS_SCHEMA, self.buckets
        )

    def start(self, sales: DataFrame, every: str | None = None) -> StreamingQuery:
        writer = foreach_named_batch(
            purchases(sales).select("customer_id", "t_dat", "price"), self.add_batch
        )
        return start(
            self.spark,
            writer,
            self.table.path,
            f"{self.folder}/customer_totals_checkpoint",
            every,
        )

    def add_batch(self, name: str, sales: DataFrame) -> None:
        totals = collect_active_months(
            sales,
            last_purchase=F.max("t_dat"),
            frequency=F.count("*"),
            spend=total("price"),
        )
        self.table.upsert(name, _combine(totals), _combine)

    def read(self) -> DataFrame:
        """Return each customer's cohort, last purchase date, active month count, item count and rounded spend."""
        return self.table.read().select(
            "customer_id",
            month_label(month_number_to_date(F.array_min("months"))).alias("cohort_ym"),
            "last_purchase",
            F.size("months").alias("active_months"),
            "frequency",
            F.round("spend", 2).alias("monetary"),
        )

    def rfm(self, as_of: date | None = None) -> DataFrame:
        """Compute the RFM mart from the current totals."""
        return score_totals(self.table.read(), as_of)

    def cohort_retention(self) -> DataFrame:
        """Compute the cohort retention mart from the current totals."""
        activity_df = self.table.read().selectExpr(
            "array_min(months) AS first_month", "explode(months) AS month"
        )
        return compute_retention(activity_df)


def _combine(totals: DataFrame) -> DataFrame:
    """Merge totals into one row per customer. `months` is bounded at one `month_number` per active month."""
    return totals.groupBy("customer_id").agg(
        F.array_distinct(F.flatten(F.collect_list("months"))).alias("months"),
        F.max("last_purchase").alias("last_purchase"),
        F.sum("frequency").alias("frequency"),
        total("spend").alias("spend"),
    )
