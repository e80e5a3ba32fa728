"""Warehouse storage: a star schema and five marts, stored as Parquet tables under one directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.cleaning import SALES_TYPES
from tillroll.sources.parquet import (
    COMPACT,
    read_committed,
    table_row_counts,
    write_table,
)
from tillroll.sources.tables import FULL_LOAD, DeliveryTable, KeyedTable

FACT = "fact_transaction"
DIMENSIONS = ("dim_article", "dim_customer")

FACT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in SALES_TYPES.items()
)
MART_SCHEMAS = {
    "daily_sales": (
        "date date, channel int, gmv double, items bigint, customers bigint, articles bigint, avg_price double"
    ),
    "monthly_metrics": (
        "month_date date, channel int, gmv double, items bigint, customers bigint, repeat_customers bigint, "
        "repurchase_rate double"
    ),
    "rfm": (
        "customer_id string, recency_days int, frequency bigint, monetary double, r_score int, f_score int, "
        "m_score int, rfm_score string, segment string"
    ),
    "cohort_retention": (
        "cohort_ym string, month_index int, active_customers bigint, cohort_size bigint, retention_rate double"
    ),
    "category_monthly": (
        "month string, month_date date, product_group string, department string, gmv double, items bigint, "
        "customers bigint"
    ),
}
MARTS = tuple(MART_SCHEMAS)
TABLES = (*DIMENSIONS, FACT, *MARTS)


@dataclass(frozen=True)
class Warehouse:
    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        if table not in TABLES:
            raise ValueError(f"the warehouse has no table {table!r}")
        return f"{self.folder}/{table}"

    @property
    def fact(self) -> DeliveryTable:
        return DeliveryTable(
            self.spark, self.path(FACT), FACT_SCHEMA, day_column="t_dat"
        )

    @property
    def daily_sales(self) -> KeyedTable:
        name = "daily_sales"
        return KeyedTable(
            self.spark,
            self.path(name),
            MART_SCHEMAS[name],
            ("date", "channel"),
            "year",
            "year(date)",
        )

    def read(self, table: str) -> DataFrame:
        if table == FACT:
            return self.fact.read()
        if table in DIMENSIONS:
            return read_committed(self.spark, self.path(table))
        df = read_committed(self.spark, self.path(table), MART_SCHEMAS[table])
        return df.drop(self.daily_sales.partition)

    def replace(self, table: str, df: DataFrame) -> None:
        if table == FACT:
            self.fact.stage_replacement(FULL_LOAD, df)
            self.fact.commit(FULL_LOAD)
        elif table == "daily_sales":
            self.daily_sales.replace(df)
        else:
            write_table(df, self.path(table), **COMPACT)

    def append_sales(self, delivery: str, sales: DataFrame) -> None:
        """Append cleaned sales to the fact table. Idempotent per delivery name."""
        self.fact.put(delivery, sales)

    def has_sales(self) -> bool:
        return not self.fact.read().isEmpty()

    def row_counts(self) -> DataFrame:
        return table_row_counts({table: self.read(table) for table in TABLES})
