"""Named warehouse datasets available to charts and ad hoc SQL. The fact table is not exposed."""

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillroll.operators.audiences import (
    AGE_GROUP_SPEND_DATASET,
    MEMBER_NEWS_VALUE_DATASET,
    adapt_sql_for_stored_tables,
)
from tillroll.sources import parquet
from tillroll.sources.datasets import Datasets, view_prefix
from tillroll.sources.warehouse import DIMENSIONS, MART_SCHEMAS, MARTS, Warehouse

TIME_AXES = {"monthly_metrics": "month_date", "category_monthly": "month_date"}
SQL_DATASETS = {
    "age_group_spend": adapt_sql_for_stored_tables(AGE_GROUP_SPEND_DATASET),
    "member_news_value": adapt_sql_for_stored_tables(MEMBER_NEWS_VALUE_DATASET),
}

# Warehouse subdirectory that stores the SQL definitions of user-saved datasets.
SAVED = "saved_datasets"


def open_datasets(warehouse: Warehouse, prefix: str | None = None) -> Datasets:
    """Return a registry of the marts, dimensions, built-in SQL datasets and saved datasets.

    Views are registered lazily as `<prefix><dataset>`. The prefix defaults to the warehouse folder's `view_prefix`.
    """
    spark, folder = warehouse.spark, warehouse.folder
    saved_sql = {
        entry.removeprefix(f"{SAVED}/").removesuffix(".json"): sql
        for entry in parquet.list_entries(spark, folder, SAVED, "*.json")
        if (sql := parquet.read_metadata(spark, f"{folder}/{entry}"))
    }
    table_sql = {name: _table_sql(warehouse, name) for name in (*MARTS, *DIMENSIONS)}
    return Datasets(
        spark,
        view_prefix(spark, folder) if prefix is None else prefix,
        saved_sql | table_sql | SQL_DATASETS,
    )


def register_datasets(warehouse: Warehouse, prefix: str | None = None) -> Datasets:
    """Eagerly register a view for every dataset. Raises `QueryError` if a table or time column is missing."""
    datasets = open_datasets(warehouse, prefix)
    datasets.create_views()
    return datasets


def save_dataset(
    warehouse: Warehouse, name: str, sql: str, prefix: str | None = None
) -> DataFrame:
    """Save a query over existing datasets as a new dataset that persists across sessions, and return it.

    Only the SQL is stored, so results reflect the current warehouse data. Existing definitions are not overwritten.
    """
    datasets = open_datasets(warehouse, prefix)
    is_new = name not in datasets.names()
    dataset_df = datasets.define(name, sql)
    if is_new:
        parquet.write_note(
            warehouse.spark, f"{warehouse.folder}/{SAVED}/{name}.json", sql
        )
    return dataset_df


def _table_sql(warehouse: Warehouse, table: str) -> str:
    columns = (
        StructType.fromDDL(MART_SCHEMAS[table]).names
        if table in MART_SCHEMAS
        else ["*"]
    )
    exprs = (
        f"try_cast({name} AS DATE) AS {name}" if name == TIME_AXES.get(table) else name
        for name in columns
    )
    return f"SELECT {', '.join(exprs)} FROM parquet.`{warehouse.path(table).replace('`', '``')}`"
