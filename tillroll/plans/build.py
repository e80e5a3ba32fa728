"""Build the warehouse from raw exports, or rebuild its marts from the existing star schema."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import categories, cleaning, cohorts, rfm, sales
from tillroll.operators.histories import (
    bought_articles,
    customer_histories,
    shopping_days,
    with_text_ids,
)
from tillroll.session import run_concurrently
from tillroll.sources.exports import SALES, Exports
from tillroll.sources.parquet import head_sample, create_literal_df
from tillroll.sources.tables import FULL_LOAD
from tillroll.sources.warehouse import FACT, MARTS, Warehouse

log = logging.getLogger(__name__)


def build_warehouse(
    spark: SparkSession,
    raw_dir: str,
    warehouse_dir: str,
    *,
    sample: int = 0,
    marts_only: bool = False,
    as_of: date | None = None,
    paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Build all eight tables, and return each one's `table_name`, `action` (kept or rebuilt) and `row_count`.

    `sample` limits the load to the first N sales; 0 loads them all. `as_of` is the reference date for recency and
    defaults to the latest sale date loaded. `paths` overrides the default locations of exports under `raw_dir`.

    With `marts_only`, the star schema is reused and no raw files are read, provided the fact table is non-empty.
    Otherwise it falls back to a full build, so it can also be used to resume after a failure at any point.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    is_full_load = not (marts_only and warehouse.has_sales())
    if is_full_load:
        load_star_schema(Exports(spark, raw_dir, paths or {}), warehouse, sample)
    refresh_marts(warehouse, as_of)
    counts = warehouse.row_counts().collect()
    summary = [
        (name, "rebuilt" if is_full_load or name in MARTS else "kept", row_count)
        for name, row_count in counts
    ]
    for row in summary:
        log.info("%s %s: %d rows", *row)
    return create_literal_df(
        spark, summary, "table_name string, action string, row_count bigint"
    )


def load_star_schema(exports: Exports, warehouse: Warehouse, sample: int = 0) -> None:
    """Overwrite both dimensions and the fact table. All three exports are validated before anything is written.

    The fact table is committed last, so a non-empty fact table means that the load completed.
    """
    fact = cleaning.fact_transaction(
        head_sample(exports.spark, exports.path(SALES), sample)
    )
    writes = [
        partial(warehouse.fact.stage_replacement, FULL_LOAD, fact),
        partial(warehouse.replace, "dim_article", exports.articles),
        partial(warehouse.replace, "dim_customer", exports.customers),
    ]
    if warehouse.fact.deliveries():
        # Replace an existing fact table first, or after a failure it would make a partial dimension load look complete.
        writes.pop(0)()
    run_concurrently(warehouse.spark, lambda write: write(), writes)
    warehouse.fact.commit(FULL_LOAD)


def refresh_marts(
    warehouse: Warehouse, as_of: date | None = None, marts: Sequence[str] = MARTS
) -> None:
    """Rebuild the marts from the stored star schema. They all share one shuffle by customer."""
    if not marts:
        return
    fact = warehouse.read(FACT)
    sales_df, catalogue = fact, None
    if "category_monthly" in marts:
        sales_df, catalogue = categories.collapse_articles_by_category(
            fact, warehouse.read("dim_article")
        )
    with customer_histories(sales_df, with_articles=catalogue is not None) as histories:
        mart_builders = {
            "daily_sales": lambda: sales.daily_sales(fact, shopping_days(histories)),
            "monthly_metrics": lambda: sales.monthly_metrics(histories),
            "rfm": lambda: with_text_ids(rfm.rfm(histories, as_of)),
            "cohort_retention": lambda: cohorts.cohort_retention(histories),
            "category_monthly": lambda: categories.category_monthly(
                sales_df, catalogue, bought_articles(histories)
            ),
        }
        run_concurrently(
            warehouse.spark,
            lambda mart: warehouse.replace(mart, mart_builders[mart]()),
            marts,
        )
