"""Read-only checks of a stored warehouse."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.dates import month_label
from tillroll.operators import audit, overview
from tillroll.operators.overview import unpivot_metrics
from tillroll.operators.relational import union_all
from tillroll.operators.rfm import segment_profile
from tillroll.sources.warehouse import FACT, Warehouse

# The marts that each check reads.
INSPECTED_MARTS = ("daily_sales", "monthly_metrics", "rfm", "cohort_retention")
RECONCILED_MARTS = ("daily_sales", "monthly_metrics", "rfm", "category_monthly")


def inspect_warehouse(spark: SparkSession, warehouse_folder: str) -> DataFrame:
    """Return summary metrics as `(figure, label, value)` rows. Only the overall totals scan the fact table."""
    read = Warehouse(spark, warehouse_folder).read
    monthly_df = read("monthly_metrics")
    coverage_cols = {
        "first_month": _yyyymm("first_month"),
        "last_month": _yyyymm("last_month"),
        "months": "months",
    }
    month_cols = {
        "month_gmv": "gmv",
        "month_items": "items",
        "month_customers": "customers",
    }
    segment_cols = {
        "segment_customers": "customers",
        "segment_spend": "spend",
        "segment_share": "customer_share",
    }
    group_cols = {"group_articles": "articles"}
    return union_all(
        [
            overview.overall_totals(read(FACT), monthly_df),
            unpivot_metrics(
                overview.channel_share(read("daily_sales")),
                {"channel_share": "share"},
                "channel",
            ),
            unpivot_metrics(overview.month_coverage(monthly_df), coverage_cols),
            unpivot_metrics(
                overview.first_last_months(monthly_df),
                month_cols,
                month_label("month_date"),
            ),
            unpivot_metrics(segment_profile(read("rfm")), segment_cols, "segment"),
            _unpivot_columns(overview.retention_overview(read("cohort_retention"))),
            _unpivot_columns(overview.repurchase_overview(monthly_df)),
            unpivot_metrics(
                overview.top_groups_by_sku(read("dim_article")),
                group_cols,
                "product_group",
            ),
        ]
    )


def reconcile_marts(spark: SparkSession, warehouse_folder: str) -> DataFrame:
    """Reconcile the stored marts against the star schema. A stale or corrupt mart is reported as not `balanced`."""
    read = Warehouse(spark, warehouse_folder).read
    return audit.mart_reconciliation(
        read(FACT), read("dim_article"), {name: read(name) for name in RECONCILED_MARTS}
    )


def _yyyymm(date_col: str) -> Column:
    return F.year(date_col) * 100 + F.month(date_col)


def _unpivot_columns(df: DataFrame) -> DataFrame:
    return unpivot_metrics(df, {name: name for name in df.columns})
