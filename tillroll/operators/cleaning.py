"""Transform raw exports into the star schema. Cleaning normalizes values and types, and never drops rows."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Catalogue columns retained in the warehouse.
ARTICLE_COLUMNS = (
    "article_id",
    "product_code",
    "prod_name",
    "product_type_name",
    "product_group_name",
    "graphical_appearance_name",
    "colour_group_name",
    "perceived_colour_value_name",
    "perceived_colour_master_name",
    "department_name",
    "index_name",
    "index_group_name",
    "section_name",
    "garment_group_name",
    "detail_desc",
)

# Customer columns required by downstream analyses; an export may contain more.
CUSTOMER_COLUMNS = ("customer_id", "fn", "active", "club_member_status", "age")

# Schema of the fact table, which has one row per item sold.
SALES_TYPES = {
    "t_dat": "date",
    "customer_id": "string",
    "article_id": "bigint",
    "price": "double",
    "sales_channel_id": "int",
}


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Raise `ValueError` listing any missing required columns. Matching is case-insensitive, as in Spark."""
    present = {name.lower() for name in df.columns}
    missing = [name for name in required if name.lower() not in present]
    if missing:
        raise ValueError(f"{table_name} lacks required columns: {', '.join(missing)}")


def dim_article(raw_articles: DataFrame) -> DataFrame:
    """Select the catalogue's analysis columns, replacing null descriptions with an empty string."""
    require_columns(raw_articles, ARTICLE_COLUMNS, "the article export")
    return raw_articles.select(*ARTICLE_COLUMNS).withColumn(
        "detail_desc", F.coalesce("detail_desc", F.lit(""))
    )


def dim_customer(raw_customers: DataFrame) -> DataFrame:
    """Fill missing customer flags with 0 and cast age to an integer. Unparseable or negative ages become null."""
    require_columns(raw_customers, CUSTOMER_COLUMNS, "the customer export")
    age = F.col("age").try_cast("int")
    return raw_customers.withColumns(
        {
            "fn": _flag_or_zero("fn"),
            "active": _flag_or_zero("active"),
            "age": F.when(age >= 0, age),
        }
    )


def fact_transaction(raw_sales: DataFrame) -> DataFrame:
    """Cast sales to the fact table schema, at day grain. Duplicate rows are kept because each is an item sold."""
    require_columns(raw_sales, SALES_TYPES, "the sales export")
    typed = raw_sales.select(
        *(
            F.col(name).cast(data_type).alias(name)
            for name, data_type in SALES_TYPES.items()
        )
    )
    return typed.withColumn("price", nan_as_null("price"))


def purchases(sales: DataFrame) -> DataFrame:
    """Filter to sales with a non-null customer ID and date, as customer analyses require."""
    return sales.where(is_valid_purchase())


def is_valid_purchase() -> Column:
    return F.col("customer_id").isNotNull() & F.col("t_dat").isNotNull()


def item_count(sales: DataFrame, condition: Column | None = None) -> Column:
    """Return an aggregate expression that counts items sold, optionally filtered by `condition`.

    Pre-aggregated rows, such as those of `customer_visits`, are weighted by their `items` column.
    """
    items = F.col("items") if "items" in sales.columns else F.lit(1)
    return F.coalesce(
        F.sum(items if condition is None else F.when(condition, items)), F.lit(0)
    )


def nan_as_null(column: str) -> Column:
    return F.nanvl(column, F.lit(None).cast("double"))


def _flag_or_zero(column: str) -> Column:
    return F.coalesce(nan_as_null(column), F.lit(0.0))
