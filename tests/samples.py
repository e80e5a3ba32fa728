"""Small sample exports for tests. All customers, articles and sales are synthetic."""

import math
import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning
from tillroll.sources import exports

SALES_SCHEMA = pa.schema(
    {
        "t_dat": pa.timestamp("us"),
        "customer_id": pa.string(),
        "article_id": pa.int64(),
        "price": pa.float64(),
        "sales_channel_id": pa.int32(),
    }
)
CUSTOMERS_SCHEMA = pa.schema(
    {
        "customer_id": pa.string(),
        "fn": pa.float64(),
        "active": pa.float64(),
        "club_member_status": pa.string(),
        "fashion_news_frequency": pa.string(),
        "age": pa.float64(),
        "postal_code": pa.string(),
    }
)
ARTICLES_SCHEMA = pa.schema(
    {
        **dict.fromkeys(cleaning.ARTICLE_COLUMNS, pa.string()),
        **dict.fromkeys(("article_id", "product_code"), pa.int64()),
        **dict.fromkeys(
            ("product_type_no", "colour_group_code", "department_no"), pa.int32()
        ),
    }
)

# Date, customer, article, price and channel. Article 9 and customer "hal" have no dimension row; February has no sales.
SALES = [
    ("2019-12-30", "ann", 1, 10.0, 1),
    ("2019-12-30", "ann", 1, 10.0, 1),
    ("2019-12-31", "ann", 2, 20.0, 2),
    ("2019-12-31", "bob", 3, 5.0, 2),
    ("2019-12-31", "cem", 1, 1.0, 1),
    ("2020-01-01", "ann", 3, 30.0, 2),
    ("2020-01-15", "dee", 1, 1.0, 2),
    ("2020-01-15", "eva", 2, 1.01, 2),
    ("2020-03-01", "bob", 9, 7.0, 1),
    ("2020-03-01", "bob", 1, 8.0, 2),
    ("2020-03-10", "eva", 3, 12.0, 2),
    ("2020-03-20", "fay", 2, 15.0, 1),
    ("2020-03-20", "hal", 1, 4.0, 2),
    ("2020-03-31", "ann", 2, 25.0, 2),
]

# Customer, newsletter flag, club status and age. "gus" has no purchases.
CUSTOMERS = [
    ("ann", 1, "ACTIVE", 25),
    ("bob", None, "ACTIVE", 45),
    ("cem", 1, None, 17),
    ("dee", None, "CLOSED", None),
    ("eva", None, "ACTIVE", 18),
    ("fay", 1, "ACTIVE", 35),
    ("gus", None, "ACTIVE", -3),
]

# Article, product group and department. Article 4 has no sales.
ARTICLES = [
    (1, "Tops", "Jersey"),
    (2, "Tops", "Knit"),
    (3, "Swim", "Beach"),
    (4, "Shoes", "Boots"),
]


def make_raw_sales(rows: Iterable[Sequence]) -> pa.Table:
    parsed_rows = (
        (timestamp and datetime.fromisoformat(str(timestamp)), *rest)
        for timestamp, *rest in rows
    )
    return _table(parsed_rows, SALES_SCHEMA.names, SALES_SCHEMA)


def make_raw_customers(rows: Iterable[Sequence]) -> pa.Table:
    columns = [
        "customer_id",
        "fn",
        "club_member_status",
        "age",
        "active",
        "fashion_news_frequency",
    ]
    return _table(rows, columns, CUSTOMERS_SCHEMA)


def make_raw_articles(rows: Iterable[Sequence]) -> pa.Table:
    columns = [
        "article_id",
        "product_group_name",
        "department_name",
        "index_group_name",
        "colour_group_name",
    ]
    return _table(rows, [*columns, "prod_name", "detail_desc"], ARTICLES_SCHEMA)


def make_sales_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return cleaning.fact_transaction(
        spark.createDataFrame(
            make_raw_sales(rows).cast(_DATED_SALES_SCHEMA, safe=False)
        )
    )


def make_customers_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return cleaning.dim_customer(spark.createDataFrame(make_raw_customers(rows)))


def make_articles_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return cleaning.dim_article(spark.createDataFrame(make_raw_articles(rows)))


def write_exports(
    folder: Path,
    sales: Sequence = (),
    customers: Sequence = (),
    articles: Sequence = (),
    late_sales: Sequence = (),
) -> str:
    """Write raw Parquet exports to `folder`, splitting the sales across three files in input order."""
    sales_dir = folder / f"{exports.SALES}.parquet"
    sales_dir.mkdir(parents=True)
    part_size = math.ceil(len(sales) / 3)
    for part in range(3):
        pq.write_table(
            make_raw_sales(sales[part * part_size : (part + 1) * part_size]),
            sales_dir / f"part-{part}.parquet",
        )
    pq.write_table(make_raw_sales(late_sales), folder / f"{exports.LATE_SALES}.parquet")
    pq.write_table(
        make_raw_customers(customers), folder / f"{exports.CUSTOMERS}.parquet"
    )
    pq.write_table(make_raw_articles(articles), folder / f"{exports.ARTICLES}.parquet")
    return str(folder)


# Distinct customer IDs that differ only in case, whitespace or Unicode normalization form.
LOOKALIKE_IDS = ["", " ", "kim", "Kim", "kim ", "zo\u00eb", "zoe\u0308"]

# Prices whose sums and means often produce half-cent rounding ties, plus refunds, free items and missing values.
EDGE_CASE_PRICES = [
    0.005,
    0.015,
    0.025,
    0.05,
    0.1,
    0.2,
    1.005,
    0.0333333333333,
    250.0,
    0.0,
    -0.125,
    math.nan,
    None,
]


def generate_edge_case_sales(min_rows: int, seed: int) -> list[tuple]:
    """Generate sales with nulls in all columns, duplicates, empty months and skew (one customer has 1/3 of rows)."""
    rng = random.Random(seed)
    days = [datetime(2018, 7, 1) + timedelta(offset) for offset in range(860)]
    days = [day for day in days if (day.year, day.month) not in {(2019, 2), (2019, 11)}]
    customer_ids = [
        *LOOKALIKE_IDS,
        None,
        *(f"buyer-{i}" for i in range(seed, seed + 90)),
    ]
    rows = []
    while len(rows) < min_rows:
        timestamp = rng.choice(days) + rng.choice(
            [timedelta(), timedelta(days=1, microseconds=-1)]
        )
        row = (
            timestamp if rng.random() > 0.03 else None,
            (
                rng.choices(customer_ids, range(len(customer_ids), 0, -1))[0]
                if rng.random() > 1 / 3
                else "walk-in"
            ),
            rng.choice([None, *range(1, 46)]) if rng.random() > 1 / 3 else 1,
            rng.choice(EDGE_CASE_PRICES),
            rng.choices([1, 2, 9, -1, None], [8, 12, 1, 1, 2])[0],
        )
        rows.extend([row] * rng.choice([1, 1, 1, 2, 3]))
    return [*rows, ("2019-05-05", f"unpriced-{seed}", 2, math.nan, None)]


def write_edge_case_exports(folder: Path) -> str:
    rng = random.Random(0)
    flags = [1, 1, 0, 2, math.nan, None]
    ages = [
        -1,
        -0.5,
        0,
        17.9,
        18,
        24.9,
        25,
        34,
        35,
        44.5,
        45,
        120,
        3e9,
        math.inf,
        math.nan,
        None,
    ]
    statuses = ["ACTIVE", "ACTIVE", "ACTIVE", "active", "ACTIVE ", "", None]
    customers = [
        (
            customer_id,
            *map(
                rng.choice, (flags, statuses, ages, flags, ["weekly", "WEEKLY", None])
            ),
        )
        for customer_id in [
            "walk-in",
            "unpriced-0",
            "idle",
            *LOOKALIKE_IDS,
            *(f"buyer-{i}" for i in range(5, 90)),
        ]
    ]
    groups = [
        "Tops",
        "tops",
        "Tops ",
        "Décor",
        "Hosiery",
        "",
        None,
        *(f"Group {i}" for i in range(6)),
    ]
    departments = ["Women Outdoor", "Men Basics", "men basics", None]
    attributes = (
        groups,
        departments,
        ["Women", "Men", "Kids", None],
        ["Soot", "Moss", None],
        ["Tee", None],
        ["", None],
    )
    articles = [(i, *map(rng.choice, attributes)) for i in range(1, 41)] + [
        (2**40, "Unsold", None)
    ]
    return write_exports(
        folder,
        generate_edge_case_sales(1500, seed=0),
        customers,
        articles,
        generate_edge_case_sales(150, seed=20),
    )


_DATED_SALES_SCHEMA = SALES_SCHEMA.set(0, pa.field("t_dat", pa.date32()))


def _table(
    rows: Iterable[Sequence], columns: Sequence[str], schema: pa.Schema
) -> pa.Table:
    """Build an Arrow table, mapping row values to `columns` by position. Omitted columns are null."""
    return pa.Table.from_pylist([dict(zip(columns, row)) for row in rows], schema)
