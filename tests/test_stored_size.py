"""Test that warehouse tables store each long customer ID roughly once rather than once per sale."""

from pathlib import Path

from tillroll.sources.warehouse import FACT, Warehouse


def test_hashed_ids_compress_below_text_size_regardless_of_repetition(spark, tmp_path):
    num_buyers = 40_000
    warehouse = Warehouse(spark, str(tmp_path))
    # Synthetic customers, each with three baskets of two items.
    sales = spark.range(6 * num_buyers, numPartitions=1).selectExpr(
        "DATE '2020-01-05' AS t_dat",
        f"sha2(string(id div 2 % {num_buyers}), 256) AS customer_id",
        "1L AS article_id",
        "1D AS price",
        "1 AS sales_channel_id",
    )
    for table, df in {
        FACT: sales,
        "dim_customer": sales.select("customer_id").distinct(),
    }.items():
        warehouse.replace(table, df)
        assert (
            sum(
                file.stat().st_size
                for file in Path(warehouse.path(table)).rglob("*.parquet")
            )
            < 56 * num_buyers
        )
