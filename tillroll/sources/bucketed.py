"""Tables bucketed by `customer_id`, for running multiple customer analyses on the same sales data.

Each analysis of the fact table starts with a shuffle by customer. Once bucketed, `customer_visits` and the
customer dimension can be grouped, windowed and joined by customer without further shuffles.
"""

from pyspark.sql import DataFrame


def save_bucketed_by_customer(
    df: DataFrame, table_name: str, path: str, num_buckets: int | None = None
) -> DataFrame:
    """Write a new bucketed table to `path`, register it in the session catalog as `table_name`, and read it back.

    Tables that will be joined need the same `num_buckets`, which defaults to `spark.sql.shuffle.partitions`.
    Bucket visits rather than sales to limit skew: all of a customer's rows go to one bucket, and visits per customer
    are bounded by the date range while sales are not.
    """
    spark = df.sparkSession
    num_buckets = num_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(num_buckets, "customer_id").write.bucketBy(
        num_buckets, "customer_id"
    )
    writer.saveAsTable(table_name, format="parquet", path=path)
    return spark.table(table_name)
