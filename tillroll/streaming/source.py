"""Streaming file source for sales, and shared helpers for starting streaming queries."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillroll.operators.cleaning import fact_transaction
from tillroll.sources import parquet

RAW_SALES_SCHEMA = "t_dat timestamp_ntz, customer_id string, article_id bigint, price double, sales_channel_id int"

# By default Spark skips files a week older than the newest, which can drop late deliveries with preserved mtimes.
UNLIMITED_FILE_AGE = "36500d"


def read_sales_stream(
    spark: SparkSession,
    path: str,
    max_files_per_batch: int | None = None,
    schema: str = RAW_SALES_SCHEMA,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream cleaned sales from Parquet files found recursively under a directory or matching a glob pattern.

    Set either limit to split a backlog across micro-batches. Otherwise, all pending files form a single batch.
    """
    limits = {
        "maxFilesPerTrigger": max_files_per_batch,
        "maxBytesPerTrigger": max_bytes_per_batch,
    }
    limits = {name: value for name, value in limits.items() if value is not None}
    if len(limits) > 1:
        raise ValueError("a batch is limited by files or by bytes, not by both")
    reader = spark.readStream.schema(schema).options(
        maxFileAge=UNLIMITED_FILE_AGE, recursiveFileLookup=True, **limits
    )
    return fact_transaction(reader.parquet(path))


def foreach_named_batch(
    df: DataFrame, write_batch: Callable[[str, DataFrame], None]
) -> DataStreamWriter:
    """Pass each micro-batch to `write_batch`, with a name that is stable across replays after a restart."""
    return df.writeStream.foreachBatch(
        lambda batch_df, batch_id: write_batch(f"stream-{batch_id:010d}", batch_df)
    )


def start(
    spark: SparkSession,
    writer: DataStreamWriter,
    table_path: str,
    checkpoint_path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that writes to `table_path`. Raise `ValueError` if the checkpoint does not belong to the table.

    `every` is a trigger interval such as "10 minutes". If `None`, the query processes all available files and stops.
    """
    _bind_table_to_checkpoint(spark, table_path, checkpoint_path)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", checkpoint_path).start()


def _bind_table_to_checkpoint(
    spark: SparkSession, table_path: str, checkpoint_path: str
) -> None:
    """Assign a shared stream ID to a new table and its checkpoint, and validate it on subsequent runs.

    Batch IDs are scoped to a checkpoint. With a different checkpoint, new batches would be skipped as already
    applied, and a table missing its earlier batches would never have them replayed.
    """
    id_paths = [
        f"{directory}/_stream_id" for directory in (checkpoint_path, table_path)
    ]
    checkpoint_stream_id, table_stream_id = (
        parquet.read_metadata(spark, id_path) for id_path in id_paths
    )
    if table_stream_id is None and not parquet.exists(
        spark, f"{checkpoint_path}/offsets"
    ):
        stream_id = uuid.uuid4().hex
        for id_path in id_paths:
            parquet.write_note(spark, id_path, stream_id)
    elif table_stream_id is None or table_stream_id != checkpoint_stream_id:
        raise ValueError(
            f"{checkpoint_path} is not the checkpoint that {table_path} was written with; restore or renew both"
        )
