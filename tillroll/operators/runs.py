"""Aggregation on high-cardinality keys with bounded memory per task.

Before a shuffle, a `groupBy` holds every key of an input split, and it always shuffles by all of its keys. Here rows
are pre-aggregated in fixed-size chunks, and the caller chooses the shuffle keys and the number of partitions.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

MIN_ROWS_PER_TASK = 20_000
MAX_ROWS_PER_TASK = 250_000


def estimate_num_partitions(df: DataFrame) -> int:
    """Return enough partitions to stay within `MAX_ROWS_PER_TASK`, using all cores if there are enough rows.

    This triggers a count of `df`.
    """
    row_count = df.count()
    cores = df.sparkSession.sparkContext.defaultParallelism
    return max(
        math.ceil(row_count / MAX_ROWS_PER_TASK),
        min(row_count // MIN_ROWS_PER_TASK, cores),
        1,
    )


def aggregate_partition_chunks(
    df: DataFrame,
    aggregate_fn: Callable[[pa.Table], pa.Table],
    schema: StructType | str,
    chunk_bytes: int,
) -> DataFrame:
    """Apply `aggregate_fn` to each partition in chunks of about `chunk_bytes`, without a shuffle."""

    def aggregate_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, buffered_bytes = [], 0
        for batch in batches:
            chunk.append(batch)
            buffered_bytes += batch.nbytes
            if buffered_bytes >= chunk_bytes:
                yield from aggregate_fn(pa.Table.from_batches(chunk)).to_batches(10_000)
                chunk, buffered_bytes = [], 0
        if chunk:
            yield from aggregate_fn(pa.Table.from_batches(chunk)).to_batches(10_000)

    return df.mapInArrow(aggregate_chunks, schema)
