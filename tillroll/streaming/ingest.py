"""Load a stream of sales into the warehouse's fact table."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillroll.sources.tables import STREAM
from tillroll.sources.warehouse import Warehouse
from tillroll.streaming.source import start


def start_fact_ingest(
    sales: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Append sales through Spark's file sink, which commits each micro-batch exactly once, even on replay.

    The checkpoint is inside the fact table's directory, so a full build resets both the data and the checkpoint.
    """
    fact = warehouse.fact
    return start(
        warehouse.spark,
        fact.stream_writer(sales),
        fact.folder(STREAM),
        f"{fact.path}/_checkpoint",
        every,
    )
