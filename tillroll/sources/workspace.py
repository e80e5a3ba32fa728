"""Scratch directories on storage that is shared by all executors and survives executor loss."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.parquet import resolve_hadoop_path, write_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return _local_root()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under `shared_root`."""
    return f"{shared_root(spark)}/tillroll/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to a scratch directory, deleted on application exit, and read it back.

    The result survives executor loss and is never recomputed. Spark also gets accurate size statistics, so it
    can broadcast a small aggregate up front instead of first shuffling the large side of the join.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    write_table(rows, path)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_table(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the directory when the context exits. Intended for long-running jobs."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    try:
        write_table(rows, path)
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        file_system.delete(hadoop_path, True)


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="tillroll-")
