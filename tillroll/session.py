"""Default Spark settings and a helper for running independent jobs concurrently."""

import re
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SETTINGS = {
    # Tables of unknown size get no join hints. AQE broadcasts a join side only if it is below the threshold,
    # and otherwise splits shuffle partitions that are skewed by best-selling articles.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every partition of a dimension is below this size, to avoid sorting the sales.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sales arrive roughly in time order, so each task writes only a few month partitions and can skip sorting by month.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

MAX_CONCURRENT_JOBS = 8


def apply_default_settings(spark: SparkSession) -> SparkSession:
    """Apply any `SETTINGS` not already configured by the deployment. None of them affect query results."""
    spark_conf = spark.sparkContext.getConf()
    for key, value in SETTINGS.items():
        if not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def get_min_heap_bytes(spark: SparkSession) -> int:
    """Return the smallest heap size, in bytes, across the JVMs that hold broadcast tables (driver and executors)."""
    sc = spark.sparkContext
    memory_keys = ["spark.driver.memory"]
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        memory_keys.append("spark.executor.memory")

    def get_heap_bytes(key: str) -> int:
        size, unit = re.match(
            r"\s*(\d+)([bkmgtp]?)", sc.getConf().get(key, "1g").lower()
        ).groups()
        return int(size) * 1024 ** "bkmgtp".index(unit or "m")

    return min(map(get_heap_bytes, memory_keys))


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` for each item concurrently, so that low-parallelism final stages do not leave the cluster idle.

    Results are in the order of `items`. Threads inherit the caller's job group and tags, so cancellation still works.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
