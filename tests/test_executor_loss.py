"""Test that job results are unchanged when simulated executor loss removes shuffle outputs and cached blocks."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tests.support import assert_matches_sql
from tillroll.queries.catalog import discover_queries

QUERIES = discover_queries()


def simulate_executor_loss(spark) -> None:
    sc = spark.sparkContext
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in sc._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, False)


@pytest.mark.parametrize(
    "name",
    ["build_warehouse", "merge_late_rfm", "stream_monthly_metrics", "win_back_tiers"],
)
def test_job_recovers_from_repeated_executor_loss(spark, awkward_folder, name):
    def check_query() -> None:
        assert_matches_sql(
            QUERIES[name].run(spark, awkward_folder), QUERIES[name].sql, awkward_folder
        )

    with ThreadPoolExecutor(1) as pool:
        future, delay_seconds = pool.submit(check_query), 0.1
        # Back off exponentially between failures so the job can finish regardless of machine speed.
        while wait([future], delay_seconds).not_done:
            simulate_executor_loss(spark)
            delay_seconds *= 1.15
        future.result()
