"""Test that streaming jobs match their batch equivalents regardless of batching, arrival order or restarts."""

import os
import random
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests import samples
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    executed_operators,
    sorted_rows,
    crash_before,
)
from tillroll.operators.sales import monthly_metrics
from tillroll.queries import categories, streams
from tillroll.sources import parquet
from tillroll.sources.exports import SALES, Exports
from tillroll.sources.tables import FULL_LOAD, STREAM
from tillroll.sources.warehouse import FACT, Warehouse
from tillroll.sources.workspace import scratch_table
from tillroll.streaming import marts
from tillroll.streaming.customers import StreamingCustomerTotals
from tillroll.streaming.ingest import start_fact_ingest
from tillroll.streaming.source import read_sales_stream


class LandingZone:
    """A landing directory that receives an export's sales in random order, split across three files."""

    def __init__(self, exports: Exports, folder) -> None:
        self._sales = pq.read_table(exports.path(SALES))
        self._order = random.Random(1).sample(range(len(self._sales)), len(self._sales))
        self._folder = folder
        folder.mkdir()
        self.stream = read_sales_stream(
            exports.spark, str(folder), max_files_per_batch=1
        )

    def receive(self, part: int) -> None:
        pq.write_table(
            self._sales.take(self._order[part::3]), self._folder / f"{part}.parquet"
        )

    def receive_empty_file(self) -> None:
        pq.write_table(samples.make_raw_sales([]), self._folder / "empty.parquet")


@pytest.fixture
def exports(spark, awkward_folder) -> Exports:
    return Exports(spark, awkward_folder)


@pytest.fixture
def landing(exports, tmp_path) -> LandingZone:
    return LandingZone(exports, tmp_path / "landing")


@pytest.mark.parametrize(
    "open_table, sql",
    [
        (
            lambda exports, folder: marts.live_daily_sales(exports.spark, folder),
            streams.STREAM_DAILY_SALES_SQL,
        ),
        (
            lambda exports, folder: marts.live_monthly_metrics(exports.spark, folder),
            streams.STREAM_MONTHLY_METRICS_SQL,
        ),
        (
            lambda exports, folder: marts.create_streaming_category_mart(
                exports.spark, folder, exports.articles
            ),
            categories.CATEGORY_MONTHLY_SQL,
        ),
        (
            lambda exports, folder: StreamingCustomerTotals(exports.spark, folder, 2),
            streams.STREAM_CUSTOMER_TOTALS_SQL,
        ),
    ],
    ids=["daily", "monthly", "category", "customers"],
)
def test_streaming_table_is_idempotent_under_batch_replay(
    exports, landing, tmp_path, open_table, sql
):
    table = open_table(exports, str(tmp_path / "live"))
    for part in (0, 1):
        landing.receive(part)
        with crash_before(parquet, "write_marker"), pytest.raises(
            StreamingQueryException
        ):
            table.start(landing.stream).awaitTermination()
        table.start(landing.stream).awaitTermination()
    landing.receive_empty_file()
    landing.receive(2)
    table.start(landing.stream).awaitTermination()
    assert_matches_sql(table.read(), sql, exports.folder)


def test_crash_between_mart_and_seen_ids_writes_does_not_double_count(
    spark, shop, tmp_path
):
    mart = marts.live_monthly_metrics(spark, str(tmp_path))
    for batch_name in ("first", "second"):
        with crash_before(marts.StreamingMart, "_news"), pytest.raises(SimulatedCrash):
            mart.add_batch(batch_name, shop.sales)
        for _ in range(2):
            mart.add_batch(batch_name, shop.sales)
    assert_same_rows(mart.read(), monthly_metrics(shop.sales.union(shop.sales)))


@pytest.mark.parametrize(
    "start_job, table, checkpoint",
    [
        (
            lambda df, *args: start_fact_ingest(df, Warehouse(*args)),
            f"{FACT}/delivery=stream",
            f"{FACT}/_checkpoint",
        ),
        (
            lambda df, *args: marts.live_daily_sales(*args).start(df),
            "daily_sales",
            "daily_sales_checkpoint",
        ),
        (
            lambda df, *args: StreamingCustomerTotals(*args).start(df),
            "customer_totals",
            "customer_totals_checkpoint",
        ),
    ],
    ids=["ingest", "mart", "customers"],
)
def test_start_rejects_mismatched_table_and_checkpoint(
    spark, landing, tmp_path, start_job, table, checkpoint
):
    landing.receive(0)
    for name in ("own", "other"):
        start_job(landing.stream, spark, str(tmp_path / name)).awaitTermination()
    mismatches = {
        "new": {table: "own"},
        "foreign": {table: "own", checkpoint: "other"},
        "lost": {checkpoint: "own"},
    }
    for name, sources in mismatches.items():
        for subdir, source in sources.items():
            shutil.copytree(tmp_path / source / subdir, tmp_path / name / subdir)
        with pytest.raises(ValueError, match="not the checkpoint"):
            start_job(landing.stream, spark, str(tmp_path / name))


def test_seen_ids_file_count_stays_bounded_across_batches(spark, tmp_path):
    mart = marts.live_monthly_metrics(spark, str(tmp_path))
    file_counts = []
    batches = [
        [("2020-01-05", f"buyer-{i + offset}", 1, 1.0, 1) for offset in range(2)]
        for i in range(30)
    ]
    for i, batch in enumerate(batches):
        mart.add_batch(f"batch-{i}", samples.make_sales_df(spark, batch))
        file_counts.append(len(mart.seen_ids.read().inputFiles()))
    assert max(file_counts) <= spark.sparkContext.defaultParallelism + 2
    assert_same_rows(
        mart.read(), monthly_metrics(samples.make_sales_df(spark, sum(batches, [])))
    )


def test_ingested_batches_share_one_delivery_alongside_full_load(spark, shop, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing_dir = tmp_path / "landing"
    warehouse.replace(FACT, shop.sales)
    landing_dir.mkdir()
    for i in range(30):
        pq.write_table(
            samples.make_raw_sales(samples.SALES[:1]), landing_dir / f"{i}.parquet"
        )
    query = start_fact_ingest(
        read_sales_stream(spark, str(landing_dir), max_bytes_per_batch=1), warehouse
    )
    query.awaitTermination()
    assert query.lastProgress.batchId == 29 and warehouse.fact.deliveries() == [
        FULL_LOAD,
        STREAM,
    ]

    # Simulate an orphan file from a task that failed before its batch was committed.
    data_file = next(
        (tmp_path / "warehouse" / FACT / f"delivery={STREAM}").rglob("*.parquet")
    )
    shutil.copy(data_file, data_file.with_name("part-orphan.parquet"))
    assert sorted_rows(
        warehouse.fact.read_with_delivery().groupBy("delivery").count()
    ) == [(FULL_LOAD, 14), (STREAM, 30)]
    assert warehouse.fact.read(months=warehouse.fact.months(STREAM)).count() == 35


def test_late_arriving_row_moves_customer_to_earlier_cohort(
    spark, shop, shop_warehouse, tmp_path
):
    totals = StreamingCustomerTotals(spark, str(tmp_path), buckets=2)
    totals.add_batch("on-time", shop.sales.where("t_dat >= '2020-01-01'"))
    totals.add_batch("late", shop.sales.where("t_dat < '2020-01-01'"))
    assert_same_rows(totals.cohort_retention(), shop_warehouse.read("cohort_retention"))
    assert_same_rows(totals.rfm(), shop_warehouse.read("rfm"))


def test_ingest_is_exactly_once_across_restarts(spark, exports, landing, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing.receive(0)
    start_fact_ingest(landing.stream, warehouse).awaitTermination()
    # Simulate a crash between writing the batch and committing it to the checkpoint.
    for commit_file in (
        tmp_path / "warehouse" / FACT / "_checkpoint" / "commits"
    ).iterdir():
        commit_file.unlink()
    landing.receive(1)
    landing.receive(2)
    for _ in range(2):
        start_fact_ingest(landing.stream, warehouse).awaitTermination()
        assert_same_rows(warehouse.read(FACT), exports.sales)


@pytest.mark.parametrize(
    "name, days_old", [("late.parquet", 400), ("late/part-0.parquet", 0)]
)
def test_ingest_discovers_old_and_nested_files(
    spark, landing, tmp_path, name, days_old
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    late_file = tmp_path / "landing" / name
    landing.receive(0)
    start_fact_ingest(landing.stream, warehouse).awaitTermination()
    initial_count = warehouse.read(FACT).count()

    late_file.parent.mkdir(exist_ok=True)
    pq.write_table(samples.make_raw_sales(samples.SALES), late_file)
    mtime = late_file.stat().st_mtime - days_old * 86_400
    os.utime(late_file, (mtime, mtime))
    start_fact_ingest(landing.stream, warehouse).awaitTermination()
    assert warehouse.read(FACT).count() == initial_count + len(samples.SALES)


def test_polling_ingest_discovers_new_files_while_running(
    spark, exports, landing, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing.receive(0)
    query = start_fact_ingest(landing.stream, warehouse, every="100 milliseconds")
    try:
        query.processAllAvailable()
        initial_count = warehouse.read(FACT).count()
        parquet.append_table(exports.raw(SALES).limit(5), str(tmp_path / "landing"))
        query.processAllAvailable()
        query.processAllAvailable()
        assert query.isActive and warehouse.read(FACT).count() == initial_count + 5
    finally:
        query.stop()


def test_large_batch_avoids_map_side_aggregation_and_bounds_rows_per_task(
    spark, awkward_folder, tmp_path, monkeypatch
):
    exports = Exports(spark.newSession(), awkward_folder)
    shuffles = []
    exports.spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")

    def record_shuffles(df, purpose):
        shuffles.extend(executed_operators(df, "ShuffleExchangeExec"))
        return scratch_table(df, purpose)

    monkeypatch.setattr(marts, "scratch_table", record_shuffles)
    monkeypatch.setattr(marts, "RUN_BYTES", 8000)
    monkeypatch.setattr("tillroll.operators.runs.MAX_ROWS_PER_TASK", 1000)
    mart = marts.create_streaming_category_mart(
        exports.spark, str(tmp_path), exports.articles
    )
    mart.add_batch("backlog", exports.sales)

    (shuffle,) = shuffles
    assert (
        "HashAggregate" not in shuffle.toString()
        and shuffle.numPartitions() * 1000 >= exports.sales.count()
    )
    assert_matches_sql(mart.read(), categories.CATEGORY_MONTHLY_SQL, exports.folder)
