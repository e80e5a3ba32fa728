import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import samples
from tests.support import SimulatedCrash, sorted_rows, crash_before
from tillroll.sources import parquet, workspace
from tillroll.sources.exports import SALES, Exports
from tillroll.sources.tables import DeliveryTable, KeyedTable, validate_name

STOCK_SCHEMA = "shelf int, pieces bigint"


@pytest.mark.parametrize(
    "size, kept", [(1, 1), (4, 4), (5, 5), (11, 11), (12, 12), (13, 12), (0, 12)]
)
def test_head_sample_uses_file_order_not_date_order(spark, tmp_path, size, kept):
    rows = [(date(2020, 1, 20 - i), "ann", i) for i in range(12)]
    path = Exports(spark, samples.write_exports(tmp_path / "with space", rows)).path(
        SALES
    )
    assert sorted(
        row.article_id for row in parquet.head_sample(spark, path, size).collect()
    ) == list(range(kept))


def test_head_sample_rejects_negative_size(spark, shop):
    with pytest.raises(ValueError):
        parquet.head_sample(spark, shop.path(SALES), -1)


def test_write_overwrites_and_append_keeps_duplicates(spark, tmp_path):
    path = str(tmp_path / "table")
    parquet.write_table(
        spark.range(5).withColumn("odd", F.col("id") % 2), path, ["odd"]
    )
    parquet.write_table(
        spark.range(1).withColumn("odd", F.col("id") % 2), path, ["odd"]
    )
    parquet.append_table(
        spark.range(1).withColumn("odd", F.col("id") % 2), path, ["odd"]
    )
    assert sorted_rows(parquet.scan_parquet(spark, path, ["id"])) == [(0,), (0,)]


@pytest.mark.parametrize("target", ["", "minutes.txt"])
def test_write_does_not_overwrite_non_table_path(spark, tmp_path, target):
    (tmp_path / "minutes.txt").write_text("made up for the test")
    with pytest.raises(FileExistsError, match="minutes.txt"):
        parquet.write_table(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "minutes.txt").is_file()


@pytest.mark.parametrize("name", ["", "..", "../other", "a/b", "*", "_hidden"])
def test_validate_name_rejects_unsafe_path_segments(name):
    with pytest.raises(ValueError):
        validate_name(name)


def test_delivery_write_is_idempotent_and_visible_only_after_commit(spark, tmp_path):
    table = DeliveryTable(spark, str(tmp_path / "table"), "day date, pieces int", "day")
    rows = [(date(2020, 1, 5), 1), (date(2020, 2, 5), 2), (None, 3)]
    table.put("007", parquet.create_literal_df(spark, rows[:1], table.schema))
    (tmp_path / "table" / "delivery=007" / parquet.COMMIT_MARKER).unlink()
    assert sorted_rows(table.read()) == []

    for _ in range(2):
        table.put("007", parquet.create_literal_df(spark, rows, table.schema))
    assert sorted_rows(table.read_with_delivery()) == [(*row, "007") for row in rows]
    assert table.months("007") == [date(2020, 1, 1), date(2020, 2, 1), None]
    assert sorted_rows(table.read(months=[date(2020, 2, 1), None])) == rows[1:]


@pytest.fixture
def stock(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(
        spark,
        str(tmp_path / "stock"),
        STOCK_SCHEMA,
        ["shelf"],
        "aisle",
        "int(shelf / 10)",
    )
    table.replace(
        parquet.create_literal_df(
            spark, [(1, 10), (2, 20), (11, 30), (None, 40)], STOCK_SCHEMA
        )
    )
    return table


def upsert_stock(stock: KeyedTable, change_id: str, rows: list[tuple]) -> None:
    def sum_by_shelf(combined_df):
        return combined_df.groupBy("shelf").agg(F.sum("pieces").alias("pieces"))

    stock.upsert(
        change_id,
        parquet.create_literal_df(stock.spark, rows, STOCK_SCHEMA),
        sum_by_shelf,
    )


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(
    spark, stock, tmp_path
):
    files_before = set((tmp_path / "stock" / "aisle=1").iterdir())
    stock.upsert(
        "count",
        parquet.create_literal_df(spark, [(1, 0), (None, 0), (21, 0)], STOCK_SCHEMA),
    )
    assert sorted_rows(stock.read()) == [(1, 0), (2, 20), (11, 30), (21, 0), (None, 0)]
    assert set((tmp_path / "stock" / "aisle=1").iterdir()) == files_before


@pytest.mark.parametrize("step", ["write_note", "replace_partitions", "write_marker"])
def test_upsert_applies_exactly_once_after_crash_at_any_step(stock, step):
    with crash_before(parquet, step), pytest.raises(SimulatedCrash):
        upsert_stock(stock, "monday", [(1, 1), (11, 1)])
    for change_id in ("monday", "tuesday", "monday"):
        upsert_stock(stock, change_id, [(1, 1), (11, 1)])
    assert sorted_rows(stock.read()) == [(1, 12), (2, 20), (11, 32), (None, 40)]


def test_upsert_leaves_no_duplicate_rows_on_disk(stock):
    upsert_stock(stock, "monday", [(1, 1), (11, 1)])
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in Path(stock.path).rglob("*.parquet")
        )
        == 4
    )


def simulate_crash_between_renames(stock: KeyedTable, old_folder_is_gone: bool) -> Path:
    """Simulate a crash after the first of two partition renames and return the staging directory."""
    second_partition = Path(stock.path, "aisle=1")
    staging_dir = Path(stock.path, ".spark-staging-stopped")
    backup_dir = shutil.copytree(second_partition, Path(stock.path).with_name("old"))
    with crash_before(parquet, "write_marker"), pytest.raises(SimulatedCrash):
        upsert_stock(stock, "monday", [(1, 1), (11, 1)])
    staging_dir.mkdir()
    second_partition.rename(staging_dir / second_partition.name)
    if not old_folder_is_gone:
        backup_dir.rename(second_partition)
    return staging_dir


@pytest.mark.parametrize("old_folder_is_gone", [False, True])
def test_upsert_applies_exactly_once_after_crash_between_renames(
    stock, old_folder_is_gone
):
    (
        simulate_crash_between_renames(stock, old_folder_is_gone)
        / parquet.COMMIT_MARKER
    ).touch()
    upsert_stock(stock, "tuesday", [(1, 1), (11, 1)])
    with crash_before(parquet, "replace_partitions"), pytest.raises(SimulatedCrash):
        upsert_stock(stock, "wednesday", [(1, 1), (11, 1)])
    for change_id in ("monday", "wednesday"):
        upsert_stock(stock, change_id, [(1, 1), (11, 1)])
    assert sorted_rows(stock.read()) == [(1, 13), (2, 20), (11, 33), (None, 40)]


def test_upsert_fails_when_previous_change_is_unrecoverable(stock):
    simulate_crash_between_renames(stock, old_folder_is_gone=True)
    with pytest.raises(RuntimeError, match="monday"):
        upsert_stock(stock, "tuesday", [(1, 1)])


def test_upsert_rejects_mismatched_partitioning(stock):
    with pytest.raises(ValueError, match="partitioned by"):
        upsert_stock(
            replace(stock, partition_sql="int(shelf / 5)"), "monday", [(11, 1)]
        )


def test_scratch_table_is_deleted_on_context_exit(spark):
    with workspace.scratch_table(spark.range(3), "numbers") as scratch_df:
        files = scratch_df.inputFiles()
        assert scratch_df.count() == 3
    assert files and not any(parquet.exists(spark, file) for file in files)


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(workspace.CHECKPOINT_SETTING, str(tmp_path))
    materialized_df = workspace.materialize(session.range(3), "numbers")
    assert sorted_rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_root_does_not_fall_back_to_local_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.shared_root(session)
