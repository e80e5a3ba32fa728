"""Tests for warehouse builds, crash recovery and merging late-arriving data."""

from datetime import date
from pathlib import Path

import pytest

from tests import samples
from tests.support import SimulatedCrash, assert_same_rows, sorted_rows, crash_before
from tillroll.operators import rfm
from tillroll.operators.sales import daily_sales
from tillroll.plans import deliveries
from tillroll.plans.build import build_warehouse, load_star_schema, refresh_marts
from tillroll.plans.deliveries import CustomerScores, upsert_daily_sales
from tillroll.plans.inspection import reconcile_marts
from tillroll.sources import parquet
from tillroll.sources.exports import CUSTOMERS, Exports
from tillroll.sources.tables import FULL_LOAD, STREAM
from tillroll.sources.warehouse import DIMENSIONS, FACT, MARTS, TABLES, Warehouse

LATE_SALES = [
    ("2019-12-30", "ann", 1, 10.0, 1),
    ("2020-02-02", "ida", 3, 99.0, None),
    ("2020-03-31", "cem", 2, 50.004, 2),
    ("2020-03-31", "cem", 2, 0.001, 2),
    (None, "bob", 1, 1.0, 1),
]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="module")
def late_sales(spark):
    return samples.make_sales_df(spark, LATE_SALES)


def read_all_tables(warehouse: Warehouse) -> dict[str, list]:
    return {table: sorted_rows(warehouse.read(table)) for table in TABLES}


def star_schema_files(warehouse: Warehouse) -> set[Path]:
    return {
        file
        for table in (FACT, *DIMENSIONS)
        for file in Path(warehouse.path(table)).rglob("*")
    }


def test_full_rebuild_overwrites_all_tables(
    spark, shop, shop_warehouse, warehouse, awkward_folder, late_sales
):
    build_warehouse(spark, awkward_folder, warehouse.folder)
    upsert_daily_sales(warehouse, "late", late_sales)
    Path(warehouse.folder, "notes.txt").write_text("not a table")

    build_warehouse(spark, shop.folder, warehouse.folder)
    assert read_all_tables(warehouse) == read_all_tables(shop_warehouse)
    assert {entry.name for entry in Path(warehouse.folder).iterdir()} == {
        *TABLES,
        "notes.txt",
    }


def test_invalid_export_is_rejected_before_overwriting_tables(
    spark, shop, warehouse, tmp_path
):
    load_star_schema(shop, warehouse)
    files_before = star_schema_files(warehouse)
    missing_age_path = str(tmp_path / "ageless")
    shop.raw(CUSTOMERS).drop("age").write.parquet(missing_age_path)
    with pytest.raises(ValueError, match="age"):
        build_warehouse(
            spark, shop.folder, warehouse.folder, paths={CUSTOMERS: missing_age_path}
        )
    assert star_schema_files(warehouse) == files_before


def test_sample_limits_fact_rows_but_not_dimensions(shop, warehouse):
    load_star_schema(shop, warehouse, sample=6)
    assert [warehouse.read(table).count() for table in (FACT, *DIMENSIONS)] == [6, 4, 7]


def test_marts_only_refreshes_stale_marts_without_raw_files(
    spark, shop, warehouse, late_sales
):
    def get_balanced_flags() -> set[bool]:
        return {
            row.balanced for row in reconcile_marts(spark, warehouse.folder).collect()
        }

    build_warehouse(spark, shop.folder, warehouse.folder)
    warehouse.append_sales("late", late_sales)
    files_before = star_schema_files(warehouse)
    assert get_balanced_flags() == {False}

    summary_df = build_warehouse(
        spark, "no-such-folder", warehouse.folder, marts_only=True
    )
    assert {
        row.table_name for row in summary_df.collect() if row.action == "rebuilt"
    } == set(MARTS)
    assert star_schema_files(warehouse) == files_before
    assert get_balanced_flags() == {True}


def test_crash_during_dimension_load_forces_full_reload(
    spark, shop, shop_warehouse, warehouse, awkward_folder
):
    load_star_schema(Exports(spark, awkward_folder), warehouse)
    with crash_before(Warehouse, "replace"), pytest.raises(SimulatedCrash):
        build_warehouse(spark, shop.folder, warehouse.folder)

    summary_df = build_warehouse(spark, shop.folder, warehouse.folder, marts_only=True)
    assert {row.action for row in summary_df.collect()} == {"rebuilt"}
    assert read_all_tables(warehouse) == read_all_tables(shop_warehouse)


def test_reading_partially_written_mart_raises(warehouse):
    Path(warehouse.path("rfm"), "_temporary").mkdir(parents=True)
    with pytest.raises(LookupError, match="rfm"):
        warehouse.read("rfm")


def test_empty_fact_table_is_readable_as_parquet_and_forces_full_reload(
    spark, shop, shop_warehouse, warehouse
):
    load_star_schema(shop, warehouse)
    warehouse.replace(FACT, shop.sales.limit(0))
    refresh_marts(warehouse)
    for table in (FACT, *MARTS):
        stored_df = spark.read.parquet(warehouse.path(table))
        assert stored_df.isEmpty() and set(warehouse.read(table).dtypes) <= set(
            stored_df.dtypes
        )

    summary_df = build_warehouse(spark, shop.folder, warehouse.folder, marts_only=True)
    assert {row.action for row in summary_df.collect()} == {"rebuilt"}
    assert read_all_tables(warehouse) == read_all_tables(shop_warehouse)


def test_restart_after_partial_mart_refresh_preserves_star_schema(
    spark, shop, shop_warehouse, warehouse
):
    load_star_schema(shop, warehouse)
    refresh_marts(warehouse, marts=MARTS[:3])
    files_before = star_schema_files(warehouse)
    build_warehouse(spark, "no-such-folder", warehouse.folder, marts_only=True)
    assert star_schema_files(warehouse) == files_before and read_all_tables(
        warehouse
    ) == read_all_tables(shop_warehouse)


@pytest.mark.parametrize("name", [FULL_LOAD, STREAM])
def test_append_rejects_reserved_batch_names(warehouse, late_sales, name):
    with pytest.raises(ValueError, match="reserved"):
        warehouse.append_sales(name, late_sales)


def test_score_merge_is_rejected_if_it_would_lose_or_duplicate_rows(
    spark, shop, tmp_path, late_sales
):
    scores = CustomerScores(spark, str(tmp_path))
    with pytest.raises(LookupError, match="load the history"):
        scores.merge("late", late_sales)
    scores.load(shop.sales)
    with pytest.raises(ValueError, match="reserved"):
        scores.merge(FULL_LOAD, late_sales)
    with pytest.raises(ValueError, match="1024"):
        CustomerScores(spark, str(tmp_path), buckets=1024).merge("late", late_sales)
    assert_same_rows(scores.totals.read(), rfm.customer_totals(shop.sales))


def test_daily_upsert_appends_nothing_without_shared_storage(warehouse, late_sales):
    with crash_before(deliveries, "shared_root"), pytest.raises(SimulatedCrash):
        upsert_daily_sales(warehouse, "late", late_sales)
    assert warehouse.fact.deliveries() == []


def test_daily_upsert_is_idempotent_on_retry(shop, warehouse, late_sales):
    warehouse.replace(FACT, shop.sales)
    warehouse.replace("daily_sales", daily_sales(shop.sales))
    with crash_before(parquet, "replace_partitions"), pytest.raises(SimulatedCrash):
        upsert_daily_sales(warehouse, "late", late_sales)

    for _ in range(2):
        merged_rows = sorted_rows(upsert_daily_sales(warehouse, "late", late_sales))
        assert {row[:2]: row[-1] for row in merged_rows if row[-1] != "unchanged"} == {
            (date(2019, 12, 30), 1): "updated",
            (date(2020, 2, 2), None): "inserted",
            (date(2020, 3, 31), 2): "updated",
            (None, 1): "inserted",
        }
    assert_same_rows(
        warehouse.read("daily_sales"), daily_sales(shop.sales.union(late_sales))
    )


def test_daily_upsert_fully_rebuilds_missing_mart(shop, warehouse, late_sales):
    warehouse.replace(FACT, shop.sales)
    merged_df = upsert_daily_sales(warehouse, "late", late_sales)
    assert_same_rows(
        merged_df.drop("action"), daily_sales(shop.sales.union(late_sales))
    )


def test_score_merge_matches_full_rebuild_and_reports_same_changes_on_retry(
    spark, shop, tmp_path, late_sales
):
    scores = CustomerScores(spark, str(tmp_path), buckets=3)
    scores.load(shop.sales)
    with crash_before(rfm, "segment_changes"), pytest.raises(SimulatedCrash):
        scores.merge("late", late_sales)

    changes = sorted_rows(scores.merge("late", late_sales))
    assert ("cem", False, "churn_risk", "potential", 3, 51.01) in changes
    assert ("ida", True, None, "regular", 1, 99.0) in changes
    assert sorted_rows(scores.merge("late", late_sales)) == changes
    assert_same_rows(scores.read(), rfm.rfm(shop.sales.union(late_sales)))
