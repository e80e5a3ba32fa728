import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.support import assert_same_rows
from tillroll.cli import main
from tillroll.plans.dashboard import DEFINITIONS_SCHEMA
from tillroll.session import SETTINGS
from tillroll.sources import parquet
from tillroll.sources.exports import ARTICLES, SALES
from tillroll.sources.warehouse import FACT, Warehouse


@pytest.fixture
def run(spark, capsys):
    """Yield a CLI runner that uses the test SparkSession and returns the exit code and stdout with spaces removed."""

    def run_command(*args) -> tuple[int, str]:
        return main(list(map(str, args))), capsys.readouterr().out.replace(" ", "")

    yield run_command
    for key in SETTINGS:
        spark.conf.unset(key)


def test_build_merge_reconcile_and_refresh(run, shop, tmp_path):
    warehouse_dir = tmp_path / "warehouse"
    late_sales_path = tmp_path / "late.parquet"
    pq.write_table(samples.make_raw_sales(samples.SALES[10:]), late_sales_path)

    assert (
        "|fact_transaction|rebuilt|10|"
        in run("build", shop.folder, warehouse_dir, "--sample", 10)[1]
    )
    assert (
        "|inserted|4|"
        in run("merge", late_sales_path, warehouse_dir, "--name", "march")[1]
    )
    assert run("reconcile", warehouse_dir)[0] == 1
    assert (
        "|fact_transaction|kept|14|"
        in run("build", shop.folder, warehouse_dir, "--marts-only")[1]
    )
    assert run("reconcile", warehouse_dir)[0] == 0
    assert "|total_gmv|NULL|149.01|" in run("inspect", warehouse_dir)[1]


def test_score_runs_full_load_then_incremental_merge(run, shop, tmp_path):
    late_sales_path = tmp_path / "late.parquet"
    pq.write_table(
        samples.make_raw_sales([("2019-01-01", "ida", 1, 0.5, 1)]), late_sales_path
    )
    run("score", shop.path(SALES), tmp_path, "--afresh")
    assert (
        "|true|NULL|churn_risk|1|"
        in run("score", late_sales_path, tmp_path, "--name", "late")[1]
    )


def test_verify_fails_only_when_selected_chart_fails(
    spark, run, shop_warehouse, tmp_path
):
    definitions_path = f"{tmp_path}/chart_definitions"
    assert (
        "|kpi_active_customers|1|13.0|"
        in run("publish", shop_warehouse.folder, tmp_path)[1]
    )
    draft_df = parquet.create_literal_df(
        spark, [(99, "Draft", None, None, None)], DEFINITIONS_SCHEMA
    )
    parquet.append_table(draft_df, definitions_path)

    assert (
        run(
            "verify",
            shop_warehouse.folder,
            definitions_path,
            "--names",
            "top_categories",
        )[0]
        == 0
    )
    exit_code, stdout = run("verify", shop_warehouse.folder, definitions_path)
    assert exit_code == 1 and "15of16" in stdout
    assert run(
        "export", shop_warehouse.folder, definitions_path, tmp_path / "export"
    ) == (1, stdout)


def test_sql_queries_datasets_by_name(run, shop_warehouse):
    assert (
        "|ann|"
        in run(
            "sql",
            shop_warehouse.folder,
            "SELECT customer_id FROM rfm WHERE segment = 'high_value'",
        )[1]
    )


def test_streams_process_available_data_and_terminate(
    spark, run, shop, shop_warehouse, tmp_path
):
    run("ingest", shop.path(SALES), tmp_path, "--max-files", 2)
    assert_same_rows(Warehouse(spark, str(tmp_path)).read(FACT), shop.sales)

    run(
        "follow",
        shop.path(SALES),
        tmp_path,
        "--table",
        "category_monthly",
        "--articles",
        shop.path(ARTICLES),
    )
    assert_same_rows(
        Warehouse(spark, str(tmp_path)).read("category_monthly"),
        shop_warehouse.read("category_monthly"),
    )


def test_queries_can_be_listed_shown_and_saved(spark, run, shop, tmp_path):
    assert "cohort_sizes" in run("list")[1]
    assert "|2019-12|3|" in run("query", "cohort_sizes", shop.folder)[1]
    run("query", "cohort_sizes", shop.folder, "--output", tmp_path / "sizes")
    assert parquet.scan_parquet(spark, f"{tmp_path}/sizes").count() == 3
    with pytest.raises(SystemExit, match="no query"):
        run("query", "weather", shop.folder)
