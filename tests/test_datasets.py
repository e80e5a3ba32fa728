"""Test that datasets stay queryable by name, reflect warehouse refreshes, and are isolated per warehouse."""

import shutil

import pytest

from tests import samples
from tests.support import executed_operators, sorted_rows
from tillroll.operators import audiences
from tillroll.operators.metrics import QueryError
from tillroll.plans.build import refresh_marts
from tillroll.plans.datasets import open_datasets, register_datasets, save_dataset
from tillroll.queries.audiences import age_group_spend
from tillroll.queries.publishing import dashboard_warehouse, publish_dashboard
from tillroll.sources.datasets import Datasets, view_prefix
from tillroll.sources.warehouse import Warehouse

TOP_CUSTOMERS_SQL = "SELECT customer_id FROM rfm WHERE rfm_score RLIKE '^4{3}$'"


@pytest.fixture
def warehouse(spark, shop_warehouse, tmp_path) -> Warehouse:
    return Warehouse(
        spark.newSession(),
        str(shutil.copytree(shop_warehouse.folder, tmp_path / "old rfm")),
    )


def test_existing_dataset_is_not_overwritten(spark):
    first, second = (Datasets(session, "shop_") for session in [spark.newSession()] * 2)
    first.register("numbers", first.spark.range(3))
    first.define("size", "SELECT count(*) FROM {numbers}")
    second.register("numbers", first.spark.range(9))
    assert sorted_rows(second.define("size", "SELECT -1")) == [(3,)]
    assert sorted_rows(
        second.sql(
            "WITH odd AS (SELECT * FROM Numbers WHERE id % 2 = 1) SELECT * FROM odd;"
        )
    ) == [(1,)]


def test_datasets_reflect_refresh_and_are_isolated_per_warehouse(
    warehouse, shop_warehouse
):
    spark = warehouse.spark
    datasets = register_datasets(warehouse)
    other_datasets = register_datasets(Warehouse(spark, shop_warehouse.folder))
    assert sorted_rows(save_dataset(warehouse, "best", TOP_CUSTOMERS_SQL)) == [("ann",)]

    warehouse.append_sales(
        "late", samples.make_sales_df(spark, [("2020-03-31", "ida", 1, 99.0, 1)] * 9)
    )
    refresh_marts(warehouse)
    assert sorted_rows(
        spark.table(f"{view_prefix(spark, warehouse.folder + '/')}best")
    ) == [("ann",), ("ida",)]
    assert [
        registry.sql("SELECT count(*) FROM rfm").first()[0]
        for registry in (datasets, other_datasets)
    ] == [8, 7]
    with pytest.raises(QueryError, match="best"):
        other_datasets.sql("SELECT * FROM best")


def test_saved_dataset_keeps_original_definition_across_sessions(warehouse):
    save_dataset(warehouse, "best", TOP_CUSTOMERS_SQL)
    save_dataset(
        warehouse,
        "best_ages",
        "SELECT age FROM best JOIN dim_customer USING (customer_id)",
    )
    reopened_warehouse = Warehouse(warehouse.spark.newSession(), warehouse.folder)
    assert sorted_rows(save_dataset(reopened_warehouse, "best_ages", "SELECT 1")) == [
        (25,)
    ]
    register_datasets(reopened_warehouse, prefix="")
    assert sorted_rows(reopened_warehouse.spark.sql("SELECT * FROM best")) == [("ann",)]


@pytest.mark.parametrize(
    "sql",
    ["SELECT * FROM fact_transaction", "SELECT shoe_size FROM rfm", "DROP VIEW rfm"],
)
def test_invalid_sql_is_rejected_and_not_saved(warehouse, sql):
    with pytest.raises(QueryError):
        save_dataset(warehouse, "draft", sql)
    assert "draft" not in open_datasets(warehouse).names()


def test_builtin_queries_register_and_reuse_dataset_views(spark, shop, awkward_folder):
    session = spark.newSession()
    session.range(1).createTempView(
        f"{view_prefix(session, awkward_folder)}age_group_spend"
    )
    assert sorted_rows(age_group_spend(session, awkward_folder)) == [(0,)]
    age_group_rows = sorted_rows(age_group_spend(session, shop.folder))
    assert (
        sorted_rows(
            session.table(f"{view_prefix(session, shop.folder)}age_group_spend")
        )
        == age_group_rows
    )

    published_rows = sorted_rows(publish_dashboard(session, shop.folder))
    views = sorted_rows(session.sql("SHOW VIEWS"))
    assert (
        sorted_rows(publish_dashboard(session, shop.folder)) == published_rows
        and sorted_rows(session.sql("SHOW VIEWS")) == views
    )
    prefix = view_prefix(session, dashboard_warehouse(session, shop.folder).folder)
    assert sorted_rows(session.table(f"{prefix}age_group_spend")) == age_group_rows


@pytest.mark.parametrize("name", ["age_group_spend", "member_news_value"])
def test_sql_dataset_does_not_shuffle_string_customer_ids(warehouse, name):
    warehouse.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    dataset = open_datasets(warehouse)[name]
    shuffles = executed_operators(dataset, "ShuffleExchangeExec")
    assert shuffles and not [
        shuffle
        for shuffle in shuffles
        if "customer_id" in list(shuffle.schema().fieldNames())
    ]
    assert sorted_rows(dataset) == sorted_rows(
        getattr(audiences, name)(warehouse.read("rfm"), warehouse.read("dim_customer"))
    )
