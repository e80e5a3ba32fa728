"""Test the physical plan properties that jobs need in order to scale to 1000x the data."""

import re

import pytest

from tests.support import assert_matches_sql, executed_operators, final_plan
from tillroll.operators.categories import sales_cube
from tillroll.queries import categories
from tillroll.queries.catalog import discover_queries
from tillroll.session import apply_default_settings
from tillroll.sources.exports import SALES
from tillroll.streaming import source

QUERIES = discover_queries()


def get_query_operators(
    spark, query_name: str, folder: str, operator_type: str
) -> list:
    return executed_operators(QUERIES[query_name].run(spark, folder), operator_type)


@pytest.fixture(scope="module")
def without_broadcasts(spark):
    """Return a session that plans joins as if every dimension table were too large to broadcast."""
    session = apply_default_settings(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1")
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    return session


@pytest.mark.parametrize(
    "name, columns",
    [
        ("unit_price", "price"),
        ("channel_share", "t_dat price sales_channel_id"),
        ("monthly_yoy", "t_dat price sales_channel_id"),
        ("top_categories", "t_dat article_id price"),
        ("price_outliers", "article_id price"),
        ("cohort_retention", "t_dat customer_id"),
        ("rolling_active_customers", "t_dat customer_id"),
        ("rfm", "t_dat customer_id price"),
        ("rfm_summary", "t_dat customer_id price"),
        ("spend_concentration", "t_dat customer_id price"),
        ("segment_history", "t_dat customer_id price"),
        ("segment_migration", "t_dat customer_id price"),
        ("win_back_tiers", "t_dat customer_id price"),
        ("category_cross_purchase", "customer_id article_id"),
        ("customer_profiles", "t_dat customer_id price"),
        ("article_lifecycle", "t_dat article_id price"),
        ("design_hit_rates", "article_id"),
    ],
)
def test_sales_are_scanned_once_with_column_pruning(
    spark, awkward_folder, name, columns
):
    scans = get_query_operators(spark, name, awkward_folder, "FileSourceScanExec")
    sales_scans = [
        scan
        for scan in scans
        if SALES in scan.relation().location().rootPaths().toString()
    ]
    assert [list(scan.requiredSchema().fieldNames()) for scan in sales_scans] == [
        columns.split()
    ]


@pytest.mark.parametrize(
    "name",
    [
        "customer_activity",
        "purchase_gaps",
        "win_back_tiers",
        "sales_cube",
        "age_category_affinity",
    ],
)
def test_sales_are_preaggregated_before_shuffle_by_customer(
    without_broadcasts, awkward_folder, name
):
    shuffles = get_query_operators(
        without_broadcasts, name, awkward_folder, "ShuffleExchangeExec"
    )
    customer_shuffles = [
        node
        for node in shuffles
        if "customer_id" in node.outputPartitioning().toString()
    ]
    sales_plans = [
        plan
        for node in customer_shuffles
        if "t_dat" in (plan := node.toString()) or "price" in plan
    ]
    assert sales_plans and all(
        re.search(r"HashAggregate\(keys=\[customer_id", plan) for plan in sales_plans
    )


def test_profiles_shuffle_each_side_once_without_explicit_repartition(
    without_broadcasts, awkward_folder
):
    shuffles = get_query_operators(
        without_broadcasts, "customer_profiles", awkward_folder, "ShuffleExchangeExec"
    )
    assert (
        len(
            [
                node
                for node in shuffles
                if "customer_id" in node.outputPartitioning().toString()
            ]
        )
        == 2
    )
    assert {node.shuffleOrigin().toString() for node in shuffles} == {
        "ENSURE_REQUIREMENTS"
    }


def test_skew_join_splits_hot_key_when_articles_cannot_be_broadcast(
    without_broadcasts, awkward_folder
):
    mart = categories.category_monthly(without_broadcasts, awkward_folder)
    assert_matches_sql(mart, categories.CATEGORY_MONTHLY_SQL, awkward_folder)
    assert "skew=true" in final_plan(mart)


def test_category_counts_are_exact_when_split_across_runs(
    spark, awkward_folder, monkeypatch
):
    monkeypatch.setattr("tillroll.operators.categories.CATEGORIES_PER_RUN", 3)
    mart = categories.category_monthly(spark, awkward_folder)
    assert_matches_sql(mart, categories.CATEGORY_MONTHLY_SQL, awkward_folder)


def test_micro_batches_enable_aqe_for_skew_joins(spark, shop, tmp_path):
    aqe_settings = []

    def record_aqe_setting(_, batch_df) -> None:
        aqe_settings.append(
            batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
        )

    writer = source.foreach_named_batch(
        source.read_sales_stream(spark, shop.path(SALES)), record_aqe_setting
    )
    source.start(
        spark, writer, f"{tmp_path}/table", f"{tmp_path}/checkpoint", None
    ).awaitTermination()
    assert aqe_settings == ["true"]


def test_filters_are_pushed_down_to_parquet_scans(spark, awkward_folder):
    scans = get_query_operators(
        spark, "apply_filters", awkward_folder, "FileSourceScanExec"
    )
    pushed_filters = " ".join(scan.metadata().apply("PushedFilters") for scan in scans)
    for predicate in (
        "EqualTo(sales_channel_id,2)",
        "GreaterThanOrEqual(t_dat,",
        "In(index_group_name,",
    ):
        assert predicate in pushed_filters


def test_deployment_settings_override_defaults(spark, monkeypatch):
    defaults = {"spark.sql.shuffle.partitions": "3", "spark.sql.cbo.enabled": "true"}
    monkeypatch.setattr("tillroll.session.SETTINGS", defaults)
    assert list(map(apply_default_settings(spark.newSession()).conf.get, defaults)) == [
        "8",
        "true",
    ]


def test_cube_subtotal_partition_count_scales_with_input_size(spark, shop):
    def count_partitions(copies: int) -> int:
        sales = shop.sales.selectExpr(
            "*", f"explode(sequence(1, {copies})) AS copy"
        ).drop("copy")
        shuffles = executed_operators(
            sales_cube(sales, shop.articles), "ShuffleExchangeExec"
        )
        (repartition,) = (
            node
            for node in shuffles
            if node.shuffleOrigin().toString() == "REPARTITION_BY_NUM"
        )
        return repartition.numPartitions()

    assert count_partitions(1) == 1 and count_partitions(40_000) >= 3
