import os

import pytest
from pyspark.sql import SparkSession

from tests import samples
from tillroll.plans.build import build_warehouse
from tillroll.sources.exports import Exports
from tillroll.sources.warehouse import Warehouse

pytest.register_assert_rewrite("tests.support")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        # Use a large UTC offset to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "Pacific/Auckland")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.stage.maxConsecutiveAttempts", "100")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds the sample tables {name}",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def sample_folder() -> str:
    """Realistic exports with 70,000 sales."""
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_folder() -> str:
    """Realistic exports with 700,000 sales, enough to measure the accuracy of models and sketches."""
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return samples.write_edge_case_exports(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return samples.write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def shop(spark, tmp_path_factory) -> Exports:
    """Exports with 14 sales, small enough to verify by hand."""
    export_dir = tmp_path_factory.mktemp("shop")
    return Exports(
        spark,
        samples.write_exports(
            export_dir, samples.SALES, samples.CUSTOMERS, samples.ARTICLES
        ),
    )


@pytest.fixture(scope="session")
def shop_warehouse(spark, shop, tmp_path_factory) -> Warehouse:
    """Warehouse built from the `shop` exports, for read-only tests."""
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    build_warehouse(spark, shop.folder, warehouse.folder)
    return warehouse
