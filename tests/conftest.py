"""Shared fixtures for the Spark session and the input data directories."""

import os

import pytest
from pyspark.sql import SparkSession

from creditloom.session import DEFAULT_SPARK_CONF
from creditloom.sources.warehouse import Warehouse
from tests.awkward_tables import make_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=DEFAULT_SPARK_CONF)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        # Keep inputs of a few hundred rows in multiple partitions, as large inputs would be.
        .config("spark.sql.adaptive.coalescePartitions.minPartitionSize", "4k")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Write input tables that are empty except for the saved models and policy scenarios."""
    config_tables = {
        name: make_edge_case_tables()[name]
        for name in ("saved_models", "policy_scenarios")
    }
    return write_tables(tmp_path_factory.mktemp("empty"), **config_tables)


@pytest.fixture
def no_automatic_broadcast(spark):
    """Disable automatic broadcast joins so that query plans match those for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
