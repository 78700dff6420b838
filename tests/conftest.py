"""Shared pytest fixtures for the Spark session and input tables."""

import os

import pytest
from pyspark.sql import SparkSession

from curbline.plans.inputs import build_unpersisted_geocoder
from tests import odd_tables

# Jobs on a few hundred rows finish too quickly to benefit from the JVM's optimising JIT compiler.
_SHORT_JOB_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", _SHORT_JOB_JVM_OPTIONS)
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.default.parallelism", "3")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the root directory of the sample tables for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return the directory of the full set of input tables at the smallest scale factor."""
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small edge-case tables with many nulls, ties, duplicates and borderline geometries."""
    output_dir = tmp_path_factory.mktemp("odd")
    odd_tables.write(output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def geocoder(spark, odd_dir):
    return build_unpersisted_geocoder(spark, odd_dir)


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins, as if every table were too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture
def without_coalescing(spark):
    """Disable AQE partition coalescing so small shuffles use all their partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
