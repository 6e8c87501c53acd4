"""Fixtures for a shared SparkSession and sample, edge-case, degenerate and empty datasets."""

import os

import pytest
from hypothesis import HealthCheck, settings

from tallyfold.session import build_session
from tallyfold.sources.tables import SCHEMAS
from tests import made_up_tables
from tests.support import write_tables

# Every Hypothesis example runs Spark jobs, so use a few examples with many rows each.
settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Query plans recur across tests, so enlarge the codegen cache to avoid recompiling.
            "spark.sql.codegen.cache.maxEntries": "1000",
            # Use a large UTC offset to expose results that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), **made_up_tables.EDGE_CASE_TABLES
    )


@pytest.fixture(scope="session")
def degenerate_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("degenerate"), **made_up_tables.DEGENERATE_TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), **{name: [] for name in SCHEMAS}
    )
