"""Shared test fixtures."""

import uuid

import pytest

from tarnflow.plans.lake import Lake
from tarnflow.schemas import TABLE_SCHEMAS
from tarnflow.session import build_session, scoped_settings
from tests.odd_tables import generate_edge_case_tables
from tests.support import to_arrow_table, write_tables

_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a DST time zone to expose time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.leafNodeDefaultParallelism": "3",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Return a directory containing the edge-case tables from :mod:`tests.odd_tables`."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def lake(spark, tmp_path):
    """Return an empty data lake."""
    return Lake(spark, str(tmp_path / "lake"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def table(spark):
    """Return a factory that builds an input table from records, with missing fields set to null."""

    def build_table(name, *records):
        return spark.createDataFrame(
            to_arrow_table(name, records), TABLE_SCHEMAS[name]
        ).coalesce(2)

    return build_table


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins."""
    with scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
