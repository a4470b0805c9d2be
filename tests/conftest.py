"""Shared fixtures for the Spark session and test datasets."""

import pytest

from rosterlink.plans.ingest import FolderLoader
from rosterlink.queries.district import District
from rosterlink.session import build_session
from rosterlink.sinks.append_table import ParquetTable
from rosterlink.sources.schemas import SCHEMAS
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # A time zone far from UTC exposes time zone bugs. C1-only JIT is faster on tiny inputs.
        "spark.driver.extraJavaOptions": (
            f"-Duser.timezone=Pacific/Auckland -Dderby.system.home={base_dir} "
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
        ),
    }
    session = build_session("rosterlink-tests", "local[4]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Write the smallest generated tables, with edge-case rows added to each."""
    return write_edge_case_tables(tmp_path_factory.mktemp("tables"))


@pytest.fixture(scope="session")
def district(spark, data_dir):
    return District(spark, data_dir)


@pytest.fixture
def pgm(spark, district, tmp_path):
    """Return an appendable copy of the program table."""
    table = ParquetTable(spark, f"{tmp_path}/pgm", SCHEMAS["pgm"])
    table.append(district.table("pgm"))
    return table


@pytest.fixture
def loader(district, pgm, tmp_path):
    return FolderLoader(district.matcher, pgm, f"{tmp_path}/out")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
