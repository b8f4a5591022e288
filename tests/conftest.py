"""Shared Spark session and input table fixtures."""

import os
from pathlib import Path

import pytest

from tests.brute import BruteForce
from tests.odd_tables import EdgeCaseRailway, write_tables
from trackbed import Database, InputTables
from trackbed.schemas import TABLES
from trackbed.session import build_session

# Limits low enough for a few hundred rows to exercise every code path meant for large, skewed tables.
LOW_LIMITS_CONF = {
    "spark.trackbed.blockRows": "16",
    "spark.trackbed.taskRows": "20",
    "spark.trackbed.broadcastRows": "0",
    "spark.trackbed.cellRows": "8",
    "spark.trackbed.fillBlockCells": "32",
    "spark.trackbed.imageWindowCells": "128",
    "spark.trackbed.broadcastTerrainCells": "0",
    "spark.trackbed.listedKeys": "8",
    "spark.trackbed.shapefileRecords": "3",
    "spark.trackbed.meshSites": "100",
}


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # On tables this small, the optimising JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tight(spark):
    """Return a session with low limits and a time zone far from UTC."""
    session = spark.newSession()
    for key, value in {
        **LOW_LIMITS_CONF,
        "spark.sql.session.timeZone": "Asia/Tokyo",
    }.items():
        session.conf.set(key, value)
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd(spark, tmp_path_factory):
    return InputTables(
        spark, write_tables(tmp_path_factory.mktemp("odd"), EdgeCaseRailway().tables())
    )


@pytest.fixture(scope="session")
def expected(odd):
    return BruteForce(odd.folder)


@pytest.fixture
def database(spark, tmp_path):
    return Database(spark, str(tmp_path / "data base"))


@pytest.fixture
def table(spark, tmp_path_factory):
    """Return a factory that builds an input table from row tuples."""

    def make_table(name, rows, session=spark):
        n_columns = len(TABLES[name].columns)
        assert all(len(row) == n_columns for row in rows)
        return InputTables(
            session, write_tables(tmp_path_factory.mktemp(name), {name: rows})
        ).read(name)

    return make_table
