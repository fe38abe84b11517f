import os
from pathlib import Path

import pytest

from ridelake.session import build_session
from ridelake.sources.location import Location
from ridelake.sources.warehouse import Warehouse
from tests.messy import generate_messy_tables
from tests.support import write_snapshot
from tests.tiny import TINY_TABLES


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many tiny jobs, for which the JVM's optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the snapshots sf0.001, sf0.01 and sf0.1."""
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(folder)


@pytest.fixture(scope="session")
def messy_snapshot(tmp_path_factory) -> str:
    return write_snapshot(
        tmp_path_factory.mktemp("messy"), generate_messy_tables(seed=7)
    )


@pytest.fixture(scope="session")
def tiny_snapshot(tmp_path_factory) -> str:
    return write_snapshot(tmp_path_factory.mktemp("tiny"), TINY_TABLES)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(Location(spark, tmp_path / "warehouse"))
