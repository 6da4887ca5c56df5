import os
from pathlib import Path

import pytest

from shelfwise.session import build_session
from tests import odd_shop as odd_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "shelfwise tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_shop(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd_shop"), odd_tables.tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    empty_tables = dict.fromkeys(odd_tables.tables(), [])
    return write_tables(tmp_path_factory.mktemp("empty_shop"), empty_tables)


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "output")
