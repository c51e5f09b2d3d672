import os
import tempfile
import time

import pytest

from logrange.session import build_session

# Spark hands timestamps to Python in the process's local zone; the tables are UTC.
os.environ["TZ"] = "UTC"
time.tzset()


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", returncode=2)
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoint = tempfile.mkdtemp(prefix="logrange-test-")
    session = build_session(
        "local[4]",
        "logrange-tests",
        conf={
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": checkpoint,
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root()


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="logrange-scratch-")
