import os
import sys
import tempfile

import pytest
from pyspark.sql import SparkSession

HERE = os.path.dirname(os.path.abspath(__file__))
sys.path.insert(0, HERE)
sys.path.insert(0, os.path.dirname(HERE))


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root.rstrip("/")


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="benefactor-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("benefactor-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(checkpoints)
    yield session


@pytest.fixture(scope="session")
def sf0001():
    return f"{data_root()}/sf0.001"


@pytest.fixture(scope="session")
def sf001():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir():
    return os.path.join(os.path.dirname(data_root()), "odd") if not os.path.isdir(f"{data_root()}/odd") else f"{data_root()}/odd"


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="benefactor-scratch-")
