import os
import tempfile

import pytest

from facetwork.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("facetwork-tests", master="local[4]", conf={
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.driver.memory": "4g",
    })
    s.sparkContext.setLogLevel("ERROR")
    jdir = s.sparkContext._jsc.sc().getCheckpointDir()
    if not s.conf.get("spark.checkpoint.dir", None) and not jdir.isDefined():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield s


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch(spark):
    """A fresh folder below the session's checkpoint folder."""
    from facetwork.session import new_work_dir
    return new_work_dir(spark, "test")
