import os
import tempfile

import pytest

from ordermart.session import build_session


def pytest_configure(config):
    config.addinivalue_line("markers", "slow: longer end-to-end runs")


@pytest.fixture(scope="session")
def spark():
    conf = {}
    spark_conf_dir = os.environ.get("SPARK_CHECKPOINT_DIR")
    if spark_conf_dir:
        conf["spark.checkpoint.dir"] = spark_conf_dir
    session = build_session("ordermart-tests", master="local[4]", shuffle_partitions=4, extra_conf=conf)
    if not session.sparkContext.getCheckpointDir() and not session.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    ):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ordermart-test-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_dir):
    return os.path.join(data_dir, "odd")
