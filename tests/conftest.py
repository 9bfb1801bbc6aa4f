import os
import tempfile

import pytest

from netframe.session import build_session


@pytest.fixture(scope="session")
def spark():
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "8g"}
    session = build_session("local[8]", "netframe-tests", conf)
    if session.sparkContext.getCheckpointDir() is None and not session.conf.get(
            "spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="netframe-ckpt-"))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
