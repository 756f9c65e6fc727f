import os
import tempfile
import uuid

import pytest

from tagpulse.session import build_session, checkpoint_root


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[*]", shuffle_partitions=8)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch(spark):
    """A fresh folder for one test's stream, below the session's checkpoint folder."""
    folder = os.path.join(checkpoint_root(spark).removeprefix("file:"), f"test-{uuid.uuid4().hex[:12]}")
    os.makedirs(folder)
    return folder
