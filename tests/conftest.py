import os
import tempfile

import pytest

os.environ.setdefault("TZ", "UTC")

from platewise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="platewise-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    configured = session.conf.get("spark.checkpoint.dir", None) or session.sparkContext.getCheckpointDir()
    if not configured:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="platewise-test-"))
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(spark):
    from platewise.session import new_work_dir

    return new_work_dir(spark, "test")
