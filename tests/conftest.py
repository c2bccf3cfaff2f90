import os
import tempfile

import pytest

from roadveil.session import build_session


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[*]", 8, **{"spark.checkpoint.dir": tempfile.mkdtemp(prefix="roadveil-test-ckpt-")})
    s.sparkContext.setLogLevel("ERROR")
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
