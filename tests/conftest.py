import os
import tempfile

import sys

import pytest
from pyspark import cloudpickle

import tests
from supportlens.session import build_session

# Backends and helpers defined in test modules run on Python workers, which
# cannot import this folder; ship them by value.
cloudpickle.register_pickle_by_value(sys.modules[tests.__name__])


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "supportlens-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="supportlens-test-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")
