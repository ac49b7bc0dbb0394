import os

import pytest

from carbontally.config import local_session


@pytest.fixture(scope="session")
def spark():
    return local_session(cores=8, shuffle_partitions=8, app="carbontally-tests")


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")
