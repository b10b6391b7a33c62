import os
import tempfile

import pytest

from lapse.session import local_session


@pytest.fixture(scope="session")
def spark():
    session = local_session(app="lapse-tests", cores="4", shuffle_partitions=4)
    session.conf.set("lapse.work.dir", tempfile.mkdtemp(prefix="lapse-tests-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def sf0001(data_root):
    return os.path.join(data_root, "sf0.001")
