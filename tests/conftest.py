import os
import tempfile

import pytest

from logfold.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="logfold-tests-")
    session = build_session("local[4]", app="logfold-tests", shuffle_partitions=4,
                            extra={"spark.checkpoint.dir": f"{scratch}/shared",
                                   "spark.local.dir": f"{scratch}/local"})
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(params=["sf0.001", "odd"])
def given_tables(request, data_root):
    """A folder of the given log tables: the smallest scale, and a small copy
    with nulls, repeated rows and repeated keys."""
    return f"{data_root}/{request.param}"
