import os
import tempfile

import pytest

from tests.oracle import duck
from tests.pandas_reference import load_tables
from tickwise.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="tickwise-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="tickwise-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    """(root, clean bars, index closes) of a data set, read with the reference SQL."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(root):
        pytest.skip(f"no {request.param} data set under TEST_DATA_DIR")
    bars, closes = load_tables(duck(root))
    return root, bars, closes
