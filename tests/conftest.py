import os
import tempfile

import pytest

from meridian.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(DATA_ROOT, name)


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="meridian-test-")
    session = build_session("local[4]", 8, checkpoint_dir=checkpoints,
                            extra={"spark.ui.showConsoleProgress": "false"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch():
    """A new folder for this test's own files."""
    return tempfile.mkdtemp(prefix="meridian-case-")
