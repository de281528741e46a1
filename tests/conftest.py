import os
import tempfile

import pytest

from adlens.session import RoundTables, local_session


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def spark():
    s = local_session("adlens-tests", cores="*", shuffle_partitions=8)
    if not s.sparkContext.getCheckpointDir() and not s.conf.get("spark.checkpoint.dir", None):
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="adlens-test-ckpt-"))
    yield s


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="adlens-test-")


@pytest.fixture()
def stored(monkeypatch):
    """The intermediate tables that jobs store during a test: ``(name, column types)`` each."""
    tables, write = [], RoundTables.write

    def recorded(self, df, name):
        tables.append((name, [kind for _, kind in df.dtypes]))
        return write(self, df, name)

    monkeypatch.setattr(RoundTables, "write", recorded)
    return tables
