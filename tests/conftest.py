import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from stationflow.session import build_session  # noqa: E402


def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[4]",
        app_name="stationflow-tests",
        shuffle_partitions=4,
        extra_conf={"spark.driver.memory": "6g"},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_root() -> Path:
    return data_root()
