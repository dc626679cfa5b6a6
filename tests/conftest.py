import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))

from demandlab.session import build_session


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "demandlab-tests", shuffle_partitions=8,
                            extra_conf={"spark.ui.showConsoleProgress": "false",
                                        "spark.sql.autoBroadcastJoinThreshold": "-1"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="demandlab-test-checkpoints-"))
    yield session


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="demandlab-test-")
