import os
import tempfile

import pytest

from strata.session import build_session

RACING_TABLES = ["circuits", "constructors", "finish_status", "seasons", "table_manifest",
                 "races", "drivers", "results", "sprint_results", "qualifying",
                 "lap_times", "pit_stops"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="strata-tests", shuffle_partitions=8,
                            extra_conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="strata-ckpt-")})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd():
    return os.path.join(data_root(), "odd")
