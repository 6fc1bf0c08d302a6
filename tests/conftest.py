import os

import pytest

from forgepulse.scratch import scratch_scope
from forgepulse.session import build_session
from forgepulse.sources.event_table import EventTable
from forgepulse.sources.outputs import RunOutput


@pytest.fixture(scope="session")
def spark():
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        # Use a zone with DST to verify that results don't depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(autouse=True)
def scratch(spark):
    with scratch_scope(spark):
        yield


@pytest.fixture
def table(spark, tmp_path) -> EventTable:
    return EventTable(spark, str(tmp_path / "event table"))


@pytest.fixture
def output(spark, tmp_path) -> RunOutput:
    return RunOutput.start(spark, str(tmp_path / "output"))
