"""Shared fixtures for the Spark session and sample tables."""

import os

import hypothesis
import pytest

from candlemill.operators.skew import BLOCK_ROWS_SETTING, BROADCAST_ROWS_SETTING
from candlemill.session import CHECKPOINT_DIR_SETTING, build_session
from candlemill.store import Store
from tests.helpers import settings
from tests.market import write_synthetic_market

hypothesis.settings.register_profile(
    "steady", deadline=None, derandomize=True, database=None
)
hypothesis.settings.load_profile("steady")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Use a zone with daylight saving to verify results don't depend on the session zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            CHECKPOINT_DIR_SETTING: str(tmp_path_factory.mktemp("shared")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder of the sample tables.", pytrace=False
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def tables(request, data_root, tmp_path_factory):
    """Return the dataset directory for the parameter: a sample scale factor or ``market``."""
    if request.param == "market":
        return write_synthetic_market(tmp_path_factory.mktemp("market"))
    return f"{data_root}/{request.param}"


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def strained(spark, monkeypatch):
    """Lower the thresholds so that small inputs exercise the skew and large-table code paths."""
    monkeypatch.setattr("candlemill.operators.skew.MOST_BLOCKS_UNSPLIT", 1)
    thresholds = {
        BLOCK_ROWS_SETTING: 12,
        BROADCAST_ROWS_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 97,
    }
    with settings(spark, thresholds):
        yield


@pytest.fixture(params=["relaxed", "strained"])
def either_path(request):
    """Run a test once with the default thresholds and once with the ``strained`` fixture."""
    if request.param == "strained":
        request.getfixturevalue("strained")
