import os

import pytest

from clickmill.operators import slicing
from clickmill.operators.lookups import BROADCAST_SETTING
from clickmill.session import build_session
from clickmill.sources.workspace import Workspace
from tests.made_up_tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a zone with daylight saving time to verify that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        # The recovery tests discard all shuffle output of a query, so a stage can fail several times in a row.
        "spark.stage.maxConsecutiveAttempts": "20",
        # Test tables are tiny, so these settings trade throughput for lower per-job overhead.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "1",
        "spark.broadcast.blockSize": "128k",
        "spark.buffer.pageSize": "1m",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("awkward")
    write_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "out"))


@pytest.fixture
def always_slice(monkeypatch):
    """Force skewed groups to be split across multiple tasks, even in tiny tables."""
    monkeypatch.setattr(slicing, "MIN_ROWS_PER_TASK", 1)
    monkeypatch.setattr(slicing, "SMALL_GROUP_ROWS", 0)


@pytest.fixture
def never_broadcast(spark):
    """Treat every lookup table as too large to broadcast."""
    spark.conf.set(BROADCAST_SETTING, "0")
    yield
    spark.conf.unset(BROADCAST_SETTING)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so that tiny tables still span multiple tasks."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
