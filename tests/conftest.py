import os
from pathlib import Path

import pytest

from tests.awkward_tables import write_edge_case_tables
from wattloom.operators.distribution import (
    MAX_BROADCAST_ROWS_SETTING,
    MAX_KEY_ROWS_SETTING,
    TASK_ROWS_SETTING,
)
from wattloom.operators.series import MAX_SERIES_ROWS_SETTING
from wattloom.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in an unrelated DST time zone, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cramped_spark(spark):
    """Create a session that treats even tiny series as oversized and disables broadcast joins."""
    session = spark.newSession()
    session.conf.set(MAX_SERIES_ROWS_SETTING, "60")
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, "0")
    session.conf.set(MAX_KEY_ROWS_SETTING, "25")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(scope="session")
def small_task_spark(spark):
    """Create a session that targets 20 rows per task."""
    session = spark.newSession()
    session.conf.set(TASK_ROWS_SETTING, "20")
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    return Path(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    )


@pytest.fixture(scope="session")
def sample_dir(sample_root) -> str:
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(folder)
    return str(folder)
