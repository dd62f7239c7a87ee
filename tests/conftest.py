import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from galley.session import build_session, default_settings
from galley.sources.warehouse import Warehouse
from tests.awkward_chain import generate_edge_case_tables
from tests.building import deliver

# Disable Hypothesis deadlines because Spark's CPU load makes timings unreliable. Derandomize for reproducible runs.
settings.register_profile(
    "galley", deadline=None, derandomize=True, suppress_health_check=list(HealthCheck)
)
settings.load_profile("galley")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            # Use eight cores and retry a failed task once, to mimic task retries on a cluster.
            "spark.master": "local[8,2]",
            "spark.driver.memory": "8g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            # A zone with DST and a half-hour offset exposes any job that depends on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return deliver(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that small inputs span multiple tasks, as large ones do."""
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


@pytest.fixture
def no_automatic_broadcast(spark):
    """Disable automatic broadcast joins so that small inputs use the same join strategy as large ones."""
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
