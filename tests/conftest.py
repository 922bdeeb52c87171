import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings

from forgelake.lake import Warehouse
from forgelake.session import build_session
from tests import golden, odd_rows
from tests.support import write_export

# Make property tests deterministic, and disable timing checks so they don't flake on a busy machine.
settings.register_profile(
    "repeatable",
    derandomize=True,
    database=None,
    deadline=None,
    suppress_health_check=[HealthCheck.too_slow],
)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a session with task retries, in a time zone with daylight saving and a half-hour offset."""
    session = build_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def dirty_export(tmp_path_factory, data_root) -> str:
    """Export the sf0.01 tables combined with the handwritten edge-case rows."""
    return write_export(
        tmp_path_factory.mktemp("dirty"), odd_rows.TABLES, base=data_root / "sf0.01"
    )


@pytest.fixture(scope="session")
def odd_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("odd"), odd_rows.TABLES)


@pytest.fixture(scope="session")
def golden_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("golden"), golden.TABLES)


@pytest.fixture(scope="session")
def empty_export(tmp_path_factory) -> str:
    return write_export(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))


@pytest.fixture
def landing_path(tmp_path) -> Path:
    return tmp_path / "landing zone"
