import os
from pathlib import Path

import pytest

from paraloom.runtime import BROADCAST_LIMIT_SETTING, build_session
from tests.support import odd_rows
from tests.support.tables import Tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="check the jobs on this folder of tables instead; repeatable",
    )
    parser.addoption(
        "--every-job",
        action="store_true",
        help="try every job on empty tables and without broadcasts",
    )


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables",
            metafunc.config.getoption("--tables") or ["sf0.001", "odd-rows"],
            indirect=True,
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:MaxNewSize=400m -XX:GCTimeRatio=4",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": 4,
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Asia/Shanghai",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def load_test_tables(name: str) -> Tables:
    return Tables(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> Tables:
    return Tables.write(tmp_path_factory.mktemp("odd-rows"), odd_rows.ROWS)


@pytest.fixture(scope="session")
def themed_tables() -> Tables:
    """Return tables with enough text on several topics for models to recover them."""
    return load_test_tables("sf0.01")


@pytest.fixture(scope="session")
def tables(request, odd_tables) -> Tables:
    return (
        odd_tables if request.param == "odd-rows" else load_test_tables(request.param)
    )


@pytest.fixture
def tables_with(tmp_path_factory):
    """Return a factory that copies the edge-case tables, overriding the rows of the named ones."""
    return lambda **overrides: Tables.write(
        tmp_path_factory.mktemp("tables"), odd_rows.ROWS | overrides
    )


@pytest.fixture
def settings(spark):
    """Yield a function that overrides session settings, and restore them after the test."""
    original_values = {}

    def override_settings(overrides: dict[str, object]) -> None:
        for name, value in overrides.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_values.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture
def nothing_is_small(settings):
    """Force jobs onto the code paths used when every table is too large to broadcast."""
    settings(
        {
            BROADCAST_LIMIT_SETTING: 0,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.coalescePartitions.enabled": False,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
        }
    )
