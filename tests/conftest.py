import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from submart.runtime import SHARED_FOLDER_SETTING, build_session, changed_settings
from tests import awkward, small_business
from tests.sources import IncrementalSource, write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        SHARED_FOLDER_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.default.parallelism": "4",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda overrides: stack.enter_context(changed_settings(spark, overrides))


@pytest.fixture
def large_table_plans(settings):
    """Disable automatic broadcast joins and AQE partition coalescing to get the query plans of large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_source(data_dir) -> str:
    """Return the path to a sample dataset with nulls, duplicate rows and duplicate keys."""
    if not (data_dir / "odd").is_dir():
        pytest.skip("TEST_DATA_DIR has no folder odd.")
    return str(data_dir / "odd")


@pytest.fixture(scope="session")
def sample_source(data_dir) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def large_source(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def small_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("small"), **small_business.TABLES)


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def instalments(tmp_path) -> IncrementalSource:
    return IncrementalSource(tmp_path / "source", awkward.tables(seed=2))


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")
