import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from barsmith.plans.workspace import Workspace
from barsmith.session import build_session
from barsmith.sources.tables import Table
from tests.awkward_data import write_edge_case_tables
from tests.builders import TINY_TASK_SETTINGS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """Provide a SparkSession with task retries and a non-UTC time zone, as on many clusters."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def work(spark) -> Workspace:
    return Workspace(spark, "test")


@pytest.fixture
def tiny_tasks(spark) -> Iterator[None]:
    """Force small inputs to use the query plans for large inputs and skewed keys."""
    for setting, value in TINY_TASK_SETTINGS.items():
        spark.conf.set(setting, value)
    yield
    for setting in TINY_TASK_SETTINGS:
        spark.conf.unset(setting)


@pytest.fixture
def scanned(monkeypatch) -> Callable[[Table], set[str]]:
    """Return a function that tracks a table's scanned partitions; "all" marks a full scan."""

    def track_scans(table: Table) -> set[str]:
        scanned_partitions = set()
        original_scan = table._scan

        def recording_scan(partitions):
            scanned_partitions.update(
                ["all"] if partitions is None else map(str, partitions)
            )
            return original_scan(partitions)

        monkeypatch.setattr(table, "_scan", recording_scan)
        return scanned_partitions

    return track_scans
