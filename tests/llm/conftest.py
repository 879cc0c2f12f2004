import os
from collections.abc import Iterator

import pyarrow.parquet as pq
import pytest

from tests.builders import NO_BROADCAST_SETTINGS, TINY_TASK_SETTINGS


@pytest.fixture(scope="session")
def stored_rows(medium_dir) -> list[tuple]:
    """Return (doc_id, text) for every row of the stored documents table."""
    table = pq.read_table(os.path.join(medium_dir, "documents.parquet"))
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def large_plans(spark) -> Iterator[None]:
    """Force shuffle joins and salting of skewed keys to simulate a corpus too large to broadcast."""
    settings = TINY_TASK_SETTINGS | NO_BROADCAST_SETTINGS
    for setting, value in settings.items():
        spark.conf.set(setting, value)
    yield
    for setting in settings:
        spark.conf.unset(setting)
