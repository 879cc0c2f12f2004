"""Revision history is identical for the default and skew-handling execution plans."""

import math
from datetime import date

import pytest

from barsmith import schemas
from barsmith.operators.staging import revision_history
from barsmith.session import create_literal_df
from tests.builders import TINY_TASK_SETTINGS, parse_utc
from tests.compare import assert_same_rows

DAY = date(2025, 6, 2)
EARLY = parse_utc("2025-06-02T01:00")
LATE = parse_utc("2025-06-02T23:00")


def build_revision_history(spark, deliveries):
    rows = [(load_id, parse_utc("2025-07-01"), *bar) for load_id, *bar in deliveries]
    return revision_history(create_literal_df(spark, rows, schemas.STAGED_BARS))


@pytest.mark.parametrize(
    "settings", [{}, TINY_TASK_SETTINGS], ids=["plain", "hot_keys"]
)
def test_handles_null_keys_duplicates_and_hot_keys(spark, settings):
    session = spark.newSession()
    for setting, value in settings.items():
        session.conf.set(setting, value)
    edge_case_rows = [
        (1, None, EARLY, 1.0, 2.0, 3.0),
        (1, "A", None, 1.0, 2.0, 3.0),
        (1, "A", EARLY, 9.0, 9.0, 9.0),
        (1, "A", LATE, 1.0, None, 3.0),
        (2, "A", EARLY, 1.0, math.nan, 3.0),
        (3, "A", EARLY, 1.0, 2.0, 3.0),
        (4, "A", EARLY, 1.0, None, 3.0),
    ]
    hot_key_rows = [
        (load_id, "HOT", EARLY, 1.0, float(load_id // 60), 3.0)
        for load_id in range(100)
    ]
    expected = [
        ("A", DAY, 1, 1.0, None, 3.0, 1, 3),
        ("A", DAY, 2, 1.0, 2.0, 3.0, 3, 4),
        ("A", DAY, 3, 1.0, None, 3.0, 4, None),
        ("HOT", DAY, 1, 1.0, 0.0, 3.0, 0, 60),
        ("HOT", DAY, 2, 1.0, 1.0, 3.0, 60, None),
    ]
    assert_same_rows(
        build_revision_history(session, (edge_case_rows + hot_key_rows) * 2), expected
    )


def test_empty_input_returns_empty_history(spark):
    assert build_revision_history(spark, []).isEmpty()
