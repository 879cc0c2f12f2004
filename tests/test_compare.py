"""Tests for assert_same_rows, the row comparison helper that other tests rely on."""

import math

import pytest

from tests.compare import assert_same_rows

ROWS = [("A", 1.0), ("A", 1.0), ("B", None)]


def test_row_order_and_float_error_are_ignored():
    assert_same_rows([("B", None), ("A", 1.0 + 1e-13), ("A", 1.0)], ROWS)


@pytest.mark.parametrize(
    "other",
    [
        ROWS[:2],
        ROWS[1:],
        [*ROWS[:2], ("b", None)],
        [*ROWS[:2], ("B", 0.0)],
        [*ROWS[:2], ("B", math.nan)],
        [("A", 1.000001), *ROWS[1:]],
    ],
)
def test_missing_rows_or_mismatched_values_fail(other):
    with pytest.raises(AssertionError):
        assert_same_rows(other, ROWS)
