"""Price and volume indicators. Each ``window`` is partitioned by series and ordered by time."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, last, try_divide

from barsmith.functions.numbers import flag

# Treat prices this close as equal, so floating-point error in a mean cannot flip a signal.
PRICE_TOLERANCE = 1e-9


def last_non_null(col_name: str, window: WindowSpec, offset: int = 0) -> Column:
    """Return the last non-null value at or before the row ``offset`` rows after the current one."""
    frame = window.rowsBetween(Window.unboundedPreceding, offset)
    return last(col_name, ignorenulls=True).over(frame)


def relative_change(col_name: str, lag: int, window: WindowSpec) -> Column:
    """Return the fractional change from ``lag`` rows earlier, forward-filling nulls."""
    return (
        try_divide(
            last_non_null(col_name, window), last_non_null(col_name, window, -lag)
        )
        - 1
    )


def trailing_values(
    col_name: str, count: int, window: WindowSpec, step: int = 1
) -> list[Column]:
    """Return a column's current value and ``count - 1`` lagged values, ``step`` rows apart."""
    return [
        col(col_name),
        *[F.lag(col_name, step * i).over(window) for i in range(1, count)],
    ]


def sum_columns(values: Sequence[Column]) -> Column:
    """Return the row-wise sum of the columns, or null if any is null."""
    return reduce(add, values)


def sum_squared_deviations(values: Sequence[Column]) -> Column:
    """Return the sum of squared deviations from the mean, or null if any value is null.

    Shifting by the first value keeps this numerically stable, and exactly 0 for equal values.
    """
    offsets = [value - values[0] for value in values[1:]]
    return sum_columns([offset**2 for offset in offsets]) - sum_columns(
        offsets
    ) ** 2 / len(values)


def exceeds(price_col: str, threshold_col: str) -> Column:
    """Check whether a price exceeds a threshold by more than ``PRICE_TOLERANCE``."""
    return col(price_col) - col(threshold_col) > PRICE_TOLERANCE


def price_change() -> Column:
    """Return the intraday price change: close minus open."""
    return col("close") - col("open")


def up_day() -> Column:
    """Return 1 if a bar closed above its open, else 0 (including when either price is null)."""
    return flag(col("close") > col("open"))


def same_day_label() -> Column:
    """Return 1 if the current bar's return is positive, or 0 if it is zero, negative or null."""
    return flag(col("daily_return") > 0)


def next_day_label() -> Column:
    """Return 1 if the next bar's return is positive, 0 if not, or null if it is unknown."""
    return (col("next_return") > 0).cast("int")
