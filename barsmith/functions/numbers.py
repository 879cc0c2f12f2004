"""Numeric expressions that represent missing values as null, never NaN or infinity."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, try_divide, when

BIGINT_LIMIT = 2.0**63


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, returning an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinity with null. Spark would otherwise sort NaN above every number."""
    return when(F.abs(value) < math.inf, as_column(value))


def flag(condition: Column) -> Column:
    """Return 1 if the condition is true, or 0 if it is false or null."""
    return when(condition, 1).otherwise(0)


def integer_divide(value: Column, divisor: int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return call_function("div", value.cast("bigint"), lit(divisor).cast("bigint"))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def truncated_volume(volume: Column | str) -> Column:
    """Return volume truncated toward zero as a double, or 0 if it is null."""
    volume = as_column(volume)
    return coalesce(volume - volume % 1, lit(0.0))


def integer_volume(volume: Column | str) -> Column:
    """Return volume truncated toward zero as a bigint, or 0 if it is null or out of range."""
    volume = as_column(volume)
    in_range = (volume >= -BIGINT_LIMIT) & (volume < BIGINT_LIMIT)
    return when(in_range, volume.cast("bigint")).otherwise(0)
