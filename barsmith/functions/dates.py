"""UTC date arithmetic, computed on epoch offsets to avoid depending on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    dayofmonth,
    expr,
    lit,
    pmod,
    replace,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    trunc,
    unix_date,
    unix_micros,
    weekday,
    when,
)

from barsmith.functions.numbers import integer_divide

MICROS_PER_DAY = 86_400_000_000

# The ISO timestamp range: 0001-01-01T00:00:00Z to 9999-12-31T23:59:59.999Z.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

# Largest absolute epoch offset that fits a 64-bit microsecond timestamp, floored to whole days.
MAX_REPRESENTABLE_EPOCH_MILLIS = 2**63 // MICROS_PER_DAY * MICROS_PER_DAY // 1000


def micros_since_midnight(timestamp: Column | str) -> Column:
    """Return the number of microseconds since midnight UTC."""
    return pmod(unix_micros(timestamp), lit(MICROS_PER_DAY))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    day_start_micros = unix_micros(timestamp) - micros_since_midnight(timestamp)
    return date_from_unix_date(
        integer_divide(day_start_micros, MICROS_PER_DAY).cast("int")
    )


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the UTC day of the week (Monday = 0)."""
    return weekday(utc_date(timestamp))


def utc_day_of_month(timestamp: Column | str) -> Column:
    """Return the UTC day of the month (1-based)."""
    return dayofmonth(utc_date(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def midnight(date: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return timestamp_micros(unix_date(date) * MICROS_PER_DAY)


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null if the value would overflow."""
    in_range = millis.between(
        -MAX_REPRESENTABLE_EPOCH_MILLIS, MAX_REPRESENTABLE_EPOCH_MILLIS
    )
    return timestamp_millis(when(in_range, millis))


def iso_text(timestamp: Column | str, fraction: bool = True) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS[.ffffff]Z``; ``fraction=False`` truncates to seconds."""
    epoch = expr("timestamp_ntz '1970-01-01 00:00:00'")
    text = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast("string")
    if not fraction:
        text = substring_index(text, ".", 1)
    return concat(replace(text, lit(" "), lit("T")), lit("Z"))
