"""Strict parsers for CSV fields.

Spark's casts accept padding, ``NaN``, ``1d``, ``2025-3`` and more. Each parser here validates the
text against its documented format before casting, and returns null if it does not match.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

from barsmith.functions.dates import midnight
from barsmith.functions.numbers import finite_or_null

_DAY = r"(?!0000)\d{4}-\d\d-\d\d"
INTEGER_PATTERN = r"\A[+-]?\d+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?\z"
DATE_PATTERN = rf"\A{_DAY}\z"
DATE_TIME_PATTERN = rf"\A{_DAY}T\d\d:\d\d:\d\d(?:\.\d{{1,6}})?Z?\z"
_FIELD = r'("(?:[^"]++|"")*+"|[^",]*+),'

# One bit per column type, ordered from narrowest to widest.
TYPE_BITS = {"bigint": 1, "double": 2, "date": 4, "timestamp": 8}


def plain_fields(line: Column) -> Column:
    """Split a line on every comma, without unquoting or trimming."""
    return split(line, ",")


def quoted_fields(line: Column) -> Column:
    """Split a line per RFC 4180; null if quoting is malformed. Unquoted empty fields are null."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(parse_text(field))

    terminated_line = concat(line, lit(","))
    fields = transform(regexp_extract_all(terminated_line, lit(_FIELD), 1), unquote)
    return when(terminated_line.rlike(rf"\A(?:{_FIELD})++\z"), fields)


def parse_text(field: Column) -> Column:
    """Return the field unchanged, or null if it is empty."""
    return when(field != "", field)


def parse_integer(field: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return when(field.rlike(INTEGER_PATTERN), field.try_cast("bigint"))


def parse_decimal(field: Column) -> Column:
    """Parse a decimal number with optional sign, fraction and exponent as a finite double."""
    return when(field.rlike(DECIMAL_PATTERN), finite_or_null(field.try_cast("double")))


def parse_date(field: Column) -> Column:
    """Parse a date in ``YYYY-MM-DD`` format."""
    return when(field.rlike(DATE_PATTERN), field.try_cast("date"))


def parse_timestamp(field: Column) -> Column:
    """Parse ``YYYY-MM-DD[THH:MM:SS[.ffffff][Z]]`` as UTC; the time defaults to midnight."""
    utc_text = when(field.endswith("Z"), field).otherwise(concat(field, lit("Z")))
    return when(
        field.rlike(DATE_TIME_PATTERN), utc_text.try_cast("timestamp")
    ).otherwise(midnight(parse_date(field)))


def compatible_type_mask(field: Column) -> Column:
    """Return the ``TYPE_BITS`` mask of a field's compatible types. Aggregate with ``bit_and``."""
    return (
        when(
            parse_integer(field).isNotNull(), TYPE_BITS["bigint"] | TYPE_BITS["double"]
        )
        .when(parse_decimal(field).isNotNull(), TYPE_BITS["double"])
        .when(parse_date(field).isNotNull(), TYPE_BITS["date"] | TYPE_BITS["timestamp"])
        .when(parse_timestamp(field).isNotNull(), TYPE_BITS["timestamp"])
        .otherwise(0)
    )


def narrowest_type(type_mask: Column) -> Column:
    """Return the name of the narrowest type in a ``TYPE_BITS`` mask, defaulting to 'string'."""
    candidates = [
        when(type_mask.bitwiseAND(bit) != 0, name) for name, bit in TYPE_BITS.items()
    ]
    return coalesce(*candidates, lit("string"))
