"""Sets of calendar days per ticker, packed into bit masks.

A day set has one row per ``ticker`` and ``block`` of 32 days; bit ``i`` of ``days`` represents the
block's ``i``-th day. Overlapping ranges merge by a map-side ``bit_or``, and checking whether a bar
is in any requested range becomes an equi-join that matches at most one row. A range join keyed only
on ticker would pair every request for a hot ticker with every one of its bars.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    get,
    getbit,
    greatest,
    least,
    length,
    lit,
    pmod,
    sequence,
    shiftright,
    unix_date,
    when,
)

from barsmith.functions.dates import utc_date

BLOCK_BITS = 5
BLOCK_DAYS = 2**BLOCK_BITS
KEY = ["ticker", "block"]

# Day 0 of the epoch was a Thursday; Monday is weekday 0.
EPOCH_WEEKDAY = 3


def date_to_block(date: Column | str) -> Column:
    """Return the index of the block containing a date."""
    return shiftright(unix_date(date), BLOCK_BITS)


def date_to_mask(date: Column | str) -> Column:
    """Return the single-bit mask of a date within its block."""
    return _bit_mask(unix_date(date).bitwiseAND(BLOCK_DAYS - 1))


def range_mask(start: Column | str, end: Column | str) -> Column:
    """Return the mask of an inclusive date range within the row's block, which it must overlap."""
    low = greatest(unix_date(start) - _block_start(), lit(0))
    high = least(unix_date(end) - _block_start(), lit(BLOCK_DAYS - 1))
    return _bit_mask(high + 1) - _bit_mask(low)


def weekday_mask() -> Column:
    """Return the Monday-to-Friday mask of the row's block. It repeats every seven blocks."""
    patterns = [
        sum(
            1 << i
            for i in range(BLOCK_DAYS)
            if (block * BLOCK_DAYS + i + EPOCH_WEEKDAY) % 7 < 5
        )
        for block in range(7)
    ]
    return get(lit(patterns), pmod("block", lit(7)))


def subtract_mask(mask: Column, other: Column) -> Column:
    """Return the days in ``mask`` but not in ``other``, treating a null ``other`` as empty."""
    return mask.bitwiseAND(bitwise_not(coalesce(other, lit(0))))


def first_day(mask: Column) -> Column:
    """Return the earliest date of a mask in the row's block, or null if the mask is empty."""
    lowest_bit = bit_count(mask.bitwiseAND(-mask) - 1)
    return when(mask != 0, date_from_unix_date(_block_start() + lowest_bit))


def last_day(mask: Column) -> Column:
    """Return the latest date of a mask in the row's block, or null if the mask is empty."""
    highest_bit = length(F.bin(mask)) - 1
    return when(mask != 0, date_from_unix_date(_block_start() + highest_bit))


def count_days(mask: Column | str = "days") -> Column:
    """Return an aggregate that counts the days in a group's masks."""
    return coalesce(F.sum(bit_count(mask)), lit(0))


def from_bars(bars: DataFrame) -> DataFrame:
    """Build the set of days on which each ticker has a bar."""
    ticker_dates = bars.select("ticker", utc_date("timestamp").alias("date"))
    return ticker_dates.groupBy("ticker", date_to_block("date").alias("block")).agg(
        bit_or(date_to_mask("date")).alias("days")
    )


def split_into_blocks(ranges: DataFrame) -> DataFrame:
    """Explode ``range_start``..``range_end`` into one row per block, dropping reversed ranges."""
    blocks = sequence(date_to_block("range_start"), date_to_block("range_end"))
    return (
        ranges.where(col("range_start") <= col("range_end"))
        .withColumn("block", explode(blocks))
        .withColumn("days", range_mask("range_start", "range_end"))
    )


def from_ranges(ranges: DataFrame) -> DataFrame:
    """Build a day set from the union of each ticker's date ranges."""
    return split_into_blocks(ranges).groupBy(*KEY).agg(bit_or("days").alias("days"))


def subtract(days: DataFrame, other: DataFrame) -> DataFrame:
    """Return the set difference of ``days`` minus ``other``."""
    joined_df = days.join(other.withColumnRenamed("days", "other"), KEY, "left")
    return joined_df.select(
        *KEY, subtract_mask(col("days"), col("other")).alias("days")
    )


def to_dates(days: DataFrame) -> DataFrame:
    """Explode a day set into one row per day, in the ``date`` column."""
    offsets = sequence(lit(0), lit(BLOCK_DAYS - 1))
    return (
        days.where(col("days") != 0)
        .withColumn("_offset", explode(offsets))
        .where(getbit("days", "_offset") == 1)
        .withColumn("date", date_from_unix_date(_block_start() + col("_offset")))
        .drop("_offset", "block", "days")
    )


def filter_by_days(df: DataFrame, days: DataFrame) -> DataFrame:
    """Keep the rows whose ``ticker`` and ``date`` are in the day set."""
    joined_df = df.withColumn("block", date_to_block("date")).join(
        days.select(*KEY, "days"), KEY
    )
    return joined_df.where(col("days").bitwiseAND(date_to_mask("date")) != 0).select(
        df.columns
    )


def _bit_mask(position: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), position)


def _block_start() -> Column:
    return col("block") * BLOCK_DAYS
