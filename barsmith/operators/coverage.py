"""Date coverage and gap detection for the bar table.

A bar counts as present regardless of its values or time of day. Everything here uses day sets, so
a task's row count per ticker is bounded by the date range, not by the ticker's number of bars.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    expr,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from barsmith.operators import daysets
from barsmith.operators.requests import yesterday
from barsmith.operators.series import running_total


def existing_dates(bars: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the stored dates for each requested ticker."""
    requested = requests.select("ticker").distinct()
    return daysets.to_dates(
        daysets.from_bars(bars).join(requested, "ticker", "left_semi")
    )


def missing_dates(bars: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the dates within each ticker's ranges that have no bar, including weekends."""
    return daysets.to_dates(
        daysets.subtract(daysets.from_ranges(ranges), daysets.from_bars(bars))
    )


def count_ticker_days(bars: DataFrame, absent_from: DataFrame | None = None) -> int:
    """Count distinct (ticker, day) pairs, excluding any that appear in ``absent_from``."""
    days = daysets.from_bars(bars)
    if absent_from is not None:
        days = daysets.subtract(days, daysets.from_bars(absent_from))
    return days.agg(daysets.count_days()).first()[0]


def find_missing_days(bars: DataFrame) -> DataFrame:
    """Return the day set of calendar days without a bar between each ticker's first and last day.

    Each row also includes ``stored``, the mask of days in its block that have a bar.
    """
    window = Window.partitionBy("ticker").orderBy("block")
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_empty_block = coalesce(lead("block").over(window) - 1, "block")
    stored = daysets.from_bars(bars).select(
        "ticker",
        "days",
        F.min(daysets.first_day(col("days"))).over(full_window).alias("first_day"),
        F.max(daysets.last_day(col("days"))).over(full_window).alias("last_day"),
        sequence("block", last_empty_block).alias("blocks"),
    )
    blocks = stored.select("*", posexplode("blocks").alias("step", "block"))
    stored_mask = when(col("step") == 0, col("days")).otherwise(0)
    missing_mask = daysets.subtract_mask(
        daysets.range_mask("first_day", "last_day"), stored_mask
    )
    return blocks.select(
        *daysets.KEY, missing_mask.alias("days"), stored_mask.alias("stored")
    )


def coverage_report(
    bars: DataFrame, requests: DataFrame, holidays: DataFrame, run_date: date
) -> DataFrame:
    """Report data completeness and freshness for every stored or requested ticker."""
    ticker_stats = (
        _with_trading_days(find_missing_days(bars), holidays)
        .groupBy("ticker")
        .agg(
            daysets.count_days("stored").alias("days_present"),
            F.min(daysets.first_day(col("stored"))).alias("first_day"),
            F.max(daysets.last_day(col("stored"))).alias("last_day"),
            daysets.count_days().alias("missing_days"),
            daysets.count_days(expr("days & trading")).alias("missing_trading_days"),
        )
    )
    requested = requests.select("ticker").distinct().withColumn("requested", lit(True))
    return (
        requested.join(ticker_stats, "ticker", "full")
        .fillna({"requested": False, "days_present": 0})
        .withColumn("days_behind", datediff(lit(yesterday(run_date)), "last_day"))
    )


def find_gap_ranges(bars: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return the maximal ranges of consecutive missing trading days in each ticker's history.

    Two missing days belong to the same gap exactly when the same number of stored trading days
    precede them, so that count is the grouping key (gaps and islands).
    """
    window = Window.partitionBy("ticker").orderBy("block")
    traded = expr("stored & trading")
    blocks = _with_trading_days(find_missing_days(bars), holidays).select(
        *daysets.KEY,
        expr("days & trading").alias("days"),
        traded.alias("traded"),
        (running_total(bit_count(traded), window) - bit_count(traded)).alias(
            "traded_before"
        ),
    )
    n_prior_in_block = bit_count(
        col("traded").bitwiseAND(daysets.date_to_mask("date") - 1)
    )
    return (
        daysets.to_dates(blocks)
        .groupBy("ticker", (col("traded_before") + n_prior_in_block).alias("run"))
        .agg(
            F.min("date").alias("gap_start"),
            F.max("date").alias("gap_end"),
            count("*").cast("int").alias("trading_days"),
        )
        .drop("run")
    )


def _with_trading_days(blocks: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add ``trading``, the mask of the block's weekdays that are not holidays.

    Holidays are aggregated to one row per block, which bounds the broadcast size.
    """
    holiday_masks = holidays.groupBy(
        daysets.date_to_block("holiday_date").alias("block")
    ).agg(bit_or(daysets.date_to_mask("holiday_date")).alias("closed"))
    trading = daysets.subtract_mask(daysets.weekday_mask(), col("closed"))
    return blocks.join(broadcast(holiday_masks), "block", "left").withColumn(
        "trading", trading
    )
