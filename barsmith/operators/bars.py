"""Rules for the bar table: value cleaning and deduplication to one bar per ticker and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc, isnotnull, row_number, struct

from barsmith.functions.dates import midnight, utc_date
from barsmith.functions.numbers import finite_or_null
from barsmith.operators.skew import salted_top_per_group
from barsmith.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES

DAY_KEY = ("ticker", "date")


def has_key() -> Column:
    """Check that both ``ticker`` and ``timestamp`` are non-null."""
    return isnotnull("ticker") & isnotnull("timestamp")


def nullify_non_finite(df: DataFrame, columns: Sequence[str] = BAR_VALUES) -> DataFrame:
    """Replace NaN and infinity with null in the given columns."""
    return df.withColumns({name: finite_or_null(name) for name in columns})


def clean_bars(df: DataFrame) -> DataFrame:
    """Select the five bar columns, replacing NaN and infinity with null."""
    return df.select(
        *BAR_KEY, *[finite_or_null(name).alias(name) for name in BAR_VALUES]
    )


def clean_deliveries(df: DataFrame) -> DataFrame:
    """Drop rows with a null key, set non-finite values to null and add the UTC ``date``."""
    return nullify_non_finite(df.where(has_key())).withColumn(
        "date", utc_date("timestamp")
    )


def precedence(*delivery_columns: str) -> Column:
    """Return the sort key for deduplicating a day's bars; the highest-ranked row is kept whole.

    Rows are compared by ``delivery_columns``, then by timestamp. Open, close and volume (nulls
    lowest) break any remaining ties, so the result never depends on row order.
    """
    return struct(*delivery_columns, "timestamp", *BAR_VALUES)


def deduplicate_daily_bars(df: DataFrame, *delivery_columns: str) -> DataFrame:
    """Keep the highest-precedence valid row per ``ticker`` and ``date``, with its time of day."""
    by_day = clean_deliveries(df).groupBy(*DAY_KEY)
    return by_day.agg(F.max(precedence(*delivery_columns)).alias("best")).select(
        *DAY_KEY, "best.*"
    )


def with_midnight_timestamp(daily_bars: DataFrame) -> DataFrame:
    """Replace ``date`` with a ``timestamp`` at midnight, as stored in the bar table."""
    return daily_bars.withColumn("timestamp", midnight("date")).drop("date")


def bar_upsert_key() -> list[Column | str]:
    """Return the upsert key: a new bar replaces all stored rows for its ticker and UTC day."""
    return ["ticker", utc_date("timestamp")]


def sort_bars(bars: DataFrame) -> DataFrame:
    """Sort bars by ticker and timestamp."""
    return bars.orderBy(*BAR_KEY)


def latest_bars(bars: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` bars across all tickers, with a 1-based ``recency`` rank."""
    latest_first = [desc("timestamp"), asc("ticker")]
    latest_df = bars.select(*BAR_COLUMNS).orderBy(*latest_first).limit(n)
    return latest_df.withColumn(
        "recency", row_number().over(Window.orderBy(*latest_first))
    )


def latest_bars_per_ticker(bars: DataFrame, n: int) -> DataFrame:
    """Return the latest ``n`` bars for each ticker, with a 1-based ``recency`` rank."""
    return salted_top_per_group(bars, ["ticker"], [desc("timestamp")], n, "recency")
