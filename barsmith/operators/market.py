"""Reports on stored bars: win rates, top movers, market breadth, crossovers and data quality."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from barsmith.functions.dates import micros_since_midnight, utc_date
from barsmith.functions.indicators import exceeds, last_non_null, up_day
from barsmith.operators.features import (
    LONG_WINDOW,
    add_features,
    add_moving_averages,
    add_returns,
    ticker_series,
)
from barsmith.operators.series import running_total
from barsmith.operators.skew import top_per_group
from barsmith.schemas import BAR_KEY, BAR_VALUES


def win_rate(bars: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Return the wins (up days), losses (all other days) and win percentage for each group."""
    return bars.groupBy(*by).agg(*_win_measures(count_if(up_day() == 1), count("*")))


def win_rate_by_ticker(bars: DataFrame) -> DataFrame:
    """Return the win rate of each ticker (``scope`` 'ticker') and of the whole table ('all').

    The overall row is rolled up from the per-ticker counts, so both come from one scan.
    """
    per_ticker = win_rate(bars, ["ticker"]).select(lit("ticker").alias("scope"), "*")
    wins, losses = (coalesce(F.sum(name), lit(0)) for name in ("wins", "losses"))
    overall = per_ticker.agg(
        lit("all").alias("scope"),
        lit("").alias("ticker"),
        *_win_measures(wins, wins + losses),
    )
    return per_ticker.unionByName(overall)


def quality_report(bars: DataFrame) -> DataFrame:
    """Summarize, per ticker, the data quality issues that would drop or distort feature rows."""
    return (
        add_returns(bars)
        .groupBy("ticker")
        .agg(
            count("*").alias("n_bars"),
            *[count_if(isnull(name)).alias(f"missing_{name}") for name in BAR_VALUES],
            count_if(least("open", "close") <= 0).alias("bad_price"),
            count_if(col("volume") == 0).alias("zero_volume"),
            count_if(micros_since_midnight("timestamp") != 0).alias("off_midnight"),
            F.max(F.abs("daily_return")).alias("max_abs_return"),
        )
    )


def top_movers(bars: DataFrame, k: int) -> DataFrame:
    """Return each day's top ``k`` gainers and top ``k`` losers."""
    daily_return = col("daily_return")
    side = when(daily_return > 0, "up").otherwise("down")
    movers = (
        add_returns(bars.select(*BAR_KEY, "close"))
        .where(daily_return != 0)
        .withColumns({"date": utc_date("timestamp"), "side": side})
    )
    ranked = top_per_group(
        movers, ["date", "side"], [F.abs(daily_return).desc(), *BAR_KEY], k, "place"
    )
    return ranked.select("date", "side", "place", "ticker", "daily_return")


def breadth(bars: DataFrame) -> DataFrame:
    """Return daily market breadth: advancers, decliners and tickers above their 20-bar average."""
    daily_return = col("daily_return")
    daily_stats = (
        add_features(bars)
        .groupBy(utc_date("timestamp").alias("date"))
        .agg(
            count("*").alias("n_bars"),
            count_if(daily_return > 0).alias("n_up"),
            count_if(daily_return < 0).alias("n_down"),
            count_if(daily_return == 0).alias("n_flat"),
            avg(daily_return).alias("mean_return"),
            F.sum("price_above_ma20").alias("n_above_ma20"),
        )
    )
    # Only one row per calendar day remains, so an unpartitioned window is safe.
    window = Window.orderBy("date")
    return daily_stats.withColumn(
        "advance_decline", running_total(expr("n_up - n_down"), window)
    )


def ma_crossovers(bars: DataFrame) -> DataFrame:
    """Return the bars where the 5-bar moving average crosses the 20-bar moving average."""

    def add_direction(df: DataFrame, window: WindowSpec) -> DataFrame:
        direction = when(exceeds("ma5", "ma20"), "up").when(
            exceeds("ma20", "ma5"), "down"
        )
        return add_moving_averages(df, window).withColumn("direction", direction)

    def add_previous_direction(df: DataFrame, window: WindowSpec) -> DataFrame:
        return df.withColumn("previous", last_non_null("direction", window, -1))

    trends = (
        ticker_series(bars.select(*BAR_KEY, "close"))
        .derive(add_direction, before=LONG_WINDOW - 1)
        .derive(add_previous_direction, filled=["direction"])
    )
    crossovers = trends.rows.where(col("direction") != col("previous"))
    return crossovers.select(*BAR_KEY, "direction", "close", "ma5", "ma20")


def _win_measures(wins: Column, n_days: Column) -> list[Column]:
    return [
        wins.alias("wins"),
        (n_days - wins).alias("losses"),
        try_divide(wins * 100.0, n_days).alias("win_rate"),
    ]
