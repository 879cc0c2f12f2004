"""Rolling and calendar feature definitions, shared by training and scoring.

Windows are row-based (not calendar-based), ordered by ascending time and partitioned by series.
The input must be cleaned (see ``bars.clean_bars``) and unique on its series and order columns.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    lead,
    lit,
    sqrt,
    try_divide,
    when,
)

from barsmith.functions.dates import utc_day_of_month, utc_weekday
from barsmith.functions.indicators import (
    exceeds,
    next_day_label,
    relative_change,
    same_day_label,
    sum_squared_deviations,
    sum_columns,
    trailing_values,
)
from barsmith.functions.numbers import finite_or_null, flag
from barsmith.operators.bars import nullify_non_finite
from barsmith.operators.series import Series
from barsmith.operators.skew import GroupsBySize
from barsmith.schemas import BAR_COLUMNS, BAR_KEY, BAR_VALUES

SHORT_WINDOW = 5
LONG_WINDOW = 20

# The model inputs, in the order of the feature vector.
FEATURES = (
    "return_lag1",
    "volatility_5d",
    "volatility_20d",
    "momentum_5d",
    "price_above_ma20",
    "ma5_ma20_diff",
    "volume_ratio_20",
    "volume_change_1d",
    "weekday",
    "day_of_month",
)
ANALYSIS_FEATURES = ("daily_return", *FEATURES)

FEATURE_TABLE_COLUMNS = (
    *BAR_COLUMNS,
    "daily_return",
    "ma5",
    "ma20",
    *FEATURES,
    "target",
)


def ticker_series(bars: DataFrame) -> Series:
    """Return the bars as a ``Series`` partitioned by ticker and ordered by timestamp."""
    return Series.of(bars, ["ticker"], ["timestamp"])


def add_returns(bars: DataFrame, bucket: str | None = None) -> DataFrame:
    """Add each bar's ``daily_return`` and the ``next_return`` of its ticker's following bar.

    ``bucket`` names a column the bars are already partitioned by, where each ticker is in a single
    partition and fits in one task. Passing it skips skew detection and avoids another shuffle.
    """

    def add_window_columns(rows: DataFrame, history: WindowSpec) -> DataFrame:
        rows = _add_finite_columns(
            rows, daily_return=relative_change("close", 1, history)
        )
        return rows.withColumn("next_return", lead("daily_return").over(history))

    if bucket:
        series = Series(GroupsBySize(bars, None), ["ticker", bucket], ["timestamp"])
    else:
        series = ticker_series(bars)
    return series.derive(add_window_columns, after=1, filled=["close"]).rows


def add_moving_averages(rows: DataFrame, history: WindowSpec) -> DataFrame:
    """Add ``ma5`` and ``ma20``."""
    rows = rows.withColumn("_close_sum", _short_window_sum("close", history))
    return _add_finite_columns(rows, **_moving_averages(history)).drop("_close_sum")


def add_features(
    bars: DataFrame,
    series: Sequence[str] = ("ticker",),
    order: Sequence[str] = ("timestamp",),
    keep_return: Column | None = None,
) -> DataFrame:
    """Add all features, null where the lookback is too short or has a gap. No rows are dropped.

    Also adds the underlying moving averages and the only look-ahead columns, ``next_return`` and
    ``next_timestamp``. Where ``keep_return`` is true, the existing ``daily_return`` is used instead
    of the change in close. Spark prunes any columns that are not selected.
    """

    def add_window_columns(rows: DataFrame, history: WindowSpec) -> DataFrame:
        daily_return = relative_change("close", 1, history)
        if keep_return is not None:
            daily_return = when(keep_return, col("daily_return")).otherwise(
                daily_return
            )
        with_changes = _add_finite_columns(
            rows,
            daily_return=daily_return,
            momentum_5d=relative_change("close", SHORT_WINDOW, history),
            volume_change_1d=relative_change("volume", 1, history),
            _close_sum=_short_window_sum("close", history),
            _volume_sum=_short_window_sum("volume", history),
        )
        returns = trailing_values("daily_return", SHORT_WINDOW, history)
        with_short_windows = with_changes.withColumns(
            {
                "return_lag1": returns[1],
                "next_return": lead("daily_return").over(history),
                "next_timestamp": lead("timestamp").over(history),
                "_return_mean": sum_columns(returns) / SHORT_WINDOW,
                "_return_scatter": sum_squared_deviations(returns),
            }
        )
        with_long_windows = _add_finite_columns(
            with_short_windows,
            **_moving_averages(history),
            **_volatilities(history),
            volume_ma20=sum_columns(_subwindow_values("_volume_sum", history))
            / LONG_WINDOW,
        )
        return with_long_windows.drop(
            "_close_sum", "_volume_sum", "_return_mean", "_return_scatter"
        )

    windowed = Series.of(bars, series, order).derive(
        add_window_columns, before=LONG_WINDOW, after=1, filled=["close", "volume"]
    )
    return windowed.rows.withColumns(
        {
            "price_above_ma20": flag(exceeds("close", "ma20")),
            "ma5_ma20_diff": finite_or_null(col("ma5") - col("ma20")),
            "volume_ratio_20": finite_or_null(try_divide("volume", "volume_ma20")),
            "weekday": utc_weekday("timestamp"),
            "day_of_month": utc_day_of_month("timestamp"),
        }
    )


def all_not_null(columns: Sequence[str]) -> Column:
    """Return whether all of the given columns are non-null."""
    return reduce(and_, map(isnotnull, columns))


def is_scorable() -> Column:
    """Return whether all of a bar's value and feature columns are non-null."""
    return all_not_null([*BAR_VALUES, *FEATURES])


def feature_table(bars: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Return the scorable bars with their features and the next-day ``target``.

    The target of a ticker's latest bar is null, so that bar can be scored but not trained on.
    """
    features = (
        add_features(bars).where(is_scorable()).withColumn("target", next_day_label())
    )
    return features.select(*FEATURE_TABLE_COLUMNS, *extra)


def training_rows(bars: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Return the key, features and target of the scorable bars with a non-null target."""
    return labelled_rows(feature_table(bars, extra), extra)


def labelled_rows(features: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Return the ``training_rows`` from a precomputed ``feature_table``."""
    return features.where(isnotnull("target")).select(
        *BAR_KEY, *FEATURES, "target", *extra
    )


def analysis_features(rows: DataFrame) -> DataFrame:
    """Return every row with its features and the same-day ``target``.

    If the input has a ``return`` or ``target`` column, it is used instead of the derived one.
    """
    if "return" in rows.columns:
        with_returns = rows.withColumn("daily_return", finite_or_null("return")).drop(
            "return"
        )
        features = add_features(with_returns, keep_return=lit(True))
    else:
        features = add_features(rows)
    return (
        features
        if "target" in rows.columns
        else features.withColumn("target", same_day_label())
    )


def training_readiness(bars: DataFrame, min_rows: int) -> DataFrame:
    """Count each ticker's usable bars after warm-up and cleaning, and flag trainable tickers."""
    counts = (
        add_features(bars)
        .withColumn("scorable", is_scorable())
        .groupBy("ticker")
        .agg(
            count("*").alias("n_bars"),
            count_if("scorable").alias("scorable_rows"),
            count_if(col("scorable") & isnotnull("next_return")).alias("training_rows"),
        )
    )
    return counts.withColumn("trainable", col("training_rows") >= min_rows)


def _short_window_sum(name: str, history: WindowSpec) -> Column:
    return sum_columns(trailing_values(name, SHORT_WINDOW, history))


def _subwindow_values(name: str, history: WindowSpec) -> list[Column]:
    """Return a short-window aggregate for each of the subwindows that make up the long window.

    Spark would re-aggregate a sliding frame for every row, which is several times more expensive.
    """
    return trailing_values(
        name, LONG_WINDOW // SHORT_WINDOW, history, step=SHORT_WINDOW
    )


def _moving_averages(history: WindowSpec) -> dict[str, Column]:
    return {
        "ma5": col("_close_sum") / SHORT_WINDOW,
        "ma20": sum_columns(_subwindow_values("_close_sum", history)) / LONG_WINDOW,
    }


def _volatilities(history: WindowSpec) -> dict[str, Column]:
    """Return the sample standard deviation of returns over the short and long windows.

    The long window's sum of squares is decomposed into within- and between-subwindow terms.
    """
    ss_within = sum_columns(_subwindow_values("_return_scatter", history))
    ss_between = SHORT_WINDOW * sum_squared_deviations(
        _subwindow_values("_return_mean", history)
    )
    return {
        "volatility_5d": sqrt(col("_return_scatter") / (SHORT_WINDOW - 1)),
        "volatility_20d": sqrt((ss_within + ss_between) / (LONG_WINDOW - 1)),
    }


def _add_finite_columns(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns, then nullify non-finite values separately so each window is evaluated once."""
    return nullify_non_finite(rows.withColumns(columns), list(columns))
