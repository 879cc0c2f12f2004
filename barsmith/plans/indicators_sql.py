"""DuckDB reference SQL for the queries in ``indicators``."""

from barsmith.plans.shared_sql import (
    BARS_WITH_FEATURES,
    NEXT_DAY_TARGET,
    SAME_DAY_TARGET,
)


def _indicator_query(indicator: str) -> str:
    return f"SELECT ticker, timestamp, {indicator} FROM ({BARS_WITH_FEATURES})"


DAILY_RETURN = _indicator_query("daily_return")
RETURN_LAG1 = _indicator_query("return_lag1")
VOLATILITY_5D = _indicator_query("volatility_5d")
VOLATILITY_20D = _indicator_query("volatility_20d")
MOMENTUM_5D = _indicator_query("momentum_5d")
MA5 = _indicator_query("ma5")
MA20 = _indicator_query("ma20")
PRICE_ABOVE_MA20 = _indicator_query("price_above_ma20")
MA5_MA20_DIFF = _indicator_query("ma5_ma20_diff")
VOLUME_RATIO_20 = _indicator_query("volume_ratio_20")
VOLUME_CHANGE_1D = _indicator_query("volume_change_1d")
WEEKDAY = _indicator_query("weekday")
DAY_OF_MONTH = _indicator_query("day_of_month")
NEXT_DAY_LABEL = _indicator_query(f"{NEXT_DAY_TARGET} AS target")
SAME_DAY_LABEL = _indicator_query(f"{SAME_DAY_TARGET} AS target")
PRICE_CHANGE = _indicator_query("close - open AS change")
INTRADAY_LABEL = _indicator_query("coalesce(close > open, false)::INT AS winner")
