"""Queries that each return one indicator per bar, null until its window is complete.

Rolling indicators select from the shared feature definition; Spark prunes the unused windows.
"""

from pyspark.sql import Column, DataFrame, SparkSession

from barsmith.functions.dates import utc_day_of_month, utc_weekday
from barsmith.functions.indicators import next_day_label, same_day_label, up_day
from barsmith.models.logistic import with_price_change
from barsmith.operators.features import add_features
from barsmith.schemas import BAR_KEY
from barsmith.sources.dataset import Dataset


def daily_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fractional change in close from the ticker's previous bar."""
    return _select_from_features(spark, data_dir, "daily_return")


def return_lag1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily return lagged by one bar."""
    return _select_from_features(spark, data_dir, "return_lag1")


def volatility_5d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of the last 5 returns."""
    return _select_from_features(spark, data_dir, "volatility_5d")


def volatility_20d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sample standard deviation of the last 20 returns."""
    return _select_from_features(spark, data_dir, "volatility_20d")


def momentum_5d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fractional change in close over 5 bars."""
    return _select_from_features(spark, data_dir, "momentum_5d")


def ma5(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean of the last 5 closes."""
    return _select_from_features(spark, data_dir, "ma5")


def ma20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 20-bar moving average of the close."""
    return _select_from_features(spark, data_dir, "ma20")


def price_above_ma20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return 1 if the close exceeds its 20-bar moving average, else 0 (including during warm-up)."""
    return _select_from_features(spark, data_dir, "price_above_ma20")


def ma5_ma20_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-bar moving average minus the 20-bar moving average, in price units."""
    return _select_from_features(spark, data_dir, "ma5_ma20_diff")


def volume_ratio_20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of volume to its 20-bar moving average."""
    return _select_from_features(spark, data_dir, "volume_ratio_20")


def volume_change_1d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fractional change in volume from the previous bar."""
    return _select_from_features(spark, data_dir, "volume_change_1d")


def weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UTC day of the week (Monday = 0)."""
    return _select_from_bars(spark, data_dir, utc_weekday("timestamp").alias("weekday"))


def day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the UTC day of the month."""
    return _select_from_bars(
        spark, data_dir, utc_day_of_month("timestamp").alias("day_of_month")
    )


def next_day_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar 1 if the next bar's return is positive, else 0; null for a ticker's latest bar."""
    return _select_from_features(spark, data_dir, next_day_label().alias("target"))


def same_day_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar 1 if its own return is positive, else 0."""
    return _select_from_features(spark, data_dir, same_day_label().alias("target"))


def price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the intraday price change (close minus open)."""
    return with_price_change(Dataset(spark, data_dir).bars).select(*BAR_KEY, "change")


def intraday_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each bar 1 if it closed above its open, else 0."""
    return _select_from_bars(spark, data_dir, up_day().alias("winner"))


def _select_from_bars(
    spark: SparkSession, data_dir: str, indicator: Column
) -> DataFrame:
    return Dataset(spark, data_dir).bars.select(*BAR_KEY, indicator)


def _select_from_features(
    spark: SparkSession, data_dir: str, indicator: Column | str
) -> DataFrame:
    return add_features(Dataset(spark, data_dir).bars).select(*BAR_KEY, indicator)
