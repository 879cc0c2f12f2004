"""Reports on the bar table."""

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import market
from barsmith.sources.dataset import Dataset


def win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wins (up days), losses (all other days) and win rate, per ticker and overall."""
    return market.win_rate_by_ticker(Dataset(spark, data_dir).bars)


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, invalid and anomalous values per ticker."""
    return market.quality_report(Dataset(spark, data_dir).bars)


def daily_top_movers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top ``k`` gainers and losers for each day."""
    return market.top_movers(Dataset(spark, data_dir).bars, k)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickers that advanced, declined or closed above their 20-bar average, per day."""
    return market.breadth(Dataset(spark, data_dir).bars)


def ma_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars where a ticker's 5-bar and 20-bar moving averages cross."""
    return market.ma_crossovers(Dataset(spark, data_dir).bars)
