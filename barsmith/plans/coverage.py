"""Coverage queries that compare requested dates with stored dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import coverage, requests
from barsmith.plans.workspace import RUN_DATE
from barsmith.sources.dataset import Dataset


def resolve_date_range(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Resolve each request's settings to a date range."""
    return requests.resolve_ranges(Dataset(spark, data_dir).requests, run_date)


def date_spine(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Expand each request's date range into one row per calendar day."""
    ranges_df = resolve_date_range(spark, data_dir, run_date)
    return requests.date_spine(ranges_df).select("request_id", "ticker", "date")


def existing_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates already stored for each requested ticker."""
    dataset = Dataset(spark, data_dir)
    return coverage.existing_dates(dataset.bars, dataset.requests)


def missing_dates(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the requested calendar days on which a ticker has no bar."""
    dataset = Dataset(spark, data_dir)
    return coverage.missing_dates(
        dataset.bars, requests.resolve_ranges(dataset.requests, run_date)
    )


def ingest_ranges(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Build the daily ingestion plan: each request's run mode and date range to fetch.

    Before the initial load, the bar table does not exist and is treated as empty.
    """
    dataset = Dataset(spark, data_dir)
    return requests.drop_empty_ranges(
        requests.ingest_ranges(dataset.requests, dataset.bars_if_any, run_date)
    )


def coverage_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the completeness and freshness of each ticker's history."""
    dataset = Dataset(spark, data_dir)
    return coverage.coverage_report(
        dataset.bars, dataset.requests, dataset.holidays, run_date
    )


def gap_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each ticker's missing trading days into date ranges for backfilling."""
    dataset = Dataset(spark, data_dir)
    return coverage.find_gap_ranges(dataset.bars, dataset.holidays)
