"""Queries that read, filter, load and export the bar table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barsmith.functions.dates import iso_text, midnight, utc_date
from barsmith.functions.parsing import parse_timestamp
from barsmith.jobs.exports import export_bars
from barsmith.jobs.loading import bulk_load
from barsmith.operators import bars, requests
from barsmith.operators.predictions import add_load_date
from barsmith.plans.workspace import RUN_DATE, Workspace
from barsmith.schemas import BAR_KEY
from barsmith.sources import layouts
from barsmith.sources.dataset import Dataset
from barsmith.sources.tables import read_table
from barsmith.sources.text_formats import write_and_read_back

# Number of most recent bars used for quick training and scoring runs.
TRAINING_ROW_LIMIT = 2000
SCORING_ROW_LIMIT = 1000


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full bar table, replacing NaN and infinity with null."""
    return Dataset(spark, data_dir).bars


def project_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five bar columns from the staged rows, pruning the load metadata columns."""
    return bars.clean_bars(Dataset(spark, data_dir).staged)


def sort_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the bar table by ticker and timestamp."""
    return bars.sort_bars(Dataset(spark, data_dir).bars)


def latest_bars(
    spark: SparkSession, data_dir: str, n: int = TRAINING_ROW_LIMIT
) -> DataFrame:
    """Return the latest n bars across all tickers, breaking ties by ticker."""
    return bars.latest_bars(Dataset(spark, data_dir).bars, n)


def latest_bars_per_ticker(
    spark: SparkSession, data_dir: str, n: int = SCORING_ROW_LIMIT
) -> DataFrame:
    """Return the latest n bars for each ticker."""
    return bars.latest_bars_per_ticker(Dataset(spark, data_dir).bars, n)


def filter_ticker_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored bars matching each request with explicit start and end dates."""
    dataset = Dataset(spark, data_dir)
    return requests.bars_in_ranges(
        dataset.bars, requests.explicit_ranges(dataset.requests)
    )


def iso_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each bar's timestamp as an ISO 8601 string and parse it back."""
    formatted_df = Dataset(spark, data_dir).bars.select(
        "ticker", iso_text("timestamp").alias("iso_text")
    )
    return formatted_df.withColumn("timestamp", parse_timestamp(formatted_df.iso_text))


def truncate_to_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's UTC date and its timestamp truncated to midnight."""
    dated_df = Dataset(spark, data_dir).bars.select(
        *BAR_KEY, utc_date("timestamp").alias("date")
    )
    return dated_df.withColumn("midnight", midnight("date"))


def load_date(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Add the run date to each bar as its load date, as is done for predictions."""
    return add_load_date(Dataset(spark, data_dir).bars, run_date)


def sorted_bar_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the bar table to CSV, sorted by ticker and timestamp, and return the numbered rows."""
    return export_bars(
        Dataset(spark, data_dir).bars, Workspace(spark, "export").path("bars")
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the bar table to CSV without sorting and read it back."""
    output_path = Workspace(spark, "export").path("bars")
    return write_and_read_back(Dataset(spark, data_dir).bars, output_path)


def table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the bar table with all staged rows appended, without deduplication."""
    return _bulk_load_staged(spark, data_dir, "append")


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite a copy of the bar table with the staged rows and return the result."""
    return _bulk_load_staged(spark, data_dir, "replace")


def _bulk_load_staged(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    table = Workspace(spark, "bulk_load").seeded_table(
        "bars", layouts.BARS, dataset.bars
    )
    bulk_load(bars.clean_bars(dataset.staged), table, mode)
    return read_table(spark, table.name)
