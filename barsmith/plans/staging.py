"""Queries over the staging loads."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from barsmith.jobs.loading import upsert_staged
from barsmith.operators import staging
from barsmith.operators.bars import with_midnight_timestamp
from barsmith.plans.workspace import Workspace
from barsmith.sources import layouts
from barsmith.sources.dataset import Dataset

PAST_SCORING_RUN = datetime(2025, 6, 2, 14, 30, tzinfo=UTC)


def dedupe_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each load to one bar per ticker and day."""
    return with_midnight_timestamp(
        staging.deduplicate_per_load(Dataset(spark, data_dir).staged)
    )


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all loads into a copy of the bar table and return the updated table."""
    dataset = Dataset(spark, data_dir)
    bars_table = Workspace(spark, "upsert").seeded_table(
        "bars", layouts.BARS, dataset.bars
    )
    upsert_staged(dataset.staged, bars_table)
    return bars_table.read()


def load_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows loaded, rejected, inserted and updated per load, and the resulting table size."""
    dataset = Dataset(spark, data_dir)
    return staging.load_stats(dataset.staged, dataset.bars)


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bar's version history across loads, which the upsert does not retain."""
    return staging.revision_history(Dataset(spark, data_dir).staged)


def bars_as_known_at(
    spark: SparkSession, data_dir: str, cutoff: datetime = PAST_SCORING_RUN
) -> DataFrame:
    """Return a point-in-time view of the staged bars at ``cutoff``, excluding later corrections."""
    return staging.bars_as_of(Dataset(spark, data_dir).staged, cutoff)


def staging_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticker-days that have conflicting values within a single load."""
    return staging.find_conflicts(Dataset(spark, data_dir).staged)


def load_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report first-arrival delays per day and how many bars missed the next day's scoring run."""
    return staging.arrival_delay_stats(Dataset(spark, data_dir).staged)


def approx_staging_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct tickers and bars per load day to show how much data is redelivered."""
    return staging.approx_coverage(Dataset(spark, data_dir).staged)
