"""Streams of bars: into the bar table, and into running reports on it."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lit

from barsmith.functions.dates import from_epoch_millis, utc_date
from barsmith.jobs.loading import report_rejected, stage_files
from barsmith.jobs.refresh import BarIndex
from barsmith.operators import market, provider
from barsmith.operators.bars import clean_deliveries, precedence
from barsmith.operators.feature_updates import latest_features, get_latest_blocks
from barsmith.operators.requests import yesterday
from barsmith.operators.skew import materialize_join_side
from barsmith.schemas import BAR_COLUMNS
from barsmith.sources.tables import Table
from barsmith.streaming.deliveries import upsert_batch, deduplicate_batch
from barsmith.streaming.runner import StreamRunner

log = logging.getLogger(__name__)


def ingest_files(
    landed_files: DataFrame, bars: Table, reports: str, runner: StreamRunner
) -> None:
    """Upsert CSV files as they land.

    Each batch lists its refused files and rejected rows in ``<reports>/batch_<n>``.
    """

    def load(batch: DataFrame, batch_id: int) -> None:
        batch_reports = f"{reports}/batch_{batch_id}"
        lines, _ = stage_files(batch, batch_reports)
        report_rejected(lines, batch_reports)
        rows_written = upsert_batch(deduplicate_batch(lines, "file_id"), bars)
        log.info("%s: batch %d wrote %d rows", bars.name, batch_id, rows_written)

    runner.run(landed_files, load)


def collect_provider_bars(
    responses: DataFrame, bars: Table, runner: StreamRunner
) -> None:
    """Append each distinct bar that the provider sends: corrections, but no redeliveries."""

    def collect(batch: DataFrame, batch_id: int) -> None:
        rows_written = bars.append_unseen(provider.loadable_bars(batch))
        timeless = provider.rejected_bars(batch).where(
            from_epoch_millis(col("epoch")).isNull()
        )
        figures = (bars.name, batch_id, rows_written, timeless.count())
        log.info("%s: batch %d wrote %d rows and rejected %d", *figures)

    runner.run(responses, collect)


def track_freshness(
    staged: DataFrame, freshness: Table, run_date: date, runner: StreamRunner
) -> None:
    """Keep each ticker's newest bar and how many days it lies behind.

    Future-dated rows are ignored. The stream's own state suffices, as it is one row per ticker.
    """
    plausible = clean_deliveries(staged).where(col("timestamp") <= col("loaded_at"))
    tickers = plausible.groupBy("ticker").agg(
        count("*").alias("rows_seen"),
        F.max(precedence("date", "load_id")).alias("newest"),
    )
    standing = tickers.select(
        "ticker",
        "rows_seen",
        col("newest.date").alias("last_day"),
        col("newest.close").alias("last_close"),
        "newest.load_id",
        datediff(lit(yesterday(run_date)), "newest.date").alias("days_behind"),
    )
    runner.run(standing, lambda batch, _: freshness.replace(batch), "complete")


def track_win_rate(
    staged: DataFrame, bars: Table, win_rates: Table, runner: StreamRunner
) -> None:
    """Keep each day's market-wide win rate. A batch recounts its days from the bars that stand."""

    def recount(batch: DataFrame, _: int) -> None:
        winners = deduplicate_batch(batch, "load_id")
        upsert_batch(winners, bars)
        days = market.win_rate(
            bars.read_around(winners), [utc_date("timestamp").alias("date")]
        )
        win_rates.upsert(days, ["date"])

    runner.run(staged, recount)


def track_latest_features(
    staged: DataFrame, bars: Table, features: Table, runner: StreamRunner
) -> None:
    """Keep the features of each ticker's newest bar.

    A batch reads only the periods that it writes to, and those with its own tickers' last bars.
    """
    if features.is_new:
        features.seed(latest_features(bars.read().select(*BAR_COLUMNS)))
    index = BarIndex(bars, features)

    def update(batch: DataFrame, _: int) -> None:
        winners = deduplicate_batch(batch, "load_id")
        upsert_batch(winners, bars)
        touched = index.update(winners)
        context = index.bars_in(
            materialize_join_side(get_latest_blocks(index.table.read(), touched))
        )
        features.upsert(latest_features(context.select(*BAR_COLUMNS)), ["ticker"])

    runner.run(staged, update)
