"""Test each stream with out-of-order input files, a restart and a replayed micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from barsmith.plans import streams_sql
from barsmith.plans.workspace import RUN_DATE
from barsmith.sources import layouts
from barsmith.sources.dataset import (
    TABLE_SCHEMAS,
    Dataset,
    with_empty_path,
    stream_parquet,
)
from barsmith.streaming import bars
from barsmith.streaming.deliveries import to_seed_bars
from barsmith.streaming.runner import StreamRunner
from tests.builders import Stopped, list_data_files
from tests.compare import assert_matches_sql


@dataclass(frozen=True)
class FailBeforeCommitRunner(StreamRunner):
    """Runner that fails after processing a micro-batch but before the checkpoint commit."""

    def run(self, stream, on_batch, output_mode="append"):
        def process_then_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            raise Stopped

        with pytest.raises(StreamingQueryException, match="Stopped"):
            super().run(stream, process_then_fail, output_mode)


@pytest.fixture
def feed(spark, awkward_dir, work, tmp_path):
    def run_with_replay(
        table_name: str, run_query: Callable[[DataFrame, StreamRunner], None]
    ) -> DataFrame:
        table = pq.read_table(f"{awkward_dir}/{table_name}.parquet")
        stream = stream_parquet(spark, str(tmp_path), TABLE_SCHEMAS[table_name])
        pq.write_table(table[: len(table) // 2], tmp_path / "first.parquet")
        run_query(stream, work.runner())
        pq.write_table(table[len(table) // 2 :], tmp_path / "second.parquet")
        run_query(stream, FailBeforeCommitRunner(work.runner().checkpoint))
        run_query(stream, work.runner())
        return stream

    return run_with_replay


@pytest.fixture
def history(spark, awkward_dir, work):
    seed_df = to_seed_bars(Dataset(spark, awkward_dir).bars)
    return work.seeded_table("bars", layouts.DELIVERED_BARS, seed_df)


def test_landed_files(feed, history, awkward_dir, work):
    def run_query(stream, runner):
        bars.ingest_files(
            with_empty_path(stream), history, work.path("reports"), runner
        )

    stream = feed("landed_files", run_query)
    result_df = (
        history.read().drop("quoted_at").withColumnRenamed("delivery_id", "file_id")
    )
    assert_matches_sql(result_df, awkward_dir, streams_sql.BARS_WITH_SOURCE_FILE)

    files_before = list_data_files(history)
    run_query(stream, work.runner())
    run_query(stream, StreamRunner(work.path("progress_lost")))
    assert list_data_files(history) == files_before


def test_provider_bars(feed, awkward_dir, work):
    table = work.table("bars", layouts.BARS)

    def run_query(stream, runner):
        bars.collect_provider_bars(stream, table, runner)

    feed("provider_responses", run_query)
    assert_matches_sql(table.read(), awkward_dir, streams_sql.DISTINCT_PROVIDER_BARS)


def test_freshness(feed, awkward_dir, work):
    table = work.table("freshness", layouts.TICKER_FRESHNESS)

    def run_query(stream, runner):
        bars.track_freshness(stream, table, RUN_DATE, runner)

    feed("staged_bars", run_query)
    assert_matches_sql(table.read(), awkward_dir, streams_sql.TICKER_FRESHNESS)


def test_win_rate(spark, feed, awkward_dir, work):
    rates_table = work.table("rates", layouts.DAILY_WIN_RATE)
    bars_table = layouts.DELIVERED_BARS.open(spark, f"{work.namespace}.bars", "day")
    feed(
        "staged_bars",
        lambda stream, runner: bars.track_win_rate(
            stream, bars_table, rates_table, runner
        ),
    )
    assert_matches_sql(rates_table.read(), awkward_dir, streams_sql.DAILY_WIN_RATE)


def test_latest_features(feed, history, awkward_dir, work):
    table = work.table("features", layouts.LATEST_FEATURES)

    def run_query(stream, runner):
        bars.track_latest_features(stream, history, table, runner)

    feed("staged_bars", run_query)
    assert_matches_sql(table.read(), awkward_dir, streams_sql.LATEST_FEATURES)
