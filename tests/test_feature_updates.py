from dataclasses import astuple
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from barsmith import schemas
from barsmith.jobs import refresh
from barsmith.jobs.loading import upsert_staged
from barsmith.operators.feature_updates import feature_changes, latest_features
from barsmith.operators.features import ANALYSIS_FEATURES, add_features, feature_table
from barsmith.operators.skew import BROADCAST_SETTING
from barsmith.session import create_literal_df
from barsmith.sources import layouts
from barsmith.streaming.bars import track_latest_features
from barsmith.streaming.deliveries import to_seed_bars
from tests.builders import (
    parse_utc,
    make_bars_df,
    list_data_files,
    with_read_counter,
    make_weekday_driven_bars,
)
from tests.compare import assert_same_rows

SINCE = parse_utc("2025-06-25")
REVIVED = [
    (ticker, day - timedelta(days=400 * (day < SINCE)), *values)
    for ticker, day, *values in make_weekday_driven_bars("REVIVED", 90)
]
UNPRICED = [
    (
        ticker,
        day,
        open_price,
        None if parse_utc("2025-01-01") < day < parse_utc("2025-05-25") else close,
        volume,
    )
    for ticker, day, open_price, close, volume in make_weekday_driven_bars(
        "UNPRICED", 400
    )
]


class SingleBatchRunner:
    """Stream runner stub that processes all input as a single micro-batch."""

    def run(self, df, on_batch):
        on_batch(df, 0)


def make_staged_df(spark, bars):
    return create_literal_df(
        spark, [(1, parse_utc("2025-07-02"), *bar) for bar in bars], schemas.STAGED_BARS
    )


@pytest.fixture
def monthly(spark, work):
    def make_table(name, layout, rows=None):
        table = layout.open(spark, f"{work.namespace}.{name}", "month")
        if rows:
            table.seed(to_seed_bars(make_bars_df(spark, rows)))
        return table

    return make_table


def test_historical_correction_recomputes_only_affected_window(
    spark, monthly, scanned, monkeypatch
):
    history = make_weekday_driven_bars("A", 1000) + make_weekday_driven_bars("B", 1000)
    bars = monthly("bars", layouts.BARS, history)
    features = monthly("features", layouts.FEATURES)
    refresh.refresh_features(make_staged_df(spark, []), bars, features)

    recomputed = []
    original_feature_changes = refresh.feature_changes
    monkeypatch.setattr(
        refresh,
        "feature_changes",
        lambda *args: recomputed.append(args[1]) or original_feature_changes(*args),
    )
    scanned_partitions = scanned(bars)
    changes = [
        (ticker, parse_utc("2023-06-15"), 1.0, 2.0, 3.0) for ticker in ("A", "NEW")
    ]
    refresh.refresh_features(make_staged_df(spark, changes), bars, features)
    assert scanned_partitions <= {f"2023-0{month}-01" for month in range(4, 9)}
    assert_same_rows(recomputed[0].groupBy("ticker").count(), [("A", 22), ("NEW", 1)])
    assert_same_rows(features.read(), feature_table(bars.read()))


def test_incremental_refresh_matches_full_rebuild_with_gaps_and_null_closes(
    spark, monthly
):
    morning_bars = [
        (ticker, day + timedelta(hours=6), *values)
        for ticker, day, *values in make_weekday_driven_bars("MORNING", 99)
    ]
    bars = monthly("bars", layouts.BARS, REVIVED + UNPRICED + morning_bars)
    features = monthly("features", layouts.FEATURES)
    rng = Random(0)
    keys_before_gaps = [
        REVIVED[-7][:2],
        ("UNPRICED", parse_utc("2025-01-01")),
        morning_bars[50][:2],
    ]
    random_keys = [bar[:2] for bar in rng.sample(REVIVED + UNPRICED + morning_bars, 12)]
    for keys, closes in [(keys_before_gaps, [7.0]), (random_keys, [5.0, None])]:
        staged = [(*key, 1.0, rng.choice(closes), 3.0) for key in keys]
        refresh.refresh_features(make_staged_df(spark, staged), bars, features)
        assert_same_rows(features.read(), feature_table(bars.read()))


def test_feature_changes_returns_only_keys_and_action(spark):
    history = make_weekday_driven_bars("A", 30)
    is_inserted, is_updated, is_deleted = (
        col("timestamp") == bar[1] for bar in history[20:23]
    )
    features = feature_table(make_bars_df(spark, history))
    stored = features.where(~is_inserted).withColumn(
        "target", when(~is_updated, col("target"))
    )
    recomputed = features.withColumn("open", when(~is_deleted, col("open")))
    affected_days = create_literal_df(
        spark, [], "ticker string, block int, days bigint"
    )
    expected = [
        (*bar[:2], action) for bar, action in zip(history[20:], refresh.ACTIONS)
    ]
    changes = feature_changes(stored, recomputed, affected_days)
    assert changes.columns == ["ticker", "timestamp", "action"]
    assert_same_rows(changes, expected)


@pytest.mark.parametrize("broadcast_bytes", [2**20, 500])
def test_refresh_reports_change_counts_and_is_idempotent(spark, work, broadcast_bytes):
    session = spark.newSession()
    history = make_weekday_driven_bars("A", 60)
    session.conf.set(BROADCAST_SETTING, broadcast_bytes)
    bars = layouts.BARS.open(session, f"{work.namespace}.bars", "year")
    bars.seed(make_bars_df(session, history[:-1]))
    features = layouts.FEATURES.beside(bars, "features")
    staged = make_staged_df(session, [(*history[25][:4], None), history[-1]])
    counts = refresh.refresh_features(staged, bars, features)
    assert counts == {"insert": 1, "update": 1, "delete": 20}
    assert_same_rows(features.read(), feature_table(bars.read()))
    files_before = list_data_files(features)
    assert not any(refresh.refresh_features(staged, bars, features).values())
    assert list_data_files(features) == files_before


def test_staged_rows_are_scanned_only_for_count_and_upsert(spark, monthly):
    history = make_weekday_driven_bars("A", 40)
    bars = monthly("bars", layouts.BARS, history)
    features = monthly("features", layouts.FEATURES)
    staged, rows_read = with_read_counter(make_staged_df(spark, history[-5:]))
    refresh.refresh_features(staged, bars, features)
    assert rows_read.value == 2 * 5


def test_initial_index_build_scans_bars_once(spark, monthly, monkeypatch):
    history = make_weekday_driven_bars("A", 40)
    bars = monthly("bars", layouts.BARS)
    features = monthly("features", layouts.FEATURES)
    stored, rows_read = with_read_counter(make_bars_df(spark, history))
    monkeypatch.setattr(bars, "read", lambda *_: stored)
    index = refresh.BarIndex(bars, features)
    index.update(make_bars_df(spark, history[-1:]))
    assert rows_read.value == 40
    assert index.table.read().agg(F.sum("n_complete")).first()[0] == 40


def test_upsert_report_exposes_written_rows_separately_from_counts(spark, monthly):
    history = make_weekday_driven_bars("A", 3)
    report = upsert_staged(
        make_staged_df(spark, history * 2), monthly("bars", layouts.BARS)
    )
    assert_same_rows(report.written, history)
    assert astuple(report) == (6, 0, 3, 3, 0)


def test_null_keys_and_duplicate_rows_do_not_affect_other_days(spark, monthly):
    start = parse_utc("1969-11-20T06:00")
    history = [
        ("A", start + timedelta(days=i), 1.0, 2.0 + i % 3, 3.0) for i in range(42)
    ]
    bars = monthly("bars", layouts.BARS, history)
    features = monthly("features", layouts.FEATURES)
    null_key_rows = [(None, *history[30][1:]), ("A", None, 1.0, 2.0, 3.0)]
    staged = make_staged_df(spark, [*null_key_rows, history[-1], history[-1]])
    # The redelivered bar's timestamp is truncated to midnight; adjacent bars keep their time of day.
    counts = refresh.refresh_features(staged, bars, features)
    assert counts == {"insert": 1, "update": 0, "delete": 1}
    assert_same_rows(features.read(), feature_table(bars.read()))


def test_micro_batch_scans_only_recent_partitions_for_its_tickers(
    spark, monthly, scanned
):
    bars = monthly(
        "bars", layouts.DELIVERED_BARS, make_weekday_driven_bars("A", 900) + REVIVED
    )
    features = monthly("features", layouts.LATEST_FEATURES)
    track_latest_features(
        make_staged_df(spark, []), bars, features, SingleBatchRunner()
    )
    scanned_partitions = scanned(bars)
    new_bars = [
        (ticker, parse_utc("2025-07-01"), 1.0, 2.0, 3.0) for ticker in ("A", "NEW")
    ]
    track_latest_features(
        make_staged_df(spark, new_bars), bars, features, SingleBatchRunner()
    )
    assert scanned_partitions <= {f"2025-0{month}-01" for month in range(5, 9)}
    assert_same_rows(features.read(), latest_features(bars.read()))


def test_lookback_covers_full_feature_window_for_sparse_tickers(spark, monthly):
    null_close_bars = [bar for bar in UNPRICED if bar[1] < parse_utc("2025-05-25")]
    bars = monthly("bars", layouts.DELIVERED_BARS, REVIVED + null_close_bars)
    features = monthly("features", layouts.LATEST_FEATURES)
    new_bars = [
        (ticker, parse_utc("2025-07-01"), 1.0, 2.0, 3.0)
        for ticker in ("REVIVED", "UNPRICED")
    ]
    track_latest_features(
        make_staged_df(spark, new_bars), bars, features, SingleBatchRunner()
    )
    columns = ["ticker", "timestamp", *ANALYSIS_FEATURES]
    expected = add_features(bars.read()).where("next_timestamp IS NULL")
    assert_same_rows(features.read().select(columns), expected.select(columns))
