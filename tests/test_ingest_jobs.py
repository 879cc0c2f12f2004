from datetime import date

import pytest

from barsmith import schemas
from barsmith.jobs import exports
from barsmith.jobs.refresh import refresh_features
from barsmith.operators.features import feature_table
from barsmith.plans.coverage import ingest_ranges
from barsmith.session import create_literal_df
from barsmith.sources import layouts
from tests.builders import (
    Stopped,
    parse_utc,
    make_bars_df,
    read_csv_lines,
    list_data_files,
    to_local_path,
    make_responses_df,
    stop,
    make_weekday_driven_bars,
)
from tests.compare import assert_same_rows

TODAY = date(2024, 1, 5)
STORED = [("A", parse_utc("2024-01-02 06:00"), 1.0, 2.0, 3.0)]
PROVIDER_BARS = [
    ("A", parse_utc("2024-01-03 05:00"), 2.0, 3.0, 10.9),
    ("A", parse_utc("2024-01-04 05:00:00.250"), 3.0, 4.0, None),
    ("B", parse_utc("2024-01-02 05:00"), 5.0, 6.0, 7.0),
    ("B", parse_utc("2024-01-04 05:00"), 6.0, 7.0, 8.0),
]
REQUESTS = [
    (1, "A", None, None, "2", True),
    (2, "B", date(2024, 1, 1), date(2024, 1, 2), None, None),
    (3, "C", None, None, None, False),
]
EXPECTED_BARS = [
    *STORED,
    ("A", parse_utc("2024-01-04"), 3.0, 4.0, 0.0),
    ("B", parse_utc("2024-01-02"), 5.0, 6.0, 7.0),
]


@pytest.fixture
def requests(spark):
    return create_literal_df(spark, REQUESTS, schemas.INGEST_REQUESTS)


@pytest.fixture
def responses(spark):
    return make_responses_df(spark, PROVIDER_BARS)


@pytest.fixture
def bars(spark, work):
    return work.seeded_table("bars", layouts.BARS, make_bars_df(spark, STORED))


@pytest.fixture
def flags(work):
    return work.table("flags", layouts.BACKFILL_FLAGS)


def read_backfill_flags(flags):
    return flags.read().select("request_id", "backfill_done")


def make_requests_df(spark, rows):
    return create_literal_df(spark, rows, schemas.INGEST_REQUESTS)


def test_fetch_overwrites_existing_csv(requests, responses, work):
    exports.fetch_to_csv(requests, responses, work.path("csv"), TODAY)
    assert sorted(read_csv_lines(work.path("csv"))) == [
        "A,2024-01-03T05:00:00Z,2.0,3.0,10",
        "A,2024-01-04T05:00:00.25Z,3.0,4.0,0",
        "B,2024-01-02T05:00:00Z,5.0,6.0,7",
        "ticker,timestamp,open,close,volume",
    ]
    exports.fetch_dates_to_csv(requests, responses, work.path("csv"))
    assert read_csv_lines(work.path("csv")) == [
        "ticker,date,open,close,volume",
        "B,2024-01-02,5.0,6.0,7.0",
    ]


def test_export_is_sorted_across_part_files(spark, work):
    history = spark.range(250_000).selectExpr(
        "string(id % 997) AS ticker",
        "timestamp_seconds(id) AS timestamp",
        *[f"rand({seed}) AS {name}" for seed, name in enumerate(schemas.BAR_VALUES)],
    )
    exported = (
        exports.export_bars(history, work.path("csv")).toArrow().sort_by("row_no")
    )
    assert len(list(to_local_path(work.path("csv")).glob("*.csv"))) > 1
    written_keys = [
        tuple(line.split(",")[:2]) for line in read_csv_lines(work.path("csv"))[1:]
    ]
    assert written_keys == sorted(written_keys)
    assert written_keys == list(
        zip(exported["ticker"].to_pylist(), exported["timestamp_text"].to_pylist())
    )


def test_missing_bars_table_is_treated_as_empty_but_corrupt_table_raises(
    spark, requests, tmp_path
):
    requests.write.parquet(str(tmp_path / "ingest_requests.parquet"))
    run_modes = ingest_ranges(spark, str(tmp_path), TODAY).select(
        "request_id", "run_mode"
    )
    assert_same_rows(run_modes, [(1, "daily"), (2, "backfill"), (3, "backfill")])

    (tmp_path / "daily_bars.parquet").write_text(
        "a corrupt file, made up for this test"
    )
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        ingest_ranges(spark, str(tmp_path), TODAY).collect()


def test_refresh_changes_only_affected_feature_rows(spark, work, monkeypatch):
    history = make_weekday_driven_bars("A", 120) + make_weekday_driven_bars("B", 120)
    bars = work.seeded_table("bars", layouts.BARS, make_bars_df(spark, history))
    features = work.table("features", layouts.FEATURES)
    load_metadata = (1, parse_utc("2025-07-02"))
    staged = [
        (*load_metadata, *history[50][:4], None),
        (*load_metadata, "A", parse_utc("2025-07-01"), 1.0, 2.0, 3.0),
    ]
    staged = create_literal_df(spark, staged, schemas.STAGED_BARS)

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(features, "upsert", stop)
        refresh_features(staged, bars, features)
    # The null volume invalidates 20 rolling windows. The new bar is inserted and supplies the
    # label for the previous bar.
    assert refresh_features(staged, bars, features) == {
        "insert": 1,
        "update": 1,
        "delete": 20,
    }
    assert_same_rows(features.read(), feature_table(bars.read()))

    files_before = list_data_files(features)
    assert not any(refresh_features(staged, bars, features).values())
    assert list_data_files(features) == files_before
