import os
from pathlib import Path

import pytest

from barsmith.jobs import loading
from barsmith.jobs.loading import LoadReport
from barsmith.operators import landed, uploads
from barsmith.sources import layouts, locations
from barsmith.sources.dataset import Dataset
from barsmith.sources.tables import read_table
from barsmith.sources.text_formats import (
    read_responses_json,
    write_and_read_back,
    write_csv,
)
from tests.builders import parse_utc, make_bars_df, read_csv_lines
from tests.compare import assert_same_rows

HEADER = "ticker,timestamp,open,close,volume"

# Synthetic files in arrival order, including one malformed file.
FILES = {
    "z.csv": (
        f"{HEADER}\nA,2024-01-02T06:00:00,1,2,3\nA,2024-01-03T00:00:00Z,2,3,4.0\n,2024-01-03,1,1,1"
    ),
    "y.csv": "ticker,date,open,close,volume\r\nA,2024-01-02,7,8,\r\n",
    "broken.csv": f"{HEADER}\nA,2024-01-03,9,9,9\n\nA,2024-01-04,n/a,9,9\n",
}


@pytest.fixture
def landing(tmp_path) -> Path:
    for arrival_time, (name, content) in enumerate(FILES.items(), start=1_700_000_000):
        (tmp_path / name).write_bytes(content.encode())
        os.utime(tmp_path / name, (arrival_time, arrival_time))
    return tmp_path


def test_upsert_prefers_latest_file_and_reports_malformed_file(spark, landing, work):
    bars = work.table("bars", layouts.BARS)
    report = loading.upsert_csv(
        locations.landed_files(spark, str(landing)), bars, work.folder
    )
    assert report == LoadReport(4, 1, 2, 2, files_refused=1)
    expected = [
        ("A", parse_utc("2024-01-02"), 7.0, 8.0, None),
        ("A", parse_utc("2024-01-03"), 2.0, 3.0, 4.0),
    ]
    assert_same_rows(bars.read(), expected)
    _, rejected_file = read_csv_lines(work.path("refused_files"))
    assert "broken.csv" in rejected_file and "the first is line 4" in rejected_file
    _, rejected_row = read_csv_lines(work.path("rejected_rows"))
    assert "z.csv,4,,2024-01-03T00:00:00Z" in rejected_row


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    # Store each row's line number in its volume so the parsed line_no can be checked.
    lines = ["" if n % 7 == 0 else f"A,2024-01-02,1,2,{n}" for n in range(2, 3000)]
    for name, line_ending in [("unix.csv", "\n"), ("windows.csv", "\r\n")]:
        (tmp_path / name).write_bytes(line_ending.join([HEADER, *lines]).encode())

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    files = locations.landed_files(session, str(tmp_path))
    assert files.select("path", "split_start").distinct().count() > 10
    parsed = landed.parse_lines(files)
    match_counts = parsed.groupBy(
        parsed.is_good & (parsed.line_no == parsed.volume)
    ).count()
    assert_same_rows(match_counts, [(True, 2 * sum(map(bool, lines)))])


def test_append_keeps_duplicates_and_replace_overwrites_table(spark, landing, work):
    bars = work.table("bars", layouts.BARS)
    files = locations.landed_files(spark, str(landing))
    for mode, rows_total in [("append", 3), ("append", 6), ("replace", 3)]:
        report = loading.append_csv(files, bars, work.folder, mode)
        assert report == LoadReport(3, 0, 3, rows_total, files_refused=2)
    reasons = "\n".join(read_csv_lines(work.path("refused_files")))
    assert "'open' of type string" in reasons and "column 2 is 'date'" in reasons


def test_bulk_load_infers_then_enforces_schema(spark, landing, work):
    table = f"{work.namespace}.loaded"
    assert loading.load_csv(spark, str(landing / "z.csv"), table).rows_total == 3
    assert loading.load_csv(spark, str(landing / "z.csv"), table).rows_total == 6
    dtypes = dict(read_table(spark, table).dtypes)
    assert (dtypes["timestamp"], dtypes["volume"]) == ("timestamp", "double")
    assert_same_rows(
        read_table(spark, table).select("timestamp").where("close = 2").distinct(),
        [(parse_utc("2024-01-02 06:00"),)],
    )
    with pytest.raises(ValueError, match="has the columns"):
        loading.load_csv(spark, str(landing / "y.csv"), table)


def test_bulk_load_rejects_lossy_casts(spark, landing, work):
    table = f"{work.namespace}.loaded"
    loading.load_csv(spark, str(landing / "z.csv"), table)
    (landing / "cents.csv").write_text(f"{HEADER}\nA,2024-01-05T00:00:00Z,1.25,2,3\n")
    with pytest.raises(ValueError, match="open"):
        loading.load_csv(spark, str(landing / "cents.csv"), table, "replace")
    assert read_table(spark, table).count() == 3


def test_missing_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        locations.landed_files(spark, str(tmp_path / "absent"))
    with pytest.raises(FileNotFoundError):
        loading.load_csv(spark, str(tmp_path / "absent.csv"), "never_created")


def test_csv_round_trip_preserves_edge_case_tickers(spark, work):
    tickers = [None, "", " ", "\x00", "null", "a\rb", "a\r\nb", "\ufeffa", '"a",\\']
    rows = [
        (ticker, parse_utc("2024-01-02 05:00:00.000001"), 0.1, 1e-300, None)
        for ticker in tickers
    ]
    assert_same_rows(
        write_and_read_back(make_bars_df(spark, rows), work.path("csv")), rows
    )


def test_write_csv_does_not_overwrite_unrelated_files(spark, landing):
    for location in (landing, landing / "z.csv"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(location))
    assert {path.name for path in landing.iterdir()} == set(FILES)


def test_upload_directory_read_in_splits_matches_archive(spark, awkward_dir, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    archived_uploads = Dataset(session, awkward_dir).uploads.where("content != ''")
    for upload in archived_uploads.collect():
        (tmp_path / f"{upload.upload_id}.csv").write_bytes(upload.content.encode())
    directory_uploads = locations.uploads(session, str(tmp_path))
    assert not directory_uploads.where("split_start > 0").isEmpty()
    for operator in (uploads.upload_rows, uploads.check_headers):
        assert_same_rows(
            *[
                operator(files).drop("upload_id", "path")
                for files in (directory_uploads, archived_uploads)
            ]
        )


def test_target_accepts_only_literal_zero_and_one(spark, tmp_path):
    lines = [
        f"A,2024-01-02,1,1,1,{target}"
        for target in ("0", "1", "1.0", "+1", "1e0", " 1")
    ]
    header = "ticker,timestamp,open,close,volume,target"
    (tmp_path / "a.csv").write_text("\n".join([header, *lines]))
    rows = uploads.upload_rows(locations.uploads(spark, str(tmp_path))).orderBy(
        "line_no"
    )
    assert [row.target for row in rows.collect()] == [0, 1, None, None, None, None]
