import csv
import io
from datetime import date

import pytest

from barsmith import schemas
from barsmith.jobs.loading import load_bulk_files
from barsmith.plans.csv_files import bulk_file_load
from barsmith.session import create_literal_df
from barsmith.sources.dataset import Dataset
from barsmith.sources.tables import read_table
from tests.builders import parse_utc
from tests.compare import assert_same_rows

HEADER = "name,seen,size,code"
LONG_CODE = "9" * 25

# Synthetic files with one defect each, mapped to the expected rejection reason.
MALFORMED_FILE_ERRORS = {
    "": "no header",
    f'{HEADER}\n"a" ,2024-01-02,1,1': "broken quotes in line 2",
    f'{HEADER}\n\n"a\nb",2024-01-02,1,1': "broken quotes in line 3",
    f"{HEADER}\na,2024-01-02,1,204.50,1": "lines of different widths",
    "name,Name,size,code\na,b,1,1": "empty or doubled column names",
    "seen,name,size,code\n2024-01-02,a,1,1": "other columns",
    f"{HEADER}\na,2024-02-30,1,1": "seen is not timestamp",
    f"{HEADER}\na,2024-01-02,n/a,1": "size is not double",
}


@pytest.fixture
def load(spark, work):
    def load_files(*files: tuple[str, str]) -> list[tuple]:
        rows = [(i, parse_utc("2024-01-05"), *file) for i, file in enumerate(files)]
        results = load_bulk_files(
            create_literal_df(spark, rows, schemas.BULK_FILES), work.namespace
        )
        return [row[2:] for row in results.orderBy("file_id").collect()]

    return load_files


def test_new_table_infers_schema_from_majority_of_files(spark, work, load):
    quoted_csv = (
        f'"name",seen,"size",code\r\n"a, ""b"" \\",2024-01-02,"1",{LONG_CODE}\r\n\r\n'
    )
    plain_csv = f'{HEADER}\n null ,2024-01-02T06:00:00Z,2.5,007\n"",,,'
    contents = [quoted_csv, plain_csv] * 3 + [HEADER, *MALFORMED_FILE_ERRORS]
    results = load(*[("things", content) for content in contents])
    assert results == [(1, None), (2, None)] * 3 + [
        (0, reason) for reason in (None, *MALFORMED_FILE_ERRORS.values())
    ]
    rows = [
        ('a, "b" \\', parse_utc("2024-01-02"), 1.0, LONG_CODE),
        (" null ", parse_utc("2024-01-02 06:00"), 2.5, "007"),
        ("", None, None, None),
    ]
    assert_same_rows(read_table(spark, f"{work.namespace}.things"), rows * 3)


def test_existing_table_schema_is_enforced(spark, work, load):
    assert load() == []
    load(("days", "day,n\n2024-01-02,1"))
    results = load(
        ("days", "day,n\n2024-01-03,2.5"), ("days", "day,n\n,3"), ("../x", "a\n1")
    )
    assert results == [(0, "n is not bigint"), (1, None), (0, "not a table name")]
    stored = read_table(spark, f"{work.namespace}.days")
    assert_same_rows(stored, [(date(2024, 1, 2), 1), (None, 3)])


def test_accepted_file_row_counts_match_csv_reader(spark, small_dir):
    contents = dict(
        Dataset(spark, small_dir).read("bulk_files")["file_id", "content"].collect()
    )
    results = bulk_file_load(spark, small_dir).collect()
    accepted = [row for row in results if row.refusal is None]
    assert len(results) == len(contents) and len(accepted) > len(contents) / 2
    for row in accepted:
        records = csv.reader(
            io.StringIO(contents[row.file_id], newline=""), strict=True
        )
        assert row.rows_loaded == sum(map(bool, records)) - 1
