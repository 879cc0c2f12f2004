"""Check that retries after a mid-task failure (e.g. executor loss) preserve results and counts."""

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from barsmith.jobs.exports import export_bars
from barsmith.operators.bars import bar_upsert_key
from barsmith.operators.features import feature_table
from barsmith.sources import layouts
from barsmith.sources.text_formats import write_csv
from tests.builders import make_bars_df, read_csv_lines, make_weekday_driven_bars
from tests.compare import assert_same_rows

HISTORY = make_weekday_driven_bars("A", 200) + make_weekday_driven_bars("B", 30)


@pytest.fixture
def flaky_bars(spark) -> DataFrame:
    def fail_on_first_attempt(batches):
        for batch in batches:
            yield batch[:5]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("a failure made up for this test")
            yield batch[5:]

    bars = make_bars_df(spark, HISTORY)
    return bars.mapInArrow(fail_on_first_attempt, bars.schema)


def test_upsert_counts_and_writes_each_row_once(spark, work, flaky_bars):
    stale_rows = [(*row[:2], 0.0, 0.0, 0.0) for row in HISTORY[::2]]
    table = work.seeded_table("bars", layouts.BARS, make_bars_df(spark, stale_rows))
    assert table.upsert(flaky_bars, bar_upsert_key()) == len(HISTORY)
    assert_same_rows(table.read(), HISTORY)


def test_exports_count_and_number_each_row_once(work, flaky_bars):
    assert write_csv(flaky_bars, work.path("any_order")) == len(HISTORY)
    assert len(read_csv_lines(work.path("any_order"))) == 1 + len(HISTORY)
    exported = export_bars(flaky_bars, work.path("sorted")).select("row_no", "close")
    assert_same_rows(exported, [(n, row[3]) for n, row in enumerate(HISTORY, start=1)])


def test_chunked_series_features_are_unchanged_by_task_retries(
    spark, request, flaky_bars
):
    expected = feature_table(make_bars_df(spark, HISTORY)).toArrow()
    request.getfixturevalue("tiny_tasks")
    assert_same_rows(feature_table(flaky_bars), expected)
