"""Chunking a series or encoding dates as bitmasks does not change the results."""

from datetime import date, timedelta
from itertools import accumulate

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    rand,
    spark_partition_id,
    when,
)

from barsmith.functions.indicators import last_non_null
from barsmith.operators import daysets
from barsmith.operators.series import Series, add_row_numbers, running_total
from barsmith.operators.skew import ROWS_PER_TASK_SETTING, split_skewed_groups
from barsmith.session import create_literal_df
from tests.compare import assert_same_rows

FEW_EXAMPLES = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
DAYS = st.dates(date(1969, 10, 1), date(1970, 4, 1))


@FEW_EXAMPLES
@given(
    st.lists(st.none() | st.integers(-9, 9), min_size=12, max_size=40),
    st.integers(1, 9),
)
def test_window_results_are_independent_of_chunk_size(
    spark, tiny_tasks, values, chunk_size
):
    spark.conf.set(ROWS_PER_TASK_SETTING, chunk_size)
    series_by_key = {"hot": values, "also hot": values[::-1], "cold": values[:1]}
    rows = [
        (key, i, value, 1)
        for key, series in series_by_key.items()
        for i, value in enumerate(series)
    ]

    def add_window_columns(df, window):
        return df.withColumns(
            {
                "earlier": lag("value", 3).over(window),
                "later": lead("value", 2).over(window),
                "known": last_non_null("value", window),
                "seen": running_total("one", window),
            }
        )

    df = create_literal_df(spark, rows, "key string, i int, value int, one bigint")
    result = Series.of(df, ["key"], ["i"]).derive(
        add_window_columns, before=3, after=2, filled=["value"], summed=["one"]
    )
    expected = []
    for key, series in series_by_key.items():
        forward_filled = accumulate(
            series, lambda last, value: last if value is None else value
        )
        columns = zip(
            series, [None] * 3 + series, series[2:] + [None] * 2, forward_filled
        )
        expected += [
            (key, i, value, 1, *rest, i + 1) for i, (value, *rest) in enumerate(columns)
        ]
    assert_same_rows(result.rows, expected)


def test_window_partition_size_is_bounded_by_chunk_size_plus_overlap(spark, tiny_tasks):
    df = spark.range(3000).withColumn(
        "key", when(col("id") < 1000, 0).otherwise(col("id"))
    )

    def add_window_size(chunk_df, window):
        full_window = window.rowsBetween(-3000, 3000)
        return chunk_df.withColumn("size", count("*").over(full_window))

    result_df = (
        Series.of(df, ["key"], ["id"]).derive(add_window_size, before=20, after=1).rows
    )
    assert tuple(result_df.agg(count("*"), F.max("size")).first()) == (
        3000,
        45 + 20 + 1,
    )


def test_skew_split_with_estimated_group_sizes_preserves_all_rows(spark, tiny_tasks):
    spark.conf.set(ROWS_PER_TASK_SETTING, 20_000)
    df = spark.range(150_000).withColumn("key", expr("if(id % 3 = 0, -1, id % 1000)"))
    non_skewed_df, skewed_df = split_skewed_groups(df, ["key"])
    assert (non_skewed_df.count(), skewed_df.count()) == (100_000, 50_000)


def test_rows_are_numbered_across_partitions(spark):
    numbered_df = add_row_numbers(
        spark.range(900_000).withColumn("noise", rand(1)), [desc("id")], "n"
    )
    assert numbered_df.select(spark_partition_id()).distinct().count() > 1
    assert numbered_df.where("n + id <> 900000").isEmpty()


def test_row_numbering_respects_partition_limit(spark, monkeypatch):
    monkeypatch.setattr("barsmith.operators.series.MAX_SORTED_PARTITIONS", 3)
    numbered_df = add_row_numbers(spark.range(1000), [desc("id")], "n")
    assert numbered_df.select(spark_partition_id()).distinct().count() == 3
    assert numbered_df.where("n + id = 1000").count() == 1000


@FEW_EXAMPLES
@given(
    st.lists(st.tuples(DAYS, DAYS), max_size=5),
    st.lists(st.tuples(DAYS, DAYS), max_size=3),
)
def test_dayset_subtraction_matches_set_difference(
    spark, requested_ranges, stored_ranges
):
    def to_dayset_df(ranges):
        schema = "ticker string, range_start date, range_end date"
        return daysets.from_ranges(
            create_literal_df(spark, [("A", *pair) for pair in ranges], schema)
        )

    def to_python_set(ranges):
        return {
            start + timedelta(i)
            for start, end in ranges
            for i in range((end - start).days + 1)
        }

    missing_df = daysets.to_dates(
        daysets.subtract(to_dayset_df(requested_ranges), to_dayset_df(stored_ranges))
    )
    assert_same_rows(
        missing_df,
        [
            ("A", day)
            for day in to_python_set(requested_ranges) - to_python_set(stored_ranges)
        ],
    )
