"""Check that joining predictions to outcomes by ticker bucket matches a join on the bar key."""

from datetime import date, timedelta

import pytest

from barsmith import schemas
from barsmith.operators import predictions
from barsmith.plans.evaluation import strategy_backtest
from barsmith.session import create_literal_df
from tests.builders import (
    NO_BROADCAST_SETTINGS,
    TINY_TASK_SETTINGS,
    make_bars_df,
    make_weekday_driven_bars,
)
from tests.compare import assert_same_rows

RUN_DATE = date(2025, 7, 1)


def make_session(spark, settings):
    session = spark.newSession()
    for setting, value in settings.items():
        session.conf.set(setting, value)
    return session


def test_backtest_join_shuffles_and_sorts_each_side_once(spark, small_dir, capsys):
    strategy_backtest(make_session(spark, NO_BROADCAST_SETTINGS), small_dir).explain()
    _, input_plans = capsys.readouterr().out.split("SortMergeJoin")
    assert (input_plans.count("Exchange "), input_plans.count("- Sort ")) == (2, 2)


@pytest.mark.parametrize(
    "settings",
    [
        NO_BROADCAST_SETTINGS,
        TINY_TASK_SETTINGS,
        TINY_TASK_SETTINGS | NO_BROADCAST_SETTINGS,
    ],
    ids=["plain", "hot_keys", "large_joins"],
)
def test_outcomes_match_bar_key_join_for_null_duplicate_and_unmatched_keys(
    spark, settings
):
    session = make_session(spark, settings)
    short_series = make_weekday_driven_bars("A", 5)
    long_series = make_weekday_driven_bars("LONG", 70)
    null_key_rows = [
        (None, *short_series[0][1:]),
        (None, *short_series[1][1:]),
        ("A", None, 1.0, 2.0, 3.0),
    ]
    bars = make_bars_df(
        session, [*short_series, short_series[2], *long_series, *null_key_rows]
    )
    prediction_rows = [
        (*bar[:2], model, i % 2, 0.5, RUN_DATE)
        for i, bar in enumerate(
            [
                *short_series,
                *long_series,
                *null_key_rows,
                ("UNLISTED", short_series[0][1]),
            ]
        )
        for model in ("forest", None)
    ]
    rerun_rows = [
        (*bar[:2], "forest", 1, 0.9, RUN_DATE + timedelta(1))
        for bar in (short_series[0], long_series[0])
    ]
    invalid_rows = [(*short_series[1][:2], "forest", 7, None, RUN_DATE + timedelta(2))]
    log_df = create_literal_df(
        session, prediction_rows * 2 + rerun_rows + invalid_rows, schemas.PREDICTION_LOG
    )

    outcomes = predictions.bar_outcomes(bars)
    expected = predictions.current_predictions(log_df).join(
        outcomes, list(schemas.BAR_KEY), "left"
    )
    actual = predictions.with_outcomes(log_df, bars)
    assert actual.dtypes == expected.dtypes
    assert_same_rows(actual, expected, tolerance=0)


def test_backtest_is_empty_for_empty_prediction_log(spark):
    log_df = create_literal_df(spark, [], schemas.PREDICTION_LOG)
    bars = make_bars_df(spark, make_weekday_driven_bars("A", 5))
    assert predictions.backtest(
        predictions.labelled_predictions(log_df, bars)
    ).isEmpty()
