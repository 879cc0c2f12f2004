from datetime import date

import numpy as np
import pytest
from barsmith.operators.features import FEATURES
from barsmith.plans import features_sql, models, shared_sql
from tests.brute_force import distance_to_logistic_minimum, logistic_objective
from tests.builders import parse_utc, make_bars_df, make_weekday_driven_bars
from tests.compare import assert_same_rows, run_sql

UP_DAYS = f"""
    SELECT ticker, close - open AS change, (close > open)::INT AS target
    FROM ({shared_sql.BARS}) WHERE change IS NOT NULL"""


def test_up_day_model_converges(spark, medium_dir):
    train_pdf = run_sql(medium_dir, UP_DAYS).to_pandas()
    fit = models.fit_logistic(spark, medium_dir).first()
    objective_args = (
        train_pdf[["change"]],
        train_pdf.target,
        [fit.coefficient],
        fit.intercept,
    )
    assert (fit.n_rows, fit.n_up) == (len(train_pdf), train_pdf.target.sum())
    assert distance_to_logistic_minimum(*objective_args) < 1e-4
    assert fit.objective == pytest.approx(logistic_objective(*objective_args), abs=1e-6)


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_next_day_model_converges(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train_pdf = run_sql(data_dir, features_sql.LABELLED_FEATURE_ROWS).to_pandas()
    terms = dict(models.next_day_logistic(spark, data_dir).collect())
    params = ([terms[name] for name in FEATURES], terms["intercept"])
    assert (
        distance_to_logistic_minimum(
            train_pdf[list(FEATURES)], train_pdf.target, *params
        )
        < 1e-4
    )


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_per_ticker_models_converge(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    ticker_groups = run_sql(data_dir, UP_DAYS).to_pandas().groupby("ticker")
    fits = models.per_ticker_logistic(spark, data_dir).collect()
    assert len(fits) == ticker_groups.ngroups
    for ticker, n_rows, n_up, coefficient, intercept in fits:
        ticker_pdf = ticker_groups.get_group(ticker)
        assert (n_rows, n_up) == (len(ticker_pdf), ticker_pdf.target.sum())
        if ticker_pdf.target.nunique() == 1:
            assert (coefficient, intercept) == (None, None)
        else:
            objective_args = (
                ticker_pdf[["change"]],
                ticker_pdf.target,
                [coefficient],
                intercept,
            )
            assert distance_to_logistic_minimum(*objective_args) < 1e-6


def test_single_class_input_returns_null_parameters(spark, tmp_path):
    flat_bars = [
        (ticker, day, 1.0, 1.0, 1.0)
        for ticker, day, *_ in make_weekday_driven_bars("A", 30)
    ]
    make_bars_df(spark, flat_bars).write.parquet(str(tmp_path / "daily_bars.parquet"))
    assert_same_rows(
        models.fit_logistic(spark, str(tmp_path)), [(30, 0, None, None, None)]
    )
    null_terms = [(term, None) for term in ("intercept", *FEATURES)]
    assert_same_rows(models.next_day_logistic(spark, str(tmp_path)), null_terms)
