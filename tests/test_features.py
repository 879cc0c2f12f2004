import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit

from barsmith.operators import features, market
from barsmith.operators.bars import clean_bars
from barsmith.operators.uploads import normalize_column_names
from barsmith.sources.dataset import Dataset
from tests.builders import parse_utc, make_bars_df, make_weekday_driven_bars
from tests.compare import assert_same_rows

WEEKDAYS = [
    parse_utc("2024-01-01") + timedelta(weeks=i // 5, days=i % 5) for i in range(25)
]
HISTORY = [
    ("A", day, 100.0 + 3 * i % 11, 100.0 + 7 * i % 11, 1000.0 + 100 * (i % 4))
    for i, day in enumerate(WEEKDAYS)
]

# Expected values for the 21st, 24th and 25th bars of HISTORY.
EXPECTED_FEATURES = {
    "daily_return": (0.069307, 0.07, -0.037383),
    "return_lag1": (-0.038095, -0.038462, 0.07),
    "volatility_5d": (0.058322, 0.058893, 0.058763),
    "volatility_20d": (0.05344, 0.05213, 0.052168),
    "momentum_5d": (0.018868, 0.019048, 0.019802),
    "ma5": (105, 104, 104.4),
    "ma20": (105.3, 104.85, 104.7),
    "price_above_ma20": (1, 1, 0),
    "ma5_ma20_diff": (-0.3, -0.85, -0.3),
    "volume_ratio_20": (0.869565, 1.130435, 0.869565),
    "volume_change_1d": (-0.230769, 0.083333, -0.230769),
    "weekday": (0, 3, 4),
    "day_of_month": (29, 1, 2),
    "target": (0, 0, None),
}


def test_features_match_expected_values_regardless_of_row_order_and_other_tickers(
    spark,
):
    other_ticker_rows = [
        ("B", day, 10 * opening, 10 * close, volume)
        for _, day, opening, close, volume in HISTORY
    ]
    features_df = features.feature_table(
        make_bars_df(spark, other_ticker_rows + HISTORY[::-1])
    )
    rows = features_df.where("ticker = 'A'").orderBy("timestamp").collect()
    assert len(rows) == 5
    for name, expected in EXPECTED_FEATURES.items():
        assert [rows[i][name] for i in (0, 3, 4)] == pytest.approx(
            expected, abs=1e-6
        ), name


def test_win_rate_counts_flat_days_as_losses(spark):
    assert tuple(market.win_rate(make_bars_df(spark, HISTORY)).first()) == (
        11,
        14,
        44.0,
    )


@pytest.mark.parametrize("gap", [None, math.nan, math.inf])
def test_returns_forward_fill_missing_closes_and_avoid_division_by_zero(spark, gap):
    closes = [100.0, gap, 110.0, 0.0, 0.0, 5.0]
    bars = make_bars_df(
        spark, [("A", day, 1.0, close, 1.0) for day, close in zip(WEEKDAYS, closes)]
    )
    rows = features.add_returns(clean_bars(bars)).orderBy("timestamp").collect()
    assert [row.daily_return for row in rows] == pytest.approx(
        [None, 0, 0.1, -1, None, None]
    )


def test_window_features_match_pandas(spark, awkward_dir):
    features_pdf = (
        features.add_features(Dataset(spark, awkward_dir).bars).toArrow().to_pandas()
    )
    for _, bars in features_pdf.sort_values("timestamp").groupby("ticker"):
        close = bars.close.ffill()
        volume = bars.volume.ffill()
        returns = (close / close.shift(1) - 1).replace([np.inf, -np.inf], np.nan)
        expected = {
            "return_lag1": returns.shift(1),
            "volatility_20d": returns.rolling(20).apply(pd.Series.std),
            "momentum_5d": close / close.shift(5) - 1,
            "ma5": bars.close.rolling(5).mean(),
            "volume_ratio_20": bars.volume / bars.volume.rolling(20).mean(),
            "volume_change_1d": volume / volume.shift(1) - 1,
        }
        for name, values in expected.items():
            finite_values = values.replace([np.inf, -np.inf], np.nan)
            np.testing.assert_allclose(
                bars[name], finite_values, atol=1e-9, err_msg=name
            )


def test_features_have_no_lookahead_bias(spark):
    def get_features_before_cutoff(rows):
        features_df = features.analysis_features(make_bars_df(spark, rows))
        return features_df.where(col("timestamp") < WEEKDAYS[23]).select(
            "timestamp", *features.FEATURES
        )

    edited_rows = [*HISTORY[:23], ("A", WEEKDAYS[23], 1.0, 999.0, None)]
    assert_same_rows(
        get_features_before_cutoff(edited_rows), get_features_before_cutoff(HISTORY)
    )


def test_training_requires_121_valid_bars(spark):
    bars = make_bars_df(
        spark, make_weekday_driven_bars("A", 121) + make_weekday_driven_bars("B", 120)
    )
    expected = [("A", 121, 101, 100, True), ("B", 120, 100, 99, False)]
    assert_same_rows(features.training_readiness(bars, 100), expected)


def test_preserves_supplied_return_and_target_columns(spark):
    source = (
        make_bars_df(spark, HISTORY)
        .drop("open")
        .toDF(" Ticker", "TIMESTAMP\t", "Close", "volume")
    )
    source = source.withColumns({"Return": lit(0.25), "target": lit(0)})
    latest = (
        features.analysis_features(normalize_column_names(source))
        .orderBy(desc("timestamp"))
        .first()
    )
    assert (latest.daily_return, latest.return_lag1) == (0.25, 0.25)
    assert (latest.volatility_20d, latest.target) == (0, 0)


def test_rejects_missing_and_duplicate_columns(spark):
    bars = make_bars_df(spark, HISTORY)
    with pytest.raises(ValueError, match="Missing columns: open, volume"):
        normalize_column_names(bars.drop("open", "volume"))
    with pytest.raises(ValueError, match="more than once: close"):
        normalize_column_names(bars.withColumn(" CLOSE", lit(1.0)))
