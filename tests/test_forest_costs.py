"""Check that the forest jobs avoid unnecessary computation and memory use."""

import time
import tracemalloc
from dataclasses import replace
from glob import glob

import numpy as np
import pyarrow.parquet as pq
import pytest

from barsmith.jobs import analysis, training
from barsmith.models.forest import NEXT_DAY_FOREST, Forest
from barsmith.operators import features
from barsmith.plans import models
from barsmith.plans.workspace import RUN_DATE
from tests.builders import make_bars_df, with_read_counter, make_weekday_driven_bars


@pytest.fixture
def history_dir(spark, tmp_path) -> str:
    bars = make_bars_df(spark, make_weekday_driven_bars("A", 500))
    bars.write.parquet(str(tmp_path / "daily_bars.parquet"))
    return str(tmp_path)


@pytest.fixture
def feature_builds(monkeypatch) -> list:
    """Record the input DataFrame of each call to `add_features`."""
    calls, original = [], features.add_features
    monkeypatch.setattr(
        features, "add_features", lambda bars: calls.append(bars) or original(bars)
    )
    return calls


def test_tuning_fits_once_and_reduced_forest_matches_direct_fit(
    spark, work, monkeypatch
):
    bars = make_bars_df(spark, make_weekday_driven_bars("A", 300))
    fits = []
    original_fit = Forest.fit

    def spy_fit(train, spec):
        fits.append((train, original_fit(train, spec)))
        return fits[-1][1]

    monkeypatch.setattr(Forest, "fit", spy_fit)
    assert training.tune_forest(bars, work.folder, (3, 7), (2, 4)).count() == 4
    ((train, full_forest),) = fits
    expected = original_fit(train, replace(NEXT_DAY_FOREST, n_trees=3, max_depth=2))
    reduced = full_forest.reduced(3, 2)
    np.testing.assert_equal(reduced.model.nodes, expected.model.nodes)
    assert reduced.manifest == expected.manifest


def test_walk_forward_counts_rows_for_all_quarters_in_one_pass(
    spark, work, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    original_materialize = training.materialize

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        training,
        "materialize",
        lambda df: original_materialize(df).mapInArrow(count_rows, df.schema),
    )
    bars = make_bars_df(spark, make_weekday_driven_bars("A", 200))
    training.walk_forward(
        bars, work.folder, RUN_DATE, 4, replace(NEXT_DAY_FOREST, min_rows=200)
    )
    assert rows_read.value == 179


def test_scoring_reuses_training_features(spark, history_dir, feature_builds):
    scored = models.score_rows(spark, history_dir)
    assert scored.where("probability BETWEEN 0 AND 1").count() == 480
    assert len(feature_builds) == 1


def test_promotion_computes_features_once_for_both_forests(
    spark, history_dir, feature_builds
):
    comparison_df = models.model_promotion_job(spark, history_dir)
    serving_condition = "serving_probability = if(promoted, candidate_probability, incumbent_probability)"
    assert comparison_df.where(serving_condition).count() == 90
    assert len(feature_builds) == 1


def test_reloaded_forest_validation_reuses_training_features(
    spark, history_dir, feature_builds
):
    result = models.save_and_load_model(spark, history_dir).first()
    assert (result.rows_compared, result.rows_differing, len(feature_builds)) == (
        480,
        0,
        1,
    )


@pytest.mark.parametrize(
    "fit", [analysis.fit_same_day_forest, training.fit_next_day_forest]
)
def test_fit_cleans_up_shuffle_files(spark, fit):
    def list_shuffle_files() -> set[str]:
        disk_manager = (
            spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
        )
        return {
            file
            for local_dir in disk_manager.localDirsString()
            for file in glob(f"{local_dir}/*/shuffle_*")
        }

    bars = make_bars_df(spark, make_weekday_driven_bars("A", 200))
    files_before = list_shuffle_files()
    trained = fit(bars, replace(NEXT_DAY_FOREST, n_trees=3, max_depth=2))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - files_before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - files_before
    assert trained.scores.count() == trained.metrics.n_train + trained.metrics.n_test


@pytest.mark.parametrize("copies", [1, 7])
def test_fit_reuses_class_counts_from_split(spark, copies):
    distinct_df = spark.range(203).selectExpr(
        "id", "sin(id) AS wave", "int(id % 3 = 0) AS target"
    )
    df, rows_read = with_read_counter(
        distinct_df.crossJoin(spark.range(copies).select())
    )
    spec = replace(NEXT_DAY_FOREST, features=("wave",), n_trees=3, max_depth=2)
    split = training.split_for_training(df, ["id"], spec)

    rows_read.value = 0
    expected = Forest.fit(split.train, spec)
    baseline_rows_read, rows_read.value = rows_read.value, 0
    actual = training.TrainedForest.fit(split, spec).forest
    assert rows_read.value == baseline_rows_read - 203 * copies
    assert actual.manifest == expected.manifest
    np.testing.assert_equal(actual.model.nodes, expected.model.nodes)
