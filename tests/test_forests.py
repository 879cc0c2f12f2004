"""Test holdout quality with full-size forests and job behavior with a few shallow trees."""

from dataclasses import replace
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col
from barsmith.jobs import analysis, training
from barsmith.models.forest import NEXT_DAY_FOREST, SAME_DAY_FOREST, Forest
from barsmith.operators.features import FEATURES, feature_table, training_rows
from barsmith.plans import csv_files_sql, features_sql, shared_sql
from barsmith.plans.workspace import RUN_DATE
from barsmith.sources import files, layouts
from barsmith.sources.dataset import Dataset
from tests.brute_force import pairwise_auc
from tests.builders import (
    Stopped,
    parse_utc,
    make_bars_df,
    read_csv_lines,
    stop,
    make_weekday_driven_bars,
)
from tests.compare import assert_same_rows, run_sql

SMALL_FOREST = replace(NEXT_DAY_FOREST, n_trees=20, max_depth=4)
SMALL_ANALYSIS = replace(SAME_DAY_FOREST, n_trees=30, max_depth=4)
HISTORY = make_weekday_driven_bars("A", 400) + make_weekday_driven_bars("B", 150)


def test_production_forest_beats_chance_on_holdout_set(spark, medium_dir, work):
    trained = training.train_forest(Dataset(spark, medium_dir).bars, work.path("model"))
    labelled = run_sql(medium_dir, features_sql.LABELLED_FEATURE_ROWS)
    columns = ["ticker", "timestamp", "target"]
    assert_same_rows(trained.scores.select(columns), labelled.select(columns))

    test_pdf = trained.scores.where("subset = 'test'").toArrow().to_pandas()
    assert len(test_pdf) == trained.metrics.n_test == -(-3 * len(labelled) // 10)
    assert trained.metrics.auc == pytest.approx(
        pairwise_auc(test_pdf.target, test_pdf.probability)
    )
    assert trained.metrics.accuracy == pytest.approx(
        (test_pdf.target == test_pdf.prediction).mean()
    )
    assert 0.58 < trained.metrics.auc < 0.75

    importances = files.read_json(spark, work.path("model/metrics.json"))["importances"]
    assert (
        sum(importances.values()) == pytest.approx(1)
        and "return_lag1" in list(importances)[:3]
    )
    manifest = files.read_json(spark, work.path("model/manifest.json"))
    assert Forest.is_stored(
        spark, work.path(f"model/versions/{manifest.pop('version')}")
    )
    assert manifest == {
        "feature_columns": list(FEATURES),
        "model_type": "RandomForestClassifier",
        "n_estimators": 100,
        "max_depth": 10,
        "class_weight": "balanced",
        "training_rows": len(labelled) - len(test_pdf),
    }


def test_forest_learns_synthetic_signal_deterministically_and_round_trips(spark, work):
    bars = make_bars_df(spark, HISTORY)
    trained = training.train_forest(bars, work.path("model"), SMALL_FOREST)
    assert (
        trained.metrics.auc > 0.95
        and next(iter(trained.forest.importances())) == "weekday"
    )

    reordered = make_bars_df(spark, HISTORY[::-1]).repartition(3)
    refitted = training.fit_next_day_forest(reordered, SMALL_FOREST).forest
    loaded = Forest.load(spark, work.path("model"))
    assert_same_rows(refitted.disagreement(loaded, feature_table(bars)), [(510, 0)])


@pytest.mark.parametrize("writes_before_stop", [0, 1])
def test_interrupted_save_keeps_serving_previous_forest(
    spark, work, monkeypatch, writes_before_stop
):
    train_df = training_rows(make_bars_df(spark, HISTORY))
    old_forest, new_forest = (
        Forest.fit(train_df, replace(SMALL_FOREST, n_trees=n)) for n in (3, 5)
    )
    old_forest.save(spark, work.folder)
    side_effects = iter([files.write_json] * writes_before_stop + [stop])
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(files, "write_json", lambda *args: next(side_effects)(*args))
        new_forest.save(spark, work.folder)
    assert (
        old_forest.disagreement(Forest.load(spark, work.folder), train_df)
        .first()
        .rows_differing
        == 0
    )
    new_forest.save(spark, work.folder)
    assert Forest.load(spark, work.folder).model.getNumTrees == 5


def test_fit_downsamples_to_max_training_rows_and_scoring_adds_no_shuffle(
    spark, capsys
):
    bars = make_bars_df(spark, HISTORY)
    forest = Forest.fit(
        training_rows(bars), replace(SMALL_FOREST, max_training_rows=200)
    )
    assert 160 < forest.manifest["training_rows"] < 240
    forest.score(feature_table(bars)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_candidate_is_promoted_only_if_it_outperforms_incumbent(spark, work):
    bars = make_bars_df(spark, HISTORY)
    cutoff = date(2025, 4, 1)
    labelled = training_rows(bars, extra=["next_timestamp"])
    mislabelled = labelled.withColumn("target", 1 - col("target"))
    training.fit_before(mislabelled, date(2025, 1, 1), SMALL_FOREST).save(
        spark, work.folder
    )

    promoted_df = training.promote_forest(bars, work.folder, cutoff, SMALL_FOREST)
    assert (
        promoted_df.where(
            "promoted AND serving_probability = candidate_probability"
        ).count()
        == 180
    )
    decision = files.read_json(spark, work.path(f"candidates/{cutoff}/decision.json"))
    assert [decision[role]["training_rows"] for role in ("incumbent", "candidate")] == [
        198,
        326,
    ]
    assert decision["incumbent"]["auc"] < 0.1 and decision["candidate"]["auc"] > 0.9
    assert (
        Forest.load(spark, decision["incumbent_location"]).manifest["training_rows"]
        == 198
    )

    rejected_df = training.promote_forest(
        bars, work.folder, cutoff, replace(SMALL_FOREST, max_depth=0)
    )
    assert (
        rejected_df.where(
            "NOT promoted AND serving_probability = incumbent_probability"
        ).count()
        == 180
    )
    with pytest.raises(ValueError, match="at least 100 clean rows"):
        training.promote_forest(bars, work.folder, date(2024, 7, 1), SMALL_FOREST)


def test_raises_on_insufficient_rows_or_missing_model(spark, work):
    with pytest.raises(ValueError, match="at least 100 clean rows, but found 99"):
        training.train_forest(make_bars_df(spark, HISTORY[:120]), work.path("model"))
    with pytest.raises(FileNotFoundError):
        Forest.load(spark, work.path("model"))


def test_walk_forward_trains_only_on_labels_known_before_each_quarter(spark, work):
    scores = training.walk_forward(
        make_bars_df(spark, HISTORY), work.folder, RUN_DATE, 4, SMALL_FOREST
    )
    # Ticker A starts on 2024-05-27. Training excludes the 20 warm-up bars and the last bar before
    # each quarter, whose label depends on a bar inside that quarter.
    expected = [
        (date(2024, 10, 1), 106, 92),
        (date(2025, 1, 1), 198, 129),
        (date(2025, 4, 1), 326, 180),
    ]
    assert_same_rows(scores.groupBy("quarter_start", "n_train").count(), expected)
    assert len(read_csv_lines(work.path("quarters"))) == 1 + len(expected)
    scores_pdf = scores.toArrow().to_pandas()
    assert pairwise_auc(scores_pdf.target, scores_pdf.probability) > 0.9


def test_tuning_saves_best_candidate(spark, work):
    results = training.tune_forest(
        make_bars_df(spark, HISTORY), work.folder, (2, 12), (1, 4)
    ).collect()
    best = min(results, key=lambda row: (-row.auc, row.n_trees, row.max_depth))
    assert len(results) == 4 and [row for row in results if row.is_best] == [best]
    manifest = files.read_json(spark, work.path("manifest.json"))
    assert (manifest["n_estimators"], manifest["max_depth"]) == (
        best.n_trees,
        best.max_depth,
    )


def test_analysis_writes_consistent_reports(spark, small_dir, work):
    predictions = work.table("predictions", layouts.ANALYSIS_PREDICTIONS)
    source = (
        Dataset(spark, small_dir)
        .read("daily_bars")
        .withColumnRenamed("close", " Close ")
    )
    report = analysis.analyze(
        source, predictions, work.folder, RUN_DATE, SMALL_ANALYSIS
    )

    complete_rows = run_sql(small_dir, features_sql.COMPLETE_ANALYSIS_ROWS)
    assert_same_rows(
        predictions.read().select(
            "ticker", "timestamp", "actual_return", "actual_target"
        ),
        complete_rows.select(["ticker", "timestamp", "daily_return", "target"]),
    )
    assert (
        report.total_predictions
        == report.class_0 + report.class_1
        == len(complete_rows)
    )
    assert report.n_test == -(-len(complete_rows) // 5)
    assert report.positive_predictions == report.fp + report.tp
    assert report.top_feature == "daily_return" and report.holdout_accuracy > 0.95
    assert files.read_json(spark, work.path("summary.json"))["tp"] == report.tp
    assert read_csv_lines(work.path("feature_importance"))[1].startswith(
        "daily_return,"
    )
    row_counts = {
        "predictions": len(complete_rows),
        "confusion_matrix": 4,
        "return_by_day_of_month": 31,
    }
    assert {
        name: len(read_csv_lines(work.path(name))) - 1 for name in row_counts
    } == row_counts


def test_scores_labelled_and_unlabelled_uploads(spark, medium_dir, work):
    scored = analysis.analyze_uploads(
        Dataset(spark, medium_dir).uploads, work.folder, SMALL_ANALYSIS
    )
    expected_sql = f"""
        SELECT upload_id, line_no, daily_return, target FROM ({csv_files_sql.FEATURED_UPLOADS})
        WHERE list_count([daily_return, {shared_sql.FEATURE_COLUMNS}]) = 11"""
    actual = scored.select("upload_id", "line_no", "actual_return", "actual_target")
    assert_same_rows(actual, run_sql(medium_dir, expected_sql))
    assert not scored.where(
        "actual_target IS NULL AND prediction IS NOT NULL"
    ).isEmpty()
    assert files.read_json(spark, work.path("metrics.json"))["accuracy"] > 0.8
    assert any(
        line.endswith(",timestamp")
        for line in read_csv_lines(work.path("refused_uploads"))
    )


def test_per_ticker_forests_beat_chance_and_are_independent(spark, medium_dir, work):
    bars = Dataset(spark, medium_dir).bars
    scored = training.train_ticker_forests(bars, work.path("all"), work.folder)
    test_pdf = scored.where("subset = 'test'").toArrow().to_pandas()
    assert 0.53 < pairwise_auc(test_pdf.target, test_pdf.probability) < 0.75

    ticker_filter = col("ticker") == test_pdf.ticker[0]
    single_ticker_scores = training.train_ticker_forests(
        bars.where(ticker_filter), work.path("one"), work.folder
    )
    assert_same_rows(single_ticker_scores, scored.where(ticker_filter))
