import numpy as np
import pytest

from barsmith.operators import metrics, splits, staging
from barsmith.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    staging_sql,
)
from barsmith.session import create_literal_df
from barsmith.sources.dataset import Dataset
from tests.brute_force import pairwise_auc
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

SCORES = [
    (1, 0.9),
    (1, 0.8),
    (0, 0.8),
    (1, 0.6),
    (0, 0.5),
    (1, 0.4),
    (1, 0.3),
    (0, 0.1),
]


@pytest.fixture
def judged(spark):
    rows = [
        (actual, int(probability > 0.5), probability) for actual, probability in SCORES
    ]
    return create_literal_df(
        spark, rows, "actual int, prediction int, probability double"
    )


def test_accuracy_and_auc_with_half_credit_for_ties(judged):
    assert_same_rows(metrics.evaluate(judged), [(5, 3, 5 / 8, 9.5 / 15)])


def test_confusion_matrix(judged):
    assert_same_rows(
        metrics.confusion_matrix(judged), [(0, 0, 2), (0, 1, 1), (1, 0, 2), (1, 1, 3)]
    )


def test_classification_report(judged):
    expected = [
        ("0", 1 / 2, 2 / 3, 4 / 7, 3),
        ("1", 3 / 4, 3 / 5, 2 / 3, 5),
        ("accuracy", 5 / 8, 5 / 8, 5 / 8, 8),
        ("macro avg", 5 / 8, 19 / 30, 13 / 21, 8),
        ("weighted avg", 21 / 32, 5 / 8, 53 / 84, 8),
    ]
    assert_same_rows(metrics.classification_report(judged), expected)


def test_single_class_input_has_null_auc_and_zero_scores_for_missing_class(judged):
    positives_df = judged.where("actual = 1 AND prediction = 1")
    assert_same_rows(metrics.evaluate(positives_df), [(3, 0, 1.0, None)])
    assert_same_rows(
        metrics.classification_report(positives_df).where("label = '0'"),
        [("0", 0.0, 0.0, 0.0, 0)],
    )


def test_balanced_weights(judged):
    assert_same_rows(
        splits.balanced_weights(judged, "actual"),
        [(0, 3, 3 / 8, 4 / 3), (1, 5, 5 / 8, 4 / 5)],
    )


def test_approx_quantiles_are_within_rank_error_tolerance(spark, medium_dir):
    features_pdf = run_sql(medium_dir, features_sql.FEATURE_TABLE).to_pandas()
    estimates = (
        features.approx_feature_quantiles(spark, medium_dir).toArrow().to_pandas()
    )
    assert len(estimates) == 7 * 99
    for name, rows in estimates.sort_values("percentile").groupby("feature"):
        values = np.sort(features_pdf[name])
        quantiles = rows.percentile / 100
        assert (
            np.searchsorted(values, rows.estimate - 1e-9) / len(values)
            <= quantiles + 0.002
        ).all()
        assert (
            np.searchsorted(values, rows.estimate + 1e-9) / len(values)
            >= quantiles - 0.002
        ).all()
        assert rows.estimate.is_monotonic_increasing


def test_approx_auc_error_is_bounded_by_near_ties(spark, medium_dir):
    sql = f"SELECT *, date_trunc('month', timestamp)::DATE AS month FROM ({evaluation_sql.LABELLED_PREDICTIONS})"
    model_month_groups = (
        run_sql(medium_dir, sql).to_pandas().groupby(["model_name", "month"])
    )
    estimates = evaluation.approx_roc_auc(spark, medium_dir).collect()
    assert len(estimates) == model_month_groups.ngroups
    for model, month, n_up, n_down, auc in estimates:
        rows = model_month_groups.get_group((model, month))
        up_scores, down_scores = (
            rows.probability[rows.outcome == outcome].to_numpy() for outcome in (1, 0)
        )
        assert (n_up, n_down, auc is None) == (
            len(up_scores),
            len(down_scores),
            not n_up * n_down,
        )
        if auc is not None:
            near_tie_rate = (np.abs(up_scores[:, None] - down_scores) <= 0.001).mean()
            assert (
                abs(auc - pairwise_auc(rows.outcome, rows.probability))
                <= near_tie_rate / 2 + 1e-12
            )


def test_approx_coverage_is_within_tolerance(spark, medium_dir):
    estimates = collect_sorted_rows(
        staging.approx_coverage(Dataset(spark, medium_dir).staged)
    )
    exact_rows = collect_sorted_rows(run_sql(medium_dir, staging_sql.EXACT_COVERAGE))
    for estimate, expected in zip(estimates, exact_rows, strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_saturated_sketches_are_invariant_to_duplicates_and_partitioning(spark):
    staged = spark.range(120_000, numPartitions=1).selectExpr(
        "timestamp_seconds(id % 2 * 86400) AS loaded_at",
        "string(id div 4) AS ticker",
        "timestamp_seconds(id % 4 * 86400) AS timestamp",
    )
    expected = collect_sorted_rows(staging.approx_coverage(staged).drop("staged_rows"))
    assert expected[1][1:] == pytest.approx((30_000, 60_000, 120_000), rel=0.05)
    duplicated_df = staged.union(staged.where("ticker < '2'")).repartition(7)
    assert_same_rows(
        staging.approx_coverage(duplicated_df).drop("staged_rows"), expected
    )
