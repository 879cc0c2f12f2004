"""Same-day analysis of which features are associated with up days. This is not a forecast."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from barsmith.jobs.loading import report_rows
from barsmith.jobs.training import TrainedForest, split_for_training
from barsmith.models.forest import SAME_DAY_FOREST, ForestSpec
from barsmith.operators import metrics
from barsmith.operators.bars import nullify_non_finite
from barsmith.operators.features import all_not_null, analysis_features
from barsmith.operators.predictions import prediction_rows, return_by_day_of_month
from barsmith.operators.uploads import (
    LINE_KEY,
    normalize_column_names,
    refused_uploads,
    upload_features,
)
from barsmith.schemas import BAR_KEY
from barsmith.session import materialize, shuffles_released
from barsmith.sources import files
from barsmith.sources.tables import Table
from barsmith.sources.text_formats import write_csv

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class AnalysisReport:
    """Analysis metrics. Holdout metrics cover the test set only; the rest include training rows."""

    total_predictions: int
    class_0: int
    class_1: int
    n_train: int
    n_test: int
    holdout_accuracy: float
    holdout_auc: float | None
    tn: int
    fp: int
    fn: int
    tp: int
    positive_predictions: int
    prediction_rate: float
    accuracy_all: float
    top_feature: str


def fit_same_day_forest(
    source: DataFrame, spec: ForestSpec = SAME_DAY_FOREST
) -> TrainedForest:
    """Fit the same-day random forest on a table of bars, normalizing column names first."""
    features = analysis_features(
        nullify_non_finite(normalize_column_names(source), ["close", "volume"])
    )
    return _fit_on_complete_rows(features, BAR_KEY, (), spec)


def analyze(
    source: DataFrame,
    predictions: Table,
    output: str,
    run_date: date,
    spec: ForestSpec = SAME_DAY_FOREST,
) -> AnalysisReport:
    """Train the same-day random forest, score every clean bar and write predictions and reports.

    Case and surrounding whitespace in column names are ignored. Overwrites the prediction table
    and the following in ``output``: ``predictions``, ``feature_importance``, ``confusion_matrix``
    and ``return_by_day_of_month`` as CSV, and ``summary.json``.
    """
    spark = source.sparkSession
    trained = fit_same_day_forest(source, spec)
    actual_target = col("target").alias("actual_target")
    predictions.replace(prediction_rows(trained.scores, run_date, [actual_target]))

    predictions_df = predictions.read()
    evaluation_df = predictions_df.withColumnRenamed("actual_target", "actual")
    confusion_matrix = materialize(metrics.confusion_matrix(evaluation_df))
    write_csv(predictions_df, f"{output}/predictions")
    write_csv(
        trained.forest.importance_table(spark).drop("place"),
        f"{output}/feature_importance",
    )
    write_csv(confusion_matrix, f"{output}/confusion_matrix")
    mean_returns = return_by_day_of_month(predictions_df).orderBy("day_of_month")
    write_csv(mean_returns, f"{output}/return_by_day_of_month")

    summary = metrics.summary(evaluation_df).first()
    tn, fp, fn, tp = (cell.n_rows for cell in sorted(confusion_matrix.collect()))
    report = AnalysisReport(
        total_predictions=summary.total_predictions,
        class_0=tn + fp,
        class_1=fn + tp,
        n_train=trained.metrics.n_train,
        n_test=trained.metrics.n_test,
        holdout_accuracy=trained.metrics.accuracy,
        holdout_auc=trained.metrics.auc,
        tn=tn,
        fp=fp,
        fn=fn,
        tp=tp,
        positive_predictions=summary.positive_predictions,
        prediction_rate=summary.positive_rate,
        accuracy_all=summary.accuracy,
        top_feature=next(iter(trained.forest.importances())),
    )
    files.write_json(spark, f"{output}/summary.json", asdict(report))
    log.info("%s", report)
    return report


def analyze_uploads(
    uploads: DataFrame, output: str, spec: ForestSpec = SAME_DAY_FOREST
) -> DataFrame:
    """Fit the same-day random forest on analyst uploads, using any supplied returns and labels.

    Writes ``refused_uploads``, ``predictions`` and ``metrics.json`` to ``output``. Returns one
    prediction per row with no null features, including unlabeled rows.
    """
    trained = _fit_on_complete_rows(
        prepare_uploads(uploads, output), LINE_KEY, BAR_KEY, spec
    )
    files.write_json(
        uploads.sparkSession, f"{output}/metrics.json", asdict(trained.metrics)
    )
    log.info("%s", trained.metrics)
    predictions = materialize(trained.scores).select(
        *LINE_KEY,
        *BAR_KEY,
        "prediction",
        "probability",
        col("daily_return").alias("actual_return"),
        col("target").alias("actual_target"),
    )
    write_csv(predictions, f"{output}/predictions")
    return predictions


def prepare_uploads(uploads: DataFrame, reports: str) -> DataFrame:
    """Compute features for valid uploads; report rejected ones in ``<reports>/refused_uploads``."""
    report_rows(refused_uploads(uploads), reports, "refused_uploads")
    return upload_features(uploads)


def _fit_on_complete_rows(
    df: DataFrame, key_cols: Sequence[str], extra_cols: Sequence[str], spec: ForestSpec
) -> TrainedForest:
    """Fit on rows with no null features. Those without a 0/1 target are scored, not trained on."""
    target = when(col("target").isin(0, 1), col("target").cast("int")).alias("target")
    complete_df = df.where(all_not_null(spec.features))
    with shuffles_released(df.sparkSession):
        examples = materialize(
            complete_df.select(*key_cols, *extra_cols, *spec.features, target)
        )
        return TrainedForest.fit(split_for_training(examples, key_cols, spec), spec)
