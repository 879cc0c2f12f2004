"""Queries that evaluate logged predictions against subsequent price movements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barsmith.functions.dates import utc_month
from barsmith.operators import metrics, predictions
from barsmith.plans.workspace import RUN_DATE
from barsmith.sources.dataset import Dataset

BY_MODEL = ("model_name",)


def current_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's latest prediction per bar, flagging class changes across reruns."""
    return predictions.rerun_history(Dataset(spark, data_dir).log)


def top_predictions(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Return the top k positive predictions per model and day, ranked by probability."""
    return predictions.top_predictions(Dataset(spark, data_dir).log, k)


def prediction_rows(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each model's current predictions in the published prediction table's schema."""
    return predictions.prediction_rows(
        _load_prediction_outcomes(spark, data_dir), run_date, [col("model_name")]
    )


def prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each current prediction to the returns of its bar and the next bar."""
    return _load_prediction_outcomes(spark, data_dir).select(
        *predictions.PREDICTION_KEY,
        "prediction",
        "probability",
        col("daily_return").alias("actual_return"),
        "next_return",
        col("actual").alias("outcome"),
        metrics.is_correct().alias("is_right"),
    )


def prediction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each model's counts, positive rate and accuracy against the always-up baseline."""
    return metrics.summary(_load_prediction_outcomes(spark, data_dir), BY_MODEL)


def avg_return_by_day_of_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean same-day return of scored bars by day of the month."""
    dataset = Dataset(spark, data_dir)
    return predictions.return_by_day_of_month(
        predictions.scored_returns(dataset.log, dataset.bars)
    )


def unscored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that are eligible for scoring but have no prediction."""
    dataset = Dataset(spark, data_dir)
    return predictions.unscored_bars(dataset.log, dataset.bars)


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy on labelled predictions."""
    return metrics.accuracy(_load_labelled_predictions(spark, data_dir), BY_MODEL)


def rolling_accuracy(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Compute each model's daily and rolling accuracy to detect when it needs retraining."""
    return metrics.rolling_accuracy(
        _load_labelled_predictions(spark, data_dir), BY_MODEL, days
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve."""
    return metrics.evaluate(_load_labelled_predictions(spark, data_dir), BY_MODEL).drop(
        "accuracy"
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's monthly ROC AUC from binned probabilities."""
    predictions_df = _load_labelled_predictions(spark, data_dir).withColumn(
        "month_start", utc_month("timestamp")
    )
    return metrics.approx_auc(predictions_df, [*BY_MODEL, "month_start"])


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ROC curve to help choose a decision threshold."""
    return metrics.roc_curve(_load_labelled_predictions(spark, data_dir), BY_MODEL)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class."""
    return metrics.confusion_matrix(
        _load_labelled_predictions(spark, data_dir), BY_MODEL
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision, recall, F1 and support, per class and averaged."""
    return metrics.classification_report(
        _load_labelled_predictions(spark, data_dir), BY_MODEL
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model's predicted probabilities with observed positive rates."""
    return metrics.calibration(_load_labelled_predictions(spark, data_dir), BY_MODEL)


def signal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare next-day returns of tickers predicted to rise with all scored tickers, per model."""
    return predictions.signal_returns(_load_labelled_predictions(spark, data_dir))


def strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each model's predictions per ticker against a buy-and-hold baseline."""
    return predictions.backtest(_load_labelled_predictions(spark, data_dir))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare models pairwise on the bars both scored to assess whether a newer one is better."""
    return predictions.compare_models(_load_labelled_predictions(spark, data_dir))


def _load_prediction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return predictions.with_outcomes(dataset.log, dataset.bars)


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return predictions.labelled_predictions(dataset.log, dataset.bars)
