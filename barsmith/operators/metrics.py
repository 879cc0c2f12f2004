"""Evaluation metrics for a binary classifier.

The input has one row per labelled prediction: ``prediction`` and the ``actual`` class, both 0 or 1,
and the ``probability`` of class 1. ``by`` lists the grouping columns; if empty, all rows are pooled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    expr,
    floor,
    inline,
    least,
    lit,
    struct,
    try_divide,
    unix_date,
)

from barsmith.functions.numbers import ratio_or_zero
from barsmith.operators.series import Series, running_total
from barsmith.operators.skew import lookup_join, materialize_if_needed
from barsmith.session import materialize

CLASSES = (0, 1)
CALIBRATION_BUCKETS = 10

# Probabilities in one bin differ by less than 0.001. A power of two keeps the bin edges exact.
AUC_BINS = 1024


def is_correct() -> Column:
    """Return whether the prediction matches the actual class, or null if that class is unknown."""
    return col("prediction") == col("actual")


def accuracy(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the number of labelled predictions, the number correct and the accuracy."""
    counts = labelled.groupBy(*by).agg(
        count("actual").alias("n_judged"), count_if(is_correct()).alias("n_right")
    )
    return counts.withColumn("accuracy", try_divide("n_right", "n_judged"))


def summary(predictions: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return prediction totals, plus model and always-up baseline accuracy on the labelled rows."""
    return predictions.groupBy(*by).agg(
        count("*").alias("total_predictions"),
        count_if(col("prediction") == 1).alias("positive_predictions"),
        avg("prediction").alias("positive_rate"),
        count("actual").alias("n_judged"),
        avg(is_correct().cast("int")).alias("accuracy"),
        avg("actual").alias("always_up_accuracy"),
    )


def evaluate(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return class counts, accuracy and the exact ROC AUC, giving tied scores half credit."""
    scores = materialize_if_needed(_count_by_score(labelled, by))
    return _area_under_curve(_roc_points(scores, by), by)


def approx_auc(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approximate the ROC AUC from binned probabilities, at a fixed cost per group."""
    binned = labelled.withColumn("probability", floor(col("probability") * AUC_BINS))
    bins = _count_by_score(binned, by)
    points = _add_cumulative_positives(
        bins, Window.partitionBy(*by).orderBy(desc("probability"))
    )
    return _area_under_curve(points, by).drop("accuracy")


def roc_curve(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return TPR, FPR and precision with each distinct probability as the threshold for class 1."""
    scores = materialize(_count_by_score(labelled, by))
    totals = scores.groupBy(*by).agg(
        F.sum("up").alias("n_up"), F.sum("down").alias("n_down")
    )
    return lookup_join(_roc_points(scores, by), totals, by).select(
        *by,
        col("probability").alias("threshold"),
        "true_positives",
        "false_positives",
        try_divide("true_positives", "n_up").alias("tpr"),
        try_divide("false_positives", "n_down").alias("fpr"),
        expr("true_positives / (true_positives + false_positives)").alias("precision"),
    )


def confusion_matrix(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return four rows per group: the count of each (actual, predicted) pair, including zeros."""
    cells = [
        struct(
            lit(actual).alias("actual"),
            lit(predicted).alias("predicted"),
            _confusion_cell(actual, predicted).alias("n_rows"),
        )
        for actual in CLASSES
        for predicted in CLASSES
    ]
    return _count_confusion_cells(labelled, by).select(*by, inline(array(*cells)))


def classification_report(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return precision, recall, F1 and support per class.

    Also includes rows for accuracy and the macro and weighted averages. 0/0 is reported as 0.
    """
    metrics = ("precision", "recall", "f1")

    def build_row(label: str, values: Sequence[Column], support: Column) -> Column:
        metric_cols = [
            value.alias(name) for name, value in zip(metrics, values, strict=True)
        ]
        return struct(lit(label).alias("label"), *metric_cols, support.alias("support"))

    def build_class_row(label: int) -> Column:
        tp = _confusion_cell(label, label)
        n_predicted = tp + _confusion_cell(1 - label, label)
        support = tp + _confusion_cell(label, 1 - label)
        denominators = (n_predicted, support, (n_predicted + support) / 2)
        return build_row(
            str(label), [ratio_or_zero(tp, denom) for denom in denominators], support
        )

    class_metrics = _count_confusion_cells(labelled, by).withColumns(
        {"down": build_class_row(0), "up": build_class_row(1)}
    )
    down, up = col("down"), col("up")
    total = down.support + up.support
    overall = [
        ratio_or_zero(_confusion_cell(0, 0) + _confusion_cell(1, 1), total)
    ] * len(metrics)
    macro = [(down[name] + up[name]) / 2 for name in metrics]
    weighted = [
        ratio_or_zero(down[name] * down.support + up[name] * up.support, total)
        for name in metrics
    ]
    report_rows = array(
        down,
        up,
        build_row("accuracy", overall, total),
        build_row("macro avg", macro, total),
        build_row("weighted avg", weighted, total),
    )
    return class_metrics.select(*by, inline(report_rows))


def calibration(labelled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare mean probability with the observed positive rate in ten equal-width buckets."""
    raw_bucket = floor(col("probability") * CALIBRATION_BUCKETS)
    bucket = least(raw_bucket, lit(CALIBRATION_BUCKETS - 1)).cast("int")
    error = col("probability") - col("actual")
    return labelled.groupBy(*by, bucket.alias("bucket")).agg(
        count("*").alias("n_rows"),
        avg("probability").alias("mean_probability"),
        avg("actual").alias("up_rate"),
        avg(error * error).alias("brier"),
    )


def rolling_accuracy(labelled: DataFrame, by: Sequence[str], days: int) -> DataFrame:
    """Return accuracy per ``date`` and over the trailing ``days`` calendar days, inclusive."""
    window = (
        Window.partitionBy(*by).orderBy(unix_date("date")).rangeBetween(1 - days, 0)
    )
    n_trailing = F.sum("n_judged").over(window)
    return accuracy(labelled, [*by, "date"]).select(
        *by,
        "date",
        col("n_judged").alias("n_rows"),
        "accuracy",
        n_trailing.alias(f"n_rows_{days}d"),
        (F.sum("n_right").over(window) / n_trailing).alias(f"accuracy_{days}d"),
    )


def _count_by_score(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    return labelled.groupBy(*by, "probability").agg(
        count_if(col("actual") == 1).alias("up"),
        count_if(col("actual") == 0).alias("down"),
        count_if(is_correct()).alias("hits"),
    )


def _add_cumulative_positives(scores: DataFrame, descending: WindowSpec) -> DataFrame:
    return scores.withColumns(
        {
            "true_positives": running_total("up", descending),
            "false_positives": running_total("down", descending),
        }
    )


def _roc_points(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    descending = Series.of(scores, by, [desc("probability")])
    return descending.derive(_add_cumulative_positives, summed=["up", "down"]).rows


def _area_under_curve(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute AUC as the fraction of concordant positive-negative pairs, counting ties as half."""
    n_up, n_down = F.sum("up"), F.sum("down")
    concordant_pairs = F.sum(col("down") * (col("true_positives") - col("up") / 2))
    return points.groupBy(*by).agg(
        n_up.alias("n_up"),
        n_down.alias("n_down"),
        try_divide(F.sum("hits"), n_up + n_down).alias("accuracy"),
        try_divide(concordant_pairs, n_up.cast("double") * n_down).alias("auc"),
    )


def _confusion_cell(actual: int, predicted: int) -> Column:
    return col(f"cell_{actual}{predicted}")


def _count_confusion_cells(labelled: DataFrame, by: Sequence[str]) -> DataFrame:
    counts = [
        count_if((col("actual") == actual) & (col("prediction") == predicted)).alias(
            f"cell_{actual}{predicted}"
        )
        for actual in CLASSES
        for predicted in CLASSES
    ]
    return labelled.groupBy(*by).agg(*counts)
