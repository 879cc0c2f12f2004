"""Logistic regression with a ridge penalty.

Every fit minimises the summed log loss plus half the sum of the squared coefficients, on unscaled
features and with an unpenalised intercept. That minimum is unique whenever both classes occur.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    isnotnull,
    lit,
    log1p,
)

from barsmith.functions.indicators import price_change, up_day
from barsmith.functions.numbers import finite_or_null
from barsmith.models.columns import feature_array, with_prediction
from barsmith.session import create_literal_df, materialize
from barsmith.sources import files

UP_DAY_FEATURES = ("change",)

# The up-day classes are separable and the loss is flat near its minimum, so use a tight tolerance.
TOLERANCE = 1e-14
MAX_ITERATIONS = 1000


@dataclass(frozen=True)
class LogisticModel:
    """Fitted parameters. Scoring is a plain column expression, so it also works on streams."""

    coefficients: dict[str, float]
    intercept: float

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "LogisticModel":
        params = files.read_json(spark, f"{location}/logistic.json")
        if not params:
            raise FileNotFoundError(f"No logistic model is stored at {location}")
        return cls(**params)

    @staticmethod
    def is_stored(spark: SparkSession, location: str) -> bool:
        return bool(files.read_json(spark, f"{location}/logistic.json"))

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model, overwriting any existing one."""
        files.write_json(spark, f"{location}/logistic.json", asdict(self))

    def log_odds(self) -> Column:
        terms = (
            col(name) * coefficient for name, coefficient in self.coefficients.items()
        )
        return sum(terms, lit(self.intercept))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``probability``; both are null if any feature is null."""
        return with_prediction(df, 1 / (1 + exp(-self.log_odds())))

    def objective(self) -> Column:
        """Return the penalised log loss as an aggregate. Requires ``target`` and ``weight``."""
        neg_margin = self.log_odds() * (1 - 2 * col("target"))
        log_loss = greatest(neg_margin, lit(0.0)) + log1p(exp(-F.abs(neg_margin)))
        penalty = sum(coefficient**2 for coefficient in self.coefficients.values()) / 2
        return F.sum(log_loss * col("weight")) + penalty


def with_price_change(bars: DataFrame) -> DataFrame:
    """Add ``change``, the only feature of the up-day model."""
    return bars.withColumn("change", finite_or_null(price_change()))


def build_up_day_examples(bars: DataFrame) -> DataFrame:
    """Return the bars that have both prices, adding ``change`` and the up-day label ``target``.

    The feature determines the label, so this model is descriptive rather than predictive.
    """
    return (
        with_price_change(bars)
        .where(isnotnull("change"))
        .withColumn("target", up_day())
    )


def to_weighted_rows(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Group duplicate rows, with their count as ``weight``. Prices move in ticks, so few remain."""
    return df.groupBy(*by, *features, "target").agg(count("*").alias("weight"))


def class_totals() -> list[Column]:
    """Return aggregates for the weighted total (``n_rows``) and positive (``n_up``) counts."""
    return [
        coalesce(F.sum("weight"), lit(0)).alias("n_rows"),
        coalesce(F.sum(col("weight") * col("target")), lit(0)).alias("n_up"),
    ]


def fit_logistic(
    weighted_df: DataFrame, features: Sequence[str]
) -> LogisticModel | None:
    """Fit ``target`` on materialized, weighted rows. Return None unless both classes occur."""
    n_rows, n_up = weighted_df.agg(*class_totals()).first()
    if n_up in (0, n_rows):
        return None
    estimator = LogisticRegression(
        labelCol="target",
        weightCol="weight",
        regParam=1 / n_rows,
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    train_df = weighted_df.withColumn(
        "features", array_to_vector(feature_array(features))
    )
    model = estimator.fit(train_df)
    if model.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"The logistic fit did not converge in {MAX_ITERATIONS} steps"
        )
    coefficients = dict(
        zip(features, model.coefficients.toArray().tolist(), strict=True)
    )
    return LogisticModel(coefficients, model.intercept)


def fit_up_day_model(df: DataFrame) -> LogisticModel:
    """Fit the model on ``build_up_day_examples`` output. Raise ValueError if a class is missing."""
    model = fit_logistic(
        materialize(to_weighted_rows(df, UP_DAY_FEATURES)), UP_DAY_FEATURES
    )
    if model is None:
        raise ValueError(
            "The logistic model needs both up days and other days to train on"
        )
    return model


def summarize_up_day_fit(df: DataFrame) -> DataFrame:
    """Fit the model on ``build_up_day_examples`` output and return a one-row summary.

    The summary holds the row counts, coefficient, intercept and objective. The last three are null
    unless both classes occur.
    """
    weighted_df = materialize(to_weighted_rows(df, UP_DAY_FEATURES))
    model = fit_logistic(weighted_df, UP_DAY_FEATURES)
    null_double = lit(None).cast("double")
    return weighted_df.agg(
        *class_totals(),
        (lit(model.coefficients["change"]) if model else null_double).alias(
            "coefficient"
        ),
        (lit(model.intercept) if model else null_double).alias("intercept"),
        (model.objective() if model else null_double).alias("objective"),
    )


def fit_coefficient_table(labelled_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the fitted intercept and coefficients by ``term``; all null if a class is missing."""
    train_df = materialize(labelled_df.select(*features, "target"))
    model = fit_logistic(train_df.withColumn("weight", lit(1)), features)
    params = {"intercept": model.intercept, **model.coefficients} if model else {}
    terms = [(term, params.get(term)) for term in ("intercept", *features)]
    return create_literal_df(
        labelled_df.sparkSession, terms, "term string, coefficient double"
    )
