"""Feature and prediction column helpers shared by all models."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col


def feature_array(features: Sequence[str]) -> Column:
    """Combine the feature columns into an array of doubles, in the given order."""
    return array(*[col(name).cast("double") for name in features])


def with_prediction(df: DataFrame, probability: Column) -> DataFrame:
    """Add the class 1 ``probability`` and a ``prediction`` that is 1 when it exceeds 0.5."""
    scored_df = df.withColumn("probability", probability)
    prediction = (col("probability") > 0.5).cast("int").alias("prediction")
    return scored_df.select(
        *scored_df.drop("probability").columns, prediction, "probability"
    )
