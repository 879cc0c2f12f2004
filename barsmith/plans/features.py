"""Queries for feature tables and feature statistics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barsmith.jobs.refresh import refresh_features
from barsmith.models.columns import feature_array
from barsmith.models.forest import NEXT_DAY_FOREST
from barsmith.operators import features, profiles, splits
from barsmith.operators.features import ANALYSIS_FEATURES, FEATURES
from barsmith.plans.workspace import Workspace
from barsmith.schemas import BAR_COLUMNS, BAR_KEY
from barsmith.sources import layouts
from barsmith.sources.dataset import Dataset

END_OF_TRAINING_PERIOD = date(2025, 1, 1)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten production features and the next-day label for every complete bar."""
    return features.feature_table(Dataset(spark, data_dir).bars)


def analysis_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the features and the same-day label for every bar, including warm-up rows."""
    features_df = features.analysis_features(Dataset(spark, data_dir).bars)
    return features_df.select(
        *BAR_COLUMNS, "daily_return", "ma5", "ma20", "volume_ma20", *FEATURES, "target"
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the production training set, dropping feature rows with a null in any column."""
    return feature_table(spark, data_dir).dropna()


def drop_incomplete_subset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return analysis rows where all eleven features are non-null, even if open is null."""
    return analysis_feature_table(spark, data_dir).where(
        features.all_not_null(ANALYSIS_FEATURES)
    )


def feature_vector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble feature vectors in the column order shared by training and scoring."""
    vector_col = feature_array(FEATURES).alias("features")
    return feature_table(spark, data_dir).select(*BAR_KEY, vector_col, "target")


def incremental_feature_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table, merge the staged bars and return the refreshed features."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "refresh")
    bars_table = workspace.seeded_table("bars", layouts.BARS, dataset.bars)
    output_table = workspace.table(
        "features", layouts.FEATURES, sized_like=dataset.bars
    )
    refresh_features(dataset.staged, bars_table, output_table)
    return output_table.read()


def training_row_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each ticker has enough rows after warm-up and cleaning to train a random forest."""
    return features.training_readiness(
        Dataset(spark, data_dir).bars, NEXT_DAY_FOREST.min_rows
    )


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows in each next-day class."""
    return splits.class_counts(features.training_rows(Dataset(spark, data_dir).bars))


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute class weights that give both next-day classes equal total weight."""
    return splits.balanced_weights(
        features.training_rows(Dataset(spark, data_dir).bars)
    )


def feature_drift(
    spark: SparkSession, data_dir: str, baseline_end: date = END_OF_TRAINING_PERIOD
) -> DataFrame:
    """Measure the drift of each feature's monthly mean from the training-period baseline."""
    return profiles.drift(feature_table(spark, data_dir), baseline_end)


def feature_target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feature's statistics between the positive and negative next-day classes."""
    return profiles.target_profile(
        features.training_rows(Dataset(spark, data_dir).bars)
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of continuous features for threshold selection and outlier detection."""
    return profiles.approx_percentiles(feature_table(spark, data_dir))
