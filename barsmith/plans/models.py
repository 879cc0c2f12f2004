"""Queries for train/test splits, training and scoring. Models are retrained on every call."""

from dataclasses import astuple
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barsmith.jobs import analysis, scoring, training
from barsmith.models import logistic
from barsmith.models.forest import NEXT_DAY_FOREST, Forest
from barsmith.models.per_ticker import fit_ticker_logistics
from barsmith.operators.features import FEATURES, training_rows
from barsmith.operators.splits import holdout_split
from barsmith.plans.workspace import RUN_DATE, Workspace
from barsmith.schemas import BAR_KEY
from barsmith.session import create_literal_df, materialize
from barsmith.sources import layouts
from barsmith.sources.dataset import Dataset
from barsmith.sources.tables import Table
from barsmith.sources.text_formats import write_csv

MANIFEST_SCHEMA = "feature_columns array<string>, model_type string, n_estimators int, class_weight string"
HOLDOUT_SCHEMA = "n_train bigint, n_test bigint, accuracy double, auc double"
LOGISTIC_REPORT_SCHEMA = (
    "wins bigint, losses bigint, win_rate double, n_train bigint, n_test bigint, "
    "coefficient double, intercept double, accuracy double"
)
ANALYSIS_REPORT_SCHEMA = (
    "total_predictions bigint, class_0 bigint, class_1 bigint, n_train bigint, n_test bigint, "
    "holdout_accuracy double, holdout_auc double, tn bigint, fp bigint, fn bigint, tp bigint, "
    "positive_predictions bigint, prediction_rate double, accuracy_all double, top_feature string"
)


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an exact, deterministic 80/20 train/test split of all bars."""
    keys = Dataset(spark, data_dir).bars.select(*BAR_KEY)
    return holdout_split(keys, BAR_KEY, training.LOGISTIC_TEST_FRACTION).rows


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact stratified 70/30 split of labelled feature rows used for training."""
    labels = materialize(
        training_rows(Dataset(spark, data_dir).bars).select(*BAR_KEY, "target")
    )
    return holdout_split(labels, BAR_KEY, NEXT_DAY_FOREST.test_share, "target").rows


def train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the next-day forest; return each example's split and score."""
    model_path = Workspace(spark, "train").path("model")
    return training.train_forest(Dataset(spark, data_dir).bars, model_path).scores


def fit_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the next-day forest without saving it; return split sizes and holdout metrics."""
    trained = training.fit_next_day_forest(Dataset(spark, data_dir).bars)
    return create_literal_df(spark, [astuple(trained.metrics)], HOLDOUT_SCHEMA)


def score_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the next-day forest; return its prediction and probability for every scorable bar."""
    trained = training.fit_next_day_forest(Dataset(spark, data_dir).bars)
    scored = trained.forest.score(trained.scorable)
    return scored.select(*BAR_KEY, "prediction", "probability")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the next-day forest's ten features by importance and also write them to CSV."""
    forest = training.fit_next_day_forest(Dataset(spark, data_dir).bars).forest
    ranking = forest.importance_table(spark)
    write_csv(
        ranking.drop("place"), Workspace(spark, "importance").path("feature_importance")
    )
    return ranking


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the next-day forest; return the manifest read from the saved JSON."""
    model_path = Workspace(spark, "train").path("model")
    training.train_forest(Dataset(spark, data_dir).bars, model_path)
    return spark.read.schema(MANIFEST_SCHEMA).json(
        f"{model_path}/manifest.json", multiLine=True
    )


def load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the next-day forest; return its features and tree and node counts."""
    model_path = Workspace(spark, "train").path("model")
    training.train_forest(Dataset(spark, data_dir).bars, model_path)
    loaded = Forest.load(spark, model_path)
    summary = (loaded.features, loaded.model.getNumTrees, loaded.model.totalNumNodes)
    return create_literal_df(
        spark, [summary], "feature_columns array<string>, n_trees int, n_nodes int"
    )


def save_and_load_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the next-day forest; return its manifest and the score mismatch count."""
    bars = Dataset(spark, data_dir).bars
    model_path = Workspace(spark, "train").path("model")
    trained = training.train_forest(bars, model_path)
    loaded = Forest.load(spark, model_path)
    manifest_keys = ("feature_columns", "model_type", "n_estimators", "class_weight")
    return trained.forest.disagreement(loaded, trained.scorable).select(
        *[lit(loaded.manifest[key]).alias(key) for key in manifest_keys], "*"
    )


def score_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Score all scorable bars with the saved next-day forest; return the prediction table."""
    workspace = Workspace(spark, "score")
    return scoring.score(
        Dataset(spark, data_dir).bars,
        model=workspace.path("model"),
        predictions=workspace.table("predictions", layouts.PREDICTIONS),
        output=workspace.path("predictions"),
        run_date=run_date,
    )


def ingest_then_score_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily load on a copy of the bar table; return each ticker's latest prediction."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "daily")
    return scoring.ingest_then_score(
        dataset.requests,
        dataset.responses,
        bars=workspace.seeded_table("bars", layouts.BARS, dataset.bars),
        flags=workspace.table("backfill_flags", layouts.BACKFILL_FLAGS),
        landing=workspace.path("landing"),
        model=workspace.path("model"),
        predictions=workspace.table("predictions", layouts.PREDICTIONS),
        output=workspace.path("predictions"),
        run_date=run_date,
    )


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return holdout metrics for four next-day forest sizes and save the best model."""
    model_path = Workspace(spark, "tune").path("model")
    return training.tune_forest(Dataset(spark, data_dir).bars, model_path)


def walk_forward_evaluation(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Evaluate each of the last four quarters with a forest trained only on earlier bars."""
    reports_path = Workspace(spark, "walk_forward").path("reports")
    return training.walk_forward(Dataset(spark, data_dir).bars, reports_path, run_date)


def per_ticker_forests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one next-day forest per ticker; return each example's split and score."""
    bars = Dataset(spark, data_dir).bars
    workspace = Workspace(spark, "ticker_forests")
    return training.train_ticker_forests(
        bars, workspace.path("models"), workspace.path("reports")
    )


def per_ticker_score_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Upsert staged bars and score each ticker with its own forest; return the prediction table."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "ticker_scores")
    return scoring.score_per_ticker(
        dataset.staged,
        bars=workspace.seeded_table("bars", layouts.BARS, dataset.bars),
        model=workspace.path("models"),
        predictions=workspace.table("predictions", layouts.TICKER_PREDICTIONS),
        output=workspace.path("predictions"),
        reports=workspace.path("reports"),
        run_date=run_date,
    )


def model_promotion_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compare a retrained and a year-old forest on the last quarter and promote the better one."""
    bars = Dataset(spark, data_dir).bars
    model_path = Workspace(spark, "promotion").path("model")
    year_ago, *_, last_quarter = training.quarters_before(run_date, 4)
    return training.promote_forest(
        bars, model_path, last_quarter, first_cutoff=year_ago
    )


def analysis_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Train the same-day forest and write its reports; return the analysis prediction table."""
    _, predictions = _analyze(spark, data_dir, run_date)
    return predictions.read()


def analysis_report(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Train the same-day forest and write its reports; return the summary metrics."""
    report, _ = _analyze(spark, data_dir, run_date)
    return create_literal_df(spark, [astuple(report)], ANALYSIS_REPORT_SCHEMA)


def fit_forest_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the same-day forest without writing output; return split sizes and holdout metrics."""
    trained = analysis.fit_same_day_forest(Dataset(spark, data_dir).bars)
    return create_literal_df(spark, [astuple(trained.metrics)], HOLDOUT_SCHEMA)


def upload_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the same-day forest on the analyst uploads and score them."""
    output_path = Workspace(spark, "uploads").path("output")
    return analysis.analyze_uploads(Dataset(spark, data_dir).uploads, output_path)


def logistic_train_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the up-day model on landed files; return win rate, parameters and accuracy."""
    landed = Dataset(spark, data_dir).landed
    workspace = Workspace(spark, "logistic")
    report = training.train_logistic(
        landed, workspace.path("model"), workspace.path("reports")
    )
    return create_literal_df(spark, [astuple(report)], LOGISTIC_REPORT_SCHEMA)


def logistic_score_job(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Train the up-day model on landed files and score the bar table; return the appended rows."""
    dataset = Dataset(spark, data_dir)
    workspace = Workspace(spark, "logistic")
    return scoring.score_logistic(
        dataset.bars,
        model=workspace.path("model"),
        predictions=workspace.table("predictions", layouts.LOGISTIC_PREDICTIONS),
        output=workspace.path("predictions"),
        run_date=run_date,
        landed_files=dataset.landed,
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the up-day model on the full bar table; return its parameters and minimised objective."""
    return logistic.summarize_up_day_fit(
        logistic.build_up_day_examples(Dataset(spark, data_dir).bars)
    )


def per_ticker_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one up-day model per ticker, since the scale of price changes varies by ticker."""
    return fit_ticker_logistics(
        logistic.build_up_day_examples(Dataset(spark, data_dir).bars)
    )


def next_day_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten-feature logistic coefficients as an interpretable baseline for the forest."""
    return logistic.fit_coefficient_table(
        training_rows(Dataset(spark, data_dir).bars), FEATURES
    )


def _analyze(
    spark: SparkSession, data_dir: str, run_date: date
) -> tuple[analysis.AnalysisReport, Table]:
    workspace = Workspace(spark, "analysis")
    predictions = workspace.table("predictions", layouts.ANALYSIS_PREDICTIONS)
    bars = Dataset(spark, data_dir).bars
    return (
        analysis.analyze(bars, predictions, workspace.path("output"), run_date),
        predictions,
    )
