"""Model training, evaluation and persistence jobs."""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import date
from fractions import Fraction
from functools import cached_property, reduce
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count_if, lit

from barsmith.functions.dates import midnight
from barsmith.jobs.loading import report_rows, stage_files
from barsmith.models import versions
from barsmith.models.columns import with_prediction
from barsmith.models.forest import NEXT_DAY_FOREST, SAME_DAY_FOREST, Forest, ForestSpec
from barsmith.models.logistic import fit_up_day_model, build_up_day_examples
from barsmith.models.per_ticker import fit_ticker_forests
from barsmith.operators import market, metrics
from barsmith.operators.features import (
    FEATURES,
    feature_table,
    labelled_rows,
    training_rows,
)
from barsmith.operators.landed import FILE_KEY
from barsmith.operators.skew import materialize_join_side, lookup_join
from barsmith.operators.splits import Split, holdout_split
from barsmith.schemas import BAR_KEY
from barsmith.session import (
    create_literal_df,
    materialize,
    run_concurrently,
    shuffles_released,
)
from barsmith.sources import files
from barsmith.sources.text_formats import write_csv

log = logging.getLogger(__name__)

LOGISTIC_TEST_FRACTION = Fraction(1, 5)
TREE_COUNTS = (NEXT_DAY_FOREST.n_trees, SAME_DAY_FOREST.n_trees)
DEPTHS = (SAME_DAY_FOREST.max_depth, NEXT_DAY_FOREST.max_depth)

WALK_FORWARD_SCHEMA = (
    "ticker string, timestamp timestamp, quarter_start date, n_train bigint, target int, "
    "prediction int, probability double"
)


@dataclass(frozen=True)
class HoldoutMetrics:
    """Model metrics on the holdout set. ``auc`` is None if the set contains only one class."""

    n_train: int
    n_test: int
    accuracy: float
    auc: float | None


@dataclass(frozen=True)
class TrainedForest:
    """A fitted forest and its train/test split."""

    forest: Forest
    split: Split

    @classmethod
    def fit(cls, split: Split, spec: ForestSpec) -> "TrainedForest":
        return cls(Forest.fit(split.train, spec, split.train_counts), split)

    @cached_property
    def test_scores(self) -> DataFrame:
        """Test rows with their prediction and probability, materialized on first access."""
        return materialize(self.forest.score(self.split.test).drop(*FEATURES))

    @cached_property
    def scores(self) -> DataFrame:
        """All rows of the split with their prediction and probability."""
        non_test_df = self.split.rows.where(~col("subset").eqNullSafe("test"))
        return (
            self.forest.score(non_test_df).drop(*FEATURES).unionByName(self.test_scores)
        )

    @cached_property
    def metrics(self) -> HoldoutMetrics:
        result = metrics.evaluate(to_metrics_input(self.test_scores)).first()
        return HoldoutMetrics(
            self.split.n_train, self.split.n_test, result.accuracy, result.auc
        )


@dataclass(frozen=True)
class NextDayForest(TrainedForest):
    """A trained forest plus the key, features and target of ``scorable`` bars, labelled or not."""

    scorable: DataFrame


@dataclass(frozen=True)
class LogisticReport:
    wins: int
    losses: int
    win_rate: float
    n_train: int
    n_test: int
    coefficient: float
    intercept: float
    accuracy: float


def split_for_training(
    labelled_df: DataFrame, key: Sequence[str], spec: ForestSpec
) -> Split:
    """Return a stratified split of materialized rows. Raise ValueError if there are too few."""
    split = holdout_split(labelled_df, key, spec.test_share, "target", spec.seed)
    _require_rows(split.n_train + split.n_test, spec)
    return split


def fit_next_day_forest(
    history: DataFrame, spec: ForestSpec = NEXT_DAY_FOREST
) -> NextDayForest:
    """Fit the next-day forest on a train/test split of all labelled bars, without saving it."""
    with shuffles_released(history.sparkSession):
        scorable_df = materialize(
            feature_table(history).select(*BAR_KEY, *FEATURES, "target")
        )
        split = split_for_training(labelled_rows(scorable_df), BAR_KEY, spec)
        trained = TrainedForest.fit(split, spec)
    return NextDayForest(trained.forest, trained.split, scorable_df)


def train_forest(
    history: DataFrame, model: str, spec: ForestSpec = NEXT_DAY_FOREST
) -> NextDayForest:
    """Train the next-day forest and save it with its manifest, metrics and feature importances."""
    trained = fit_next_day_forest(history, spec)
    _save_forest(trained, model)
    return trained


def fit_before(
    labelled_df: DataFrame, cutoff: date, spec: ForestSpec = NEXT_DAY_FOREST
) -> Forest:
    """Fit on all rows whose label was known before ``cutoff``, based on ``next_timestamp``."""
    train_df = labelled_df.where(col("next_timestamp") < midnight(lit(cutoff)))
    _require_rows(train_df.count(), spec)
    return Forest.fit(train_df, spec)


def promote_forest(
    history: DataFrame,
    model: str,
    cutoff: date,
    spec: ForestSpec = NEXT_DAY_FOREST,
    first_cutoff: date | None = None,
) -> DataFrame:
    """Train a candidate up to ``cutoff`` and promote it only if it outperforms the incumbent.

    The models are compared by ROC AUC on bars from ``cutoff`` onward, so the incumbent must not
    have been trained on those either. Writes the candidate and ``decision.json``, which includes
    the incumbent's path, to ``<model>/candidates/<cutoff>``. Returns the scored holdout rows.

    If ``first_cutoff`` is set and no model exists yet, first saves one trained up to that date.
    """
    spark = history.sparkSession
    candidate_dir = f"{model}/candidates/{cutoff}"
    labelled_df = materialize(training_rows(history, extra=["next_timestamp"]))
    if first_cutoff and not Forest.is_stored(spark, model):
        fit_before(labelled_df, first_cutoff, spec).save(spark, model)
    incumbent_dir, _ = versions.get_current_version(spark, model)
    candidate = fit_before(labelled_df, cutoff, spec)
    candidate.save(spark, candidate_dir)
    forests_by_role = {"incumbent": Forest.load(spark, model), "candidate": candidate}

    def with_score(df: DataFrame, role: str, forest: Forest) -> DataFrame:
        scored_df = forest.score(df).drop("prediction")
        return scored_df.withColumnRenamed("probability", f"{role}_probability")

    holdout_df = labelled_df.where(col("timestamp") >= midnight(lit(cutoff)))
    for role, forest in forests_by_role.items():
        holdout_df = with_score(holdout_df, role, forest)
    holdout_df = materialize(holdout_df)
    decision = {}
    for role, forest in forests_by_role.items():
        predicted_df = with_prediction(holdout_df, col(f"{role}_probability"))
        result = (
            metrics.evaluate(to_metrics_input(predicted_df))
            .select("accuracy", "auc")
            .first()
        )
        decision[role] = {
            "training_rows": forest.manifest.get("training_rows"),
            **result.asDict(),
        }
    promoted = (decision["candidate"]["auc"] or 0) > (decision["incumbent"]["auc"] or 0)
    decision |= {"promoted": promoted, "incumbent_location": incumbent_dir}
    files.write_json(spark, f"{candidate_dir}/decision.json", decision)
    log.info("Compared a candidate with the forest at %s: %s", model, decision)
    if promoted:
        candidate.save(spark, model)
        files.write_json(spark, f"{model}/metrics.json", decision["candidate"])

    comparison_df = holdout_df.withColumn("promoted", lit(promoted))
    serving_scores_df = with_score(comparison_df, "serving", Forest.load(spark, model))
    return serving_scores_df.drop(*FEATURES, "next_timestamp")


def tune_forest(
    history: DataFrame,
    model: str,
    tree_counts: Sequence[int] = TREE_COUNTS,
    depths: Sequence[int] = DEPTHS,
    spec: ForestSpec = NEXT_DAY_FOREST,
) -> DataFrame:
    """Grid search next-day forests on one split, save the best and return all results.

    Selects the highest ROC AUC, breaking ties by fewer trees, then lower depth. Forests with the
    same seed share their first trees and upper levels, so the largest is fitted once and truncated.
    """
    split = _split_history(history, spec)
    param_grid = sorted(product(tree_counts, depths))
    forest = Forest.fit(
        split.train, replace(spec, n_trees=max(tree_counts), max_depth=max(depths))
    )

    def evaluate_candidate(params: tuple[int, int]) -> TrainedForest:
        n_trees, depth = params
        trained = TrainedForest(forest.reduced(n_trees, depth), split)
        log.info("%d trees of depth %d: %s", n_trees, depth, trained.metrics)
        return trained

    candidates = run_concurrently(
        history.sparkSession, evaluate_candidate, param_grid, threads=2
    )
    best = max(candidates, key=lambda candidate: candidate.metrics.auc or 0.0)
    _save_forest(best, model)
    return create_literal_df(
        history.sparkSession,
        [
            (*params, *asdict(candidate.metrics).values(), candidate is best)
            for params, candidate in zip(param_grid, candidates, strict=True)
        ],
        "n_trees int, max_depth int, n_train bigint, n_test bigint, accuracy double, auc double, "
        "is_best boolean",
    )


def walk_forward(
    history: DataFrame,
    reports: str,
    run_date: date,
    quarters: int = 4,
    spec: ForestSpec = NEXT_DAY_FOREST,
) -> DataFrame:
    """Score each of the latest completed quarters with a forest trained only on earlier data.

    This avoids the train/test leakage that overlapping windows cause in a random split. A row is
    used for training only if the next bar, which determines its label, also precedes the quarter.
    Quarters with too few training rows are skipped. Writes metrics to ``<reports>/quarters``.
    """
    spark = history.sparkSession
    labelled_df = materialize(training_rows(history, extra=["next_timestamp"]))
    train_filters = {
        start: col("next_timestamp") < midnight(lit(start))
        for start in quarters_before(run_date, quarters)
    }
    counts = dict(
        zip(
            train_filters,
            labelled_df.agg(*map(count_if, train_filters.values())).first(),
        )
    )

    def score_quarter(quarter_start: date) -> DataFrame:
        start = midnight(lit(quarter_start))
        end = midnight(add_months(lit(quarter_start), 3))
        train_df = labelled_df.where(train_filters[quarter_start])
        n_train = counts[quarter_start]
        if n_train < spec.min_rows:
            log.warning(
                "Skipping the quarter of %s: only %d earlier rows",
                quarter_start,
                n_train,
            )
            return create_literal_df(spark, [], WALK_FORWARD_SCHEMA)
        test_df = labelled_df.where(
            (col("timestamp") >= start) & (col("timestamp") < end)
        )
        scored_df = Forest.fit(train_df, spec).score(test_df)
        fold_cols = [
            lit(quarter_start).alias("quarter_start"),
            lit(n_train).cast("bigint").alias("n_train"),
        ]
        return materialize(
            scored_df.select(
                *BAR_KEY, *fold_cols, "target", "prediction", "probability"
            )
        )

    quarter_dfs = run_concurrently(spark, score_quarter, train_filters, threads=2)
    scores = reduce(DataFrame.unionByName, quarter_dfs)
    write_csv(
        metrics.evaluate(to_metrics_input(scores), ["quarter_start"]),
        f"{reports}/quarters",
    )
    return scores


def quarters_before(run_date: date, count: int) -> list[date]:
    """Return the sorted start dates of the last ``count`` quarters ending before ``run_date``."""
    current = run_date.year * 4 + (run_date.month - 1) // 3
    return [
        date(index // 4, index % 4 * 3 + 1, 1)
        for index in range(current - count, current)
    ]


def train_ticker_forests(
    history: DataFrame, model: str, reports: str, spec: ForestSpec = NEXT_DAY_FOREST
) -> DataFrame:
    """Train and save a next-day forest for every ticker with enough rows; return the scored rows.

    Writes ``<reports>/skipped_tickers`` and the holdout metrics in ``<reports>/ticker_metrics``.
    """
    labelled_df = materialize(training_rows(history))
    counts_df = labelled_df.groupBy("ticker").agg(F.count("*").alias("training_rows"))
    tickers_df = (
        history.select("ticker").distinct().join(counts_df, "ticker", "left").fillna(0)
    )
    skipped = materialize_join_side(
        tickers_df.where(col("training_rows") < spec.min_rows)
    )
    report_rows(skipped.rows, reports, "skipped_tickers")

    eligible_df = lookup_join(labelled_df, skipped, ["ticker"], "left_anti")
    scored_df = materialize(fit_ticker_forests(eligible_df, spec, model))
    holdout_df = to_metrics_input(scored_df.where(col("subset") == "test"))
    write_csv(metrics.evaluate(holdout_df, ["ticker"]), f"{reports}/ticker_metrics")
    return scored_df


def train_logistic(landed_files: DataFrame, model: str, reports: str) -> LogisticReport:
    """Report the win rate of landed CSV bars, then train, evaluate and save the up-day model.

    Writes ``<reports>/refused_files`` and the holdout ``<reports>/classification_report``.
    """
    lines, _ = stage_files(landed_files, reports)
    wins, losses, win_rate = market.win_rate(lines).first()
    split = holdout_split(
        build_up_day_examples(lines), [*FILE_KEY, "line_no"], LOGISTIC_TEST_FRACTION
    )
    fitted = fit_up_day_model(split.train)
    fitted.save(lines.sparkSession, model)

    metrics_df = materialize(
        metrics.classification_report(to_metrics_input(fitted.score(split.test)))
    )
    write_csv(metrics_df, f"{reports}/classification_report")
    report = LogisticReport(
        wins=wins,
        losses=losses,
        win_rate=win_rate,
        n_train=split.n_train,
        n_test=split.n_test,
        coefficient=fitted.coefficients["change"],
        intercept=fitted.intercept,
        accuracy=metrics_df.where(col("label") == "accuracy").first().f1,
    )
    log.info("%s", report)
    return report


def to_metrics_input(scored_df: DataFrame) -> DataFrame:
    """Rename ``target`` to ``actual``, as the metrics functions expect."""
    return scored_df.withColumnRenamed("target", "actual")


def _require_rows(n_rows: int, spec: ForestSpec) -> None:
    if n_rows < spec.min_rows:
        raise ValueError(
            f"Training needs at least {spec.min_rows} clean rows, but found {n_rows}"
        )


def _split_history(history: DataFrame, spec: ForestSpec) -> Split:
    return split_for_training(materialize(training_rows(history)), BAR_KEY, spec)


def _save_forest(trained: TrainedForest, model: str) -> None:
    spark = trained.split.rows.sparkSession
    report = asdict(trained.metrics) | {"importances": trained.forest.importances()}
    trained.forest.save(spark, model)
    files.write_json(spark, f"{model}/metrics.json", report)
    log.info("Stored a forest at %s: %s", model, report)
