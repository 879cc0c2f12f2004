"""Deduplicate the prediction log and evaluate predictions against realized returns."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    product,
    struct,
    try_divide,
    when,
)

from barsmith.functions.dates import utc_date, utc_day_of_month
from barsmith.functions.indicators import next_day_label
from barsmith.operators import daysets
from barsmith.operators.features import add_returns, feature_table
from barsmith.operators.metrics import is_correct
from barsmith.operators.series import running_total
from barsmith.operators.skew import (
    lookup_join,
    materialize_if_needed,
    split_skewed_groups,
    task_count,
    top_per_group,
)
from barsmith.schemas import BAR_KEY

PREDICTION_KEY = ("model_name", *BAR_KEY)
RUN_KEY = ["model_name", "load_date"]

# One task sorts a bucket's bars and log rows, which expand to many times their Parquet size.
INPUT_BYTES_PER_BUCKET = 2**20


def add_load_date(df: DataFrame, run_date: date) -> DataFrame:
    """Add the run date as ``load_date``."""
    return df.withColumn("load_date", lit(run_date))


def prediction_rows(
    scored: DataFrame, run_date: date, extra: Sequence[Column] = ()
) -> DataFrame:
    """Map scored bars to the prediction table schema. ``actual_return`` is the bar's own return."""
    actual_return = col("daily_return").alias("actual_return")
    df = scored.select(
        "timestamp", "ticker", "prediction", "probability", actual_return, *extra
    )
    return add_load_date(df, run_date)


def current_predictions(log: DataFrame, bucket: str | None = None) -> DataFrame:
    """Return the latest valid prediction per model and bar, breaking ties by highest probability.

    If the log is partitioned by a ticker ``bucket``, that column and the partitioning are preserved.
    """
    bar_key = _bar_key(bucket)
    latest = (
        _filter_valid_predictions(log)
        .groupBy(*bar_key, "model_name")
        .agg(F.max(_precedence()).alias("latest"))
    )
    return latest.select("model_name", *bar_key, *_latest_values())


def rerun_history(log: DataFrame) -> DataFrame:
    """Return the current predictions with their run count and whether the predicted class varied."""
    per_run = (
        _filter_valid_predictions(log)
        .groupBy(*BAR_KEY, "model_name", "load_date")
        .agg(
            F.max(_precedence()).alias("latest"),
            F.min("prediction").alias("lowest"),
            F.max("prediction").alias("highest"),
        )
    )
    per_bar = per_run.groupBy(*BAR_KEY, "model_name").agg(
        F.max("latest").alias("latest"),
        count("*").alias("n_runs"),
        (F.min("lowest") != F.max("highest")).alias("flipped"),
    )
    return per_bar.select(*PREDICTION_KEY, *_latest_values(), "n_runs", "flipped")


def bar_outcomes(bars: DataFrame, bucket: str | None = None) -> DataFrame:
    """Return each bar's ``daily_return``, ``next_return`` and the resulting ``actual`` class."""
    bar_key = _bar_key(bucket)
    returns = add_returns(bars.select(*bar_key, "close"), bucket)
    return returns.select(
        *bar_key, "daily_return", "next_return", next_day_label().alias("actual")
    )


def with_outcomes(log: DataFrame, bars: DataFrame) -> DataFrame:
    """Left-join the current predictions to their bar outcomes, which are null where unknown.

    Both tables are co-partitioned by ticker bucket with one shuffle each, which is reused to
    deduplicate reruns, compute returns and join. Only skewed tickers that are too large for one
    task are shuffled by bar key.
    """

    def join_outcomes(
        predictions: DataFrame, prices: DataFrame, bucket: str | None = None
    ) -> DataFrame:
        outcomes = bar_outcomes(prices, bucket)
        return current_predictions(predictions, bucket).join(
            outcomes, _bar_key(bucket), "left"
        )

    combined = log.withColumn("_logged", lit(True)).unionByName(
        bars.withColumn("_logged", lit(False)), allowMissingColumns=True
    )
    non_skewed, skewed = split_skewed_groups(combined, ["ticker"])
    is_log_row = col("_logged")
    n_buckets = task_count(combined, INPUT_BYTES_PER_BUCKET)
    predictions, prices = (
        _repartition_by_bucket(non_skewed.where(condition), n_buckets)
        for condition in (is_log_row, ~is_log_row)
    )
    joined = join_outcomes(predictions, prices, "_bucket").drop("_bucket")
    if skewed is None:
        return joined
    return joined.unionByName(
        join_outcomes(skewed.where(is_log_row), skewed.where(~is_log_row))
    )


def labelled_predictions(log: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the current predictions whose outcome is known, with the ``date`` of their bar."""
    labelled = with_outcomes(log, bars).where(isnotnull("actual"))
    return labelled.withColumn("date", utc_date("timestamp"))


def run_accuracy(log: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Return the accuracy of the logged predictions against ``bar_outcomes``, per model and run.

    Duplicate predictions are pre-aggregated so that a frequently scored bar cannot skew the join.
    """

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    prediction_counts = log.groupBy(*RUN_KEY, *BAR_KEY, "prediction").count()
    return (
        prediction_counts.join(outcomes, list(BAR_KEY), "left")
        .groupBy(RUN_KEY)
        .agg(
            F.sum("count").alias("n_predictions"),
            count_where(isnotnull("actual")).alias("n_judged"),
            count_where(is_correct()).alias("n_right"),
        )
        .withColumn("accuracy", try_divide("n_right", "n_judged"))
    )


def scored_returns(log: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the ``actual_return`` of each distinct bar scored by any run."""
    scored_keys = log.select(*BAR_KEY).distinct()
    returns = bar_outcomes(bars).select(
        *BAR_KEY, col("daily_return").alias("actual_return")
    )
    return returns.join(scored_keys, list(BAR_KEY), "left_semi")


def return_by_day_of_month(predictions: DataFrame) -> DataFrame:
    """Return the mean ``actual_return`` for each day of the month."""
    return (
        predictions.where(isnotnull("actual_return"))
        .groupBy(utc_day_of_month("timestamp").alias("day_of_month"))
        .agg(count("*").alias("n_bars"), avg("actual_return").alias("avg_return"))
    )


def latest_per_ticker(predictions: DataFrame) -> DataFrame:
    """Return the prediction for each ticker's latest scored bar."""
    return top_per_group(predictions, ["ticker"], [desc("timestamp")], 1, "_age").drop(
        "_age"
    )


def unscored_bars(log: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the scorable bars that have no logged prediction, with the likely ``reason``."""
    scorable = feature_table(bars).select(*BAR_KEY)
    unscored = scorable.join(
        log.select(*BAR_KEY).distinct(), list(BAR_KEY), "left_anti"
    )
    last_scored = log.groupBy("ticker").agg(F.max("timestamp").alias("last_scored"))
    reason = (
        when(isnull("last_scored"), "never_scored")
        .when(col("timestamp") > col("last_scored"), "after_last_run")
        .otherwise("skipped")
    )
    return lookup_join(unscored, last_scored, ["ticker"]).select(
        *BAR_KEY, reason.alias("reason")
    )


def top_predictions(log: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` positive predictions by probability, per model and day."""
    positives = current_predictions(log).where(col("prediction") == 1)
    positives = positives.withColumn("date", utc_date("timestamp"))
    sort_order = [desc("probability"), *BAR_KEY]
    ranked = top_per_group(positives, ["model_name", "date"], sort_order, k, "place")
    return ranked.select("model_name", "date", "place", "ticker", "probability")


def signal_returns(labelled: DataFrame) -> DataFrame:
    """Compare mean next-day returns of predicted-up and all scored tickers, per model and day."""
    is_positive = col("prediction") == 1
    daily_stats = labelled.groupBy("model_name", "date").agg(
        count("*").alias("n_scored"),
        count_if(is_positive).alias("n_picked"),
        coalesce(avg(when(is_positive, col("next_return"))), lit(0.0)).alias(
            "picked_return"
        ),
        avg("next_return").alias("all_return"),
    )
    window = Window.partitionBy("model_name").orderBy("date")
    excess_return = col("picked_return") - col("all_return")
    return daily_stats.withColumn(
        "cumulative_excess", running_total(excess_return, window)
    )


def backtest(labelled: DataFrame) -> DataFrame:
    """Backtest a strategy that is long whenever the prediction is positive, per model and ticker.

    Capital starts at 1, with no transaction costs or short selling. Returns of -1 or less come from
    non-positive prices and are excluded. Each block of days is simulated independently and only the
    block summaries are combined, so no single task processes a ticker's full history.
    """
    group_key = ["model_name", "ticker"]
    is_long = col("prediction") == 1
    growth_factor = 1 + col("next_return")
    block = daysets.date_to_block("date")
    bar_window = Window.partitionBy(*group_key, "block").orderBy("timestamp")
    block_stats = (
        labelled.where(col("next_return") > -1)
        .select(
            *group_key, block.alias("block"), "timestamp", "prediction", "next_return"
        )
        # Repartition explicitly: the window's own shuffle would also carry its function arguments.
        .repartition(task_count(labelled, INPUT_BYTES_PER_BUCKET), *group_key, "block")
        .withColumn(
            "capital",
            product(when(is_long, growth_factor).otherwise(1.0)).over(bar_window),
        )
        .withColumn("peak", greatest(F.max("capital").over(bar_window), lit(1.0)))
        .withColumn("enters", is_long & ~lag(is_long, default=False).over(bar_window))
        .groupBy(*group_key, "block")
        .agg(
            count("*").alias("n_bars"),
            count_if(is_long).alias("n_held"),
            count_if("enters").alias("n_trades"),
            min_by(is_long, "timestamp").alias("starts_held"),
            max_by(is_long, "timestamp").alias("ends_held"),
            max_by("capital", "timestamp").alias("growth"),
            product(growth_factor).alias("hold_growth"),
            F.max("peak").alias("high"),
            F.min("capital").alias("low"),
            F.max(1 - col("capital") / col("peak")).alias("drawdown"),
        )
    )
    block_window = Window.partitionBy(*group_key).orderBy("block")
    prior_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
    carried_over = col("starts_held") & lag("ends_held", default=False).over(
        block_window
    )
    cross_block_drawdown = 1 - col("start") * col("low") / col("earlier_peak")
    return (
        block_stats.withColumn(
            "start", coalesce(product("growth").over(prior_blocks), lit(1.0))
        )
        .withColumn(
            "earlier_peak", F.max(col("start") * col("high")).over(prior_blocks)
        )
        .withColumn("carried_over", carried_over)
        .groupBy(*group_key)
        .agg(
            F.sum("n_bars").alias("n_bars"),
            F.sum("n_held").alias("n_held"),
            (F.sum("n_trades") - count_if("carried_over")).alias("n_trades"),
            (product("growth") - 1).alias("strategy_return"),
            (product("hold_growth") - 1).alias("hold_return"),
            F.max(greatest("drawdown", cross_block_drawdown)).alias("max_drawdown"),
        )
    )


def compare_models(labelled: DataFrame) -> DataFrame:
    """Compare the correctness of each pair of models on the bars that both scored.

    Reruns are already deduplicated, so the self-join has one input row per bar and model. Matches
    are partially aggregated within the join task, so each task emits only one row per model pair.
    """
    predictions = materialize_if_needed(
        labelled.select(*PREDICTION_KEY, "probability", is_correct().alias("right"))
    )

    def with_suffix(suffix: str) -> DataFrame:
        return predictions.toDF(
            f"model_{suffix}", *BAR_KEY, f"probability_{suffix}", f"right_{suffix}"
        )

    correct_a = col("right_a")
    correct_b = col("right_b")
    probability_diff = F.abs(col("probability_a") - col("probability_b"))
    return (
        with_suffix("a")
        .join(with_suffix("b"), list(BAR_KEY))
        .where(col("model_a") < col("model_b"))
        .groupBy("model_a", "model_b")
        .agg(
            count("*").alias("n_common"),
            count_if(correct_a & correct_b).alias("both_right"),
            count_if(correct_a & ~correct_b).alias("only_a_right"),
            count_if(~correct_a & correct_b).alias("only_b_right"),
            count_if(~correct_a & ~correct_b).alias("both_wrong"),
            avg(probability_diff).alias("mean_probability_gap"),
        )
    )


def _repartition_by_bucket(df: DataFrame, n_buckets: int) -> DataFrame:
    """Repartition rows by ``_bucket``, a hash bucket of the ticker.

    Spark reuses this partitioning for any join whose keys include the bucket. Data hash-partitioned
    by ticker would be shuffled again for a join on ticker and timestamp.
    """
    bucket = pmod(F.hash("ticker"), lit(n_buckets))
    return df.withColumn("_bucket", bucket).repartitionById(n_buckets, "_bucket")


def _bar_key(bucket: str | None) -> list[str]:
    """Return the bar key columns, in the sort order shared by every step."""
    return ["ticker", bucket, "timestamp"] if bucket else list(BAR_KEY)


def _filter_valid_predictions(log: DataFrame) -> DataFrame:
    return log.where(col("prediction").isin(0, 1) & col("probability").between(0, 1))


def _precedence() -> Column:
    return struct("load_date", "probability", "prediction")


def _latest_values() -> list[str]:
    return ["latest.prediction", "latest.probability", "latest.load_date"]
