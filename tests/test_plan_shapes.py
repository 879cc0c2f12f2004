"""Check physical query plans for scalability regressions."""

import re

import pytest
from pyspark.sql import DataFrame

from barsmith.operators.skew import (
    BROADCAST_SETTING,
    reduce_output_partitions,
    lookup_join,
)
from barsmith.plans import (
    bars,
    coverage,
    csv_files,
    evaluation,
    features,
    indicators,
    market,
    models,
    staging,
)
from tests.builders import NO_BROADCAST_SETTINGS, TINY_TASK_SETTINGS

SHUFFLE_PATTERN = re.compile(r"Exchange (?:hash|range|Single|RoundRobin)")


@pytest.fixture
def plan_of(spark, small_dir, capsys):
    def explain(query) -> str:
        result: DataFrame = query(spark, small_dir)
        capsys.readouterr()
        result.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "shuffles"),
    [
        (models.random_split, 0),
        (csv_files.normalize_columns, 0),
        (indicators.weekday, 0),
        (features.feature_table, 1),
        (features.training_row_guard, 1),
        (market.ma_crossovers, 1),
        (staging.dedupe_daily, 1),
        (staging.bars_as_known_at, 1),
        (staging.bar_revision_history, 1),
    ],
)
def test_number_of_shuffles(plan_of, query, shuffles):
    assert len(SHUFFLE_PATTERN.findall(plan_of(query))) == shuffles


@pytest.mark.parametrize(
    "query",
    [
        bars.filter_ticker_range,
        coverage.gap_ranges,
        coverage.missing_dates,
        csv_files.csv_scan_inferred,
        evaluation.model_comparison,
        evaluation.roc_curve,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition(plan_of, query):
    assert not re.search("Cartesian|NestedLoop|Python|SinglePartition", plan_of(query))


def test_all_features_share_one_sort_and_three_window_passes(plan_of):
    plan = plan_of(features.feature_table)
    assert (plan.count("- Sort "), plan.count("- Window ")) == (1, 3)


def test_single_indicator_prunes_unused_columns_and_expressions(plan_of):
    plan = plan_of(indicators.ma5)
    assert "ReadSchema: struct<ticker:string,timestamp:timestamp,close:double>" in plan
    assert "SQRT" not in plan


@pytest.mark.parametrize(
    "query", [bars.latest_bars_per_ticker, market.daily_top_movers]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, query):
    assert re.search(r"WindowGroupLimit .* Partial", plan_of(query))


def test_overall_win_rate_reuses_per_ticker_exchange(spark, small_dir, capsys):
    rates = market.win_rate(spark, small_dir)
    rates.collect()
    rates.explain()
    assert "ReusedExchange" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("n_keys", "join"), [(100, "BroadcastHashJoin"), (5000, "SortMergeJoin")]
)
def test_join_strategy_uses_measured_size_when_estimate_is_wrong(
    spark, capsys, n_keys, join
):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, 10_000)
    underestimated_df = session.range(1).selectExpr(
        f"explode(sequence(id, {n_keys})) AS id"
    )
    lookup_join(session.range(10**9), underestimated_df, ["id"], "inner").explain()
    assert join in capsys.readouterr().out


@pytest.mark.parametrize("is_skewed", [False, True])
def test_large_lookup_join_salts_only_skewed_keys(spark, capsys, is_skewed):
    session = spark.newSession()
    for setting, value in (TINY_TASK_SETTINGS | NO_BROADCAST_SETTINGS).items():
        session.conf.set(setting, value)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(0, 3000, 1, 8).selectExpr(
        f"if({is_skewed} AND id % 3 = 0, 0, id) AS id"
    )
    joined = lookup_join(df, session.range(3000), ["id"], "inner")
    joined.explain()
    assert ("explode" in capsys.readouterr().out) == is_skewed
    partition_assignments = joined.selectExpr(
        "id", "spark_partition_id() AS task"
    ).collect()
    assert len(partition_assignments) == 3000
    assert (
        len({row.task for row in partition_assignments if row.id == 0}) > 3
    ) == is_skewed


@pytest.mark.parametrize(("partitions", "n_files"), [(30, 30), (2500, 100)])
def test_output_partitions_are_reduced_when_shuffle_partition_count_is_high(
    spark, partitions, n_files
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", partitions)
    assert (
        reduce_output_partitions(session.range(0, 99, 1, 30)).rdd.getNumPartitions()
        == n_files
    )
