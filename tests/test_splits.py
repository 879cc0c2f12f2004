from fractions import Fraction

import pytest
from pyspark.sql.functions import col, expr

from barsmith.operators import splits
from barsmith.plans.models import random_split
from tests.builders import with_read_counter
from tests.compare import assert_same_rows

THIRTY_PERCENT = Fraction(3, 10)


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 40, 1: 60}, {0: 12, 1: 18}),
        ({0: 5, 1: 5}, {0: 2, 1: 1}),
        ({0: 1, 1: 6}, {0: 0, 1: 3}),
        ({1: 1}, {1: 1}),
        ({}, {}),
    ],
)
def test_allocates_test_counts_by_largest_remainder(sizes, quotas):
    assert splits.allocate_test_counts(sizes, THIRTY_PERCENT) == quotas


def test_histogram_refinement_selects_same_rows_as_full_sort(spark, monkeypatch):
    monkeypatch.setattr(splits, "FINAL_SEARCH_ROWS", 1)
    df = spark.range(20_001)
    split = splits.holdout_split(df.repartition(5), ["id"], Fraction(1, 5))
    assert (split.n_train, split.n_test) == (16_000, 4_001)
    assert_same_rows(
        split.test.select("id"), df.orderBy(splits.random_sort_key(["id"])).limit(4_001)
    )


def test_different_seeds_produce_different_splits(spark):
    first_test_df, second_test_df = (
        splits.holdout_split(spark.range(100), ["id"], THIRTY_PERCENT, seed=seed).test
        for seed in (1, 2)
    )
    assert 0 < first_test_df.intersect(second_test_df).count() < 30


def test_unlabeled_rows_are_excluded_from_train_and_test(spark):
    df = spark.range(30).withColumn("target", expr("nullif(id % 3, 2)"))
    split_df = splits.holdout_split(df, ["id"], THIRTY_PERCENT, "target").rows
    assert_same_rows(
        split_df.groupBy("subset").count(), [("train", 14), ("test", 6), (None, 10)]
    )


def test_grouped_holdout_matches_splitting_each_group_separately(spark):
    df = spark.range(60).selectExpr(
        "id",
        "if(id < 10, 0, if(id < 17, 1, 2)) AS g",
        "int(id % 2 = 0 OR id > 40) AS target",
    )
    split_df = splits.holdout_within_groups(df, ["g"], ["id"], THIRTY_PERCENT, "target")
    for group in range(3):
        expected_split = splits.holdout_split(
            df.where(col("g") == group), ["id"], THIRTY_PERCENT, "target"
        )
        assert_same_rows(split_df.where(col("g") == group), expected_split.rows)


def test_random_split_is_unbiased_across_tickers_and_years(spark, medium_dir):
    split_pdf = random_split(spark, medium_dir).toArrow().to_pandas()
    is_test = split_pdf.subset == "test"
    assert is_test.sum() == -(-len(split_pdf) // 5)
    for group_keys in (split_pdf.ticker, split_pdf.timestamp.dt.year):
        group_stats = (
            is_test.groupby(group_keys).agg(["size", "mean"]).query("size >= 1000")
        )
        assert len(group_stats) and group_stats["mean"].between(0.15, 0.25).all()


@pytest.mark.parametrize("final_rows", [1, 3, 5000])
def test_finds_all_class_cutoffs_in_two_passes(spark, monkeypatch, final_rows):
    monkeypatch.setattr(splits, "FINAL_SEARCH_ROWS", final_rows)
    target = expr("if(id < 20, 3, id % 3)")
    df, read_counter = with_read_counter(spark.range(9000).withColumn("target", target))
    split = splits.holdout_split(df, ["id"], THIRTY_PERCENT, "target")
    assert (read_counter.value, split.n_test) == (2 * 9000, 2700)
    for label, test_size in split.test_sizes.items():
        matches_label = col("target") == label
        expected_df = (
            df.where(matches_label)
            .orderBy(splits.random_sort_key(["id"]))
            .limit(test_size)
        )
        assert_same_rows(split.test.where(matches_label).drop("subset"), expected_df)
