"""Test pooled forests against reference implementations and check per-row training storage."""

from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, length, lit, when, xxhash64

from barsmith.models import binned, pooled, versions
from barsmith.models.forest import NEXT_DAY_FOREST, Forest

SPEC = replace(NEXT_DAY_FOREST, features=("a", "b", "c", "d"), n_trees=4)


def make_noisy_df(spark, n_rows: int):
    features = {name: xxhash64("id", lit(name)) % 1000 / 1000 for name in SPEC.features}
    df = spark.range(0, n_rows, numPartitions=1).withColumns(features)
    return df.withColumn(
        "target", expr("int(a + b * c > xxhash64(id) % 1000 / 1000 + 0.4)")
    )


def traverse_tree(nodes: binned.Nodes, node: int, bins: np.ndarray) -> int:
    while nodes.child[node] != node:
        node = nodes.child[node] + (bins[nodes.feature[node]] > nodes.cut[node])
    return node


def build_unbalanced_tree(depth: int) -> tuple[binned.Nodes, np.ndarray]:
    """Return a tree in which every left child is a leaf, and the IDs of its deepest nodes."""
    node_ids = np.arange(2 * depth + 1)
    level = (node_ids + 1) // 2
    is_split = (node_ids % 2 == 0) & (level < depth)
    split_bin = np.where(is_split, 40 + 9 * level, binned.LEAF_SENTINEL)
    child = node_ids + is_split
    return (
        binned.Nodes(
            0 * node_ids, level, level % 4 * is_split, split_bin, child, None, None
        ),
        node_ids[-2:],
    )


def random_records(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(2)
    records = np.empty(n_rows, binned.record_dtype(4))
    records["ticket"] = rng.integers(0, 2**64, n_rows, np.uint64)
    records["label"] = rng.integers(0, 2, n_rows)
    records["bins"] = rng.integers(0, binned.MAX_BINS, (n_rows, 4))
    return records


@pytest.mark.parametrize("depth", [1, 8, 11])
def test_bootstrap_histograms_match_reference_traversal(depth, monkeypatch):
    monkeypatch.setattr(binned, "TILE_ROWS", 700)
    (nodes, active_nodes), records = build_unbalanced_tree(depth), random_records(2101)
    candidate_features = np.array([[3, 0], [1, 2]])
    expected = np.zeros((2, 2, 2, binned.MAX_BINS), int)
    for row_seed, label, bins in records:
        node_offset = traverse_tree(nodes, 0, bins) - active_nodes[0]
        if node_offset >= 0:
            sample_weight = binned.POISSON_LOOKUP[
                int(row_seed) * 77 % 2**64 >> 64 - binned.DRAW_BITS
            ]
            expected[
                node_offset, [0, 1], label, bins[candidate_features[node_offset]]
            ] += sample_weight
    counts = binned.build_histograms(
        records,
        nodes,
        active_nodes,
        candidate_features,
        np.uint64([77]),
        binned.MAX_BINS,
    )
    assert expected.any(axis=3).all()
    np.testing.assert_equal(counts, expected)


def test_histograms_skip_rows_in_finalized_leaves(monkeypatch):
    (nodes, active_nodes), added_weights, original_add_at = (
        build_unbalanced_tree(6),
        [],
        np.add.at,
    )

    def spy_add_at(counts, indices, sample_weights):
        added_weights.append(sample_weights.sum())
        original_add_at(counts, indices, sample_weights)

    monkeypatch.setattr(np, "add", SimpleNamespace(at=spy_add_at))
    candidate_features = np.array([[0], [1]])
    records = random_records(2000)
    counts = binned.build_histograms(
        records,
        nodes,
        active_nodes,
        candidate_features,
        np.uint64([77]),
        binned.MAX_BINS,
    )
    assert 0 < counts.sum() == sum(added_weights)


def test_fit_materializes_each_row_once_regardless_of_tree_count(spark, monkeypatch):
    materialized_bytes = []
    original_materialize = pooled.materialize

    def spy_materialize(blocks):
        materialized_bytes.append(blocks.agg(F.sum(length("records"))).first()[0])
        return original_materialize(blocks)

    monkeypatch.setattr(pooled, "materialize", spy_materialize)
    Forest.fit(make_noisy_df(spark, 5000), replace(SPEC, n_trees=300, max_depth=2))
    assert materialized_bytes == [5000 * (8 + 1 + len(SPEC.features))]


def test_fit_is_independent_of_task_count(spark, monkeypatch):
    df = make_noisy_df(spark, 3000)
    spec = replace(SPEC, max_depth=3)
    single_task_nodes = Forest.fit(df, spec).model.nodes
    monkeypatch.setattr(pooled, "MIN_ROWS_PER_FIT_TASK", 500)
    np.testing.assert_equal(
        Forest.fit(df.repartition(4), spec).model.nodes, single_task_nodes
    )


def test_best_split_maximizes_weighted_gini_gain():
    counts = np.random.default_rng(1).integers(0, 6, (20, 3, 2, 7))
    weights = np.array([0.7, 1.9])

    def gini_impurity(histogram: np.ndarray) -> float:
        weighted_counts = histogram.sum(axis=1) * weights
        return weighted_counts.sum() * (
            1 - ((weighted_counts / weighted_counts.sum()) ** 2).sum()
        )

    def gini_gain(histogram: np.ndarray, split_bin: int) -> float:
        children = np.split(histogram, [split_bin + 1], axis=1)
        return (
            gini_impurity(histogram) - sum(map(gini_impurity, children))
            if min(map(np.sum, children)) >= 8
            else 0
        )

    for node_counts, feature_idx, split_bin, best_gain in zip(
        counts, *binned.find_best_splits(counts, weights, 8)[:3]
    ):
        assert best_gain == pytest.approx(
            gini_gain(node_counts[feature_idx], split_bin)
        )
        assert best_gain == pytest.approx(
            max(gini_gain(histogram, i) for histogram in node_counts for i in range(7))
        )


def test_deep_tree_scores_match_reference_traversal(spark):
    forest = Forest.fit(make_noisy_df(spark, 3000), SPEC)
    nodes = forest.model.nodes
    assert nodes.depth.max() == SPEC.max_depth > binned.BIT_SET_LEVELS
    scored = forest.score(make_noisy_df(spark, 75_001)).toArrow().to_pandas()[::125]
    bins = binned.to_bins(
        [scored[name] for name in SPEC.features], forest.model.thresholds
    )
    leaves = [
        [traverse_tree(nodes, tree, row) for tree in range(SPEC.n_trees)]
        for row in bins
    ]
    assert scored.probability.tolist() == pytest.approx(
        nodes.up_share[leaves].mean(axis=1)
    )


def test_saved_spark_ml_forest_loads_with_matching_scores(spark, work):
    df = make_noisy_df(spark, 600).withColumn(
        "features", array_to_vector(array(*SPEC.features))
    )
    model = RandomForestClassifier(
        labelCol="target", numTrees=5, maxDepth=9, seed=1
    ).fit(df)
    manifest = {"feature_columns": list(SPEC.features)}
    versions.publish_version(
        spark, work.folder, manifest, lambda folder: model.save(f"{folder}/model")
    )

    loaded = Forest.load(spark, work.folder)
    # Copy the model to drop its training summary, which would otherwise cause the SparkSession to
    # be serialized with every task.
    model = model.copy()
    spark_ml_scores = model.transform(df).select(
        *SPEC.features, vector_to_array("probability").alias("p")
    )
    assert (
        loaded.score(spark_ml_scores).where("abs(probability - p[1]) < 1e-12").count()
        == 600
    )
    assert loaded.model.importances() == pytest.approx(
        model.featureImportances.toArray()
    )


def test_scoring_task_builds_one_route_per_tree(spark, monkeypatch):
    forest = Forest.fit(make_noisy_df(spark, 500), replace(SPEC, max_depth=2))
    n_routes = spark.sparkContext.accumulator(0)
    route_cls = binned.Route
    monkeypatch.setattr(
        binned, "Route", lambda *args: n_routes.add(1) or route_cls(*args)
    )
    scored = forest.score(make_noisy_df(spark, 150_000))
    assert scored.agg(count("probability")).first()[0] == 150_000
    assert n_routes.value == SPEC.n_trees


def test_root_histogram_gathers_once_per_feature(monkeypatch):
    (nodes, active_nodes), records, original_gather = (
        build_unbalanced_tree(0),
        random_records(3000),
        binned._gather,
    )
    calls = []
    monkeypatch.setattr(
        binned, "_gather", lambda *args: calls.append(1) or original_gather(*args)
    )

    def count_gather_calls(candidate_features: list[int]) -> int:
        calls.clear()
        binned.build_histograms(
            records,
            nodes,
            active_nodes,
            np.array([candidate_features]),
            np.uint64([77]),
            256,
        )
        return len(calls)

    assert count_gather_calls([1, 2, 3]) == count_gather_calls([1]) + 2


@pytest.mark.parametrize("depth", [0, 1])
@pytest.mark.parametrize("n_bins", [2, 14, 32, 128, 129])
def test_histograms_with_narrow_dtypes_are_correct_for_any_bin_count(n_bins, depth):
    (nodes, active_nodes), records = build_unbalanced_tree(depth), random_records(3000)
    nodes.cut[:depth], records["bins"] = n_bins // 3, records["bins"] % n_bins
    candidate_features = np.array([[1, 2, 3], [3, 0, 1]])[: len(active_nodes)]
    counts = binned.build_histograms(
        records, nodes, active_nodes, candidate_features, np.uint64([77]), n_bins
    )
    expected = np.zeros((*candidate_features.shape, 2, n_bins), int)
    for row_seed, label, bins in records:
        node_offset = traverse_tree(nodes, 0, bins) - active_nodes[0]
        sample_weight = binned.POISSON_LOOKUP[
            int(row_seed) * 77 % 2**64 >> 64 - binned.DRAW_BITS
        ]
        expected[
            node_offset, [0, 1, 2], label, bins[candidate_features[node_offset]]
        ] += sample_weight
    np.testing.assert_equal(counts, expected)


def test_fit_passes_features_to_python_workers_as_single_column(spark, monkeypatch):
    df = make_noisy_df(spark, 300).withColumn("b", when(col("id") % 7 > 0, col("b")))
    column_counts = []
    original_map_in_arrow = type(df).mapInArrow

    def spy_map_in_arrow(input_df, *args):
        column_counts.append(len(input_df.columns))
        return original_map_in_arrow(input_df, *args)

    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    forest = Forest.fit(df, replace(SPEC, max_depth=3))
    assert max(column_counts) == 3

    nodes = forest.model.nodes
    scored = forest.score(df).toArrow().to_pandas()
    bins = binned.to_bins(
        [scored[name] for name in SPEC.features], forest.model.thresholds
    )
    leaves = [
        [traverse_tree(nodes, tree, row) for tree in range(SPEC.n_trees)]
        for row in bins
    ]
    assert scored.probability.tolist() == pytest.approx(
        nodes.up_share[leaves].mean(axis=1)
    )


def test_leaves_use_no_bitsets_at_deeper_levels():
    (nodes, _), bins = build_unbalanced_tree(6), random_records(500)["bins"]
    route = binned.Route(nodes, 0, 4)
    batch = binned.BinnedBatch(bins, binned.LEAF_SENTINEL)
    batch.members[:] = 12345
    assert route.upper[batch.enter(route)].tolist() == [
        traverse_tree(nodes, 0, row) for row in bins
    ]
    assert (batch.members[2:] == 12345).all()
