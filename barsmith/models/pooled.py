"""Distributed random forest training, with one Spark aggregation per tree level.

Rows are binned and materialized once, at about twenty bytes each. For every level, each task builds
histograms by node, feature, class and bin; these are shuffled by tree and summed, and only the best
splits are collected. Counts are integers, so the result is independent of partitioning and order.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, lit, pmod, try_divide, xxhash64

from barsmith.models import binned
from barsmith.models.binned import LEAF_SENTINEL, Nodes
from barsmith.models.columns import feature_array
from barsmith.session import create_literal_df, materialize

if TYPE_CHECKING:
    from barsmith.models.forest import ForestSpec

# Every training task shuffles histograms for every active node, so keep the task count low.
MIN_ROWS_PER_FIT_TASK = 30_000
MAX_ROWS_PER_FIT_TASK = 2_000_000
ROWS_PER_BLOCK = 2048

# Approximate sample size for the quantile bin thresholds. The trees are trained on all rows.
THRESHOLD_SAMPLE_ROWS = 20_000

TREES_SCHEMA = (
    "thresholds array<array<double>>, tree array<bigint>, depth array<bigint>, "
    "feature array<bigint>, cut array<bigint>, child array<bigint>, up_share array<double>, "
    "gain array<double>"
)
_CHILD_CLASS_COLUMNS = ["left_down", "left_up", "right_down", "right_up"]
_SPLIT_COLUMN_TYPES = {
    "place": "bigint",
    "attempt": "bigint",
    "cut": "bigint",
    "gain": "double",
}
_SPLIT_COLUMN_TYPES |= dict.fromkeys(_CHILD_CLASS_COLUMNS, "bigint")


@dataclass(frozen=True)
class PooledTrees:
    """The nodes of a forest and the bin thresholds of each feature."""

    thresholds: list[np.ndarray]
    nodes: Nodes

    @classmethod
    def grow(
        cls,
        train: DataFrame,
        n_rows: int,
        class_weights: np.ndarray,
        spec: "ForestSpec",
    ) -> "PooledTrees":
        """Train trees on bootstrap samples of ``n_rows`` rows with class-weighted Gini impurity."""
        if not 2 <= spec.max_bins <= binned.MAX_BINS:
            raise ValueError(f"max_bins must lie between 2 and {binned.MAX_BINS}")
        examples = train.select(
            xxhash64(lit("bootstrap"), *train.columns).alias("_ticket"),
            col("target").cast("int"),
            *[col(name).cast("double") for name in spec.features],
        )
        thresholds = _compute_bin_thresholds(examples, n_rows, spec.max_bins)
        blocks = _build_binned_blocks(examples, thresholds, n_rows)

        # A separate RNG keeps each tree independent of the other trees and of the depth limit.
        rngs = [
            np.random.default_rng([spec.seed % 2**64, tree])
            for tree in range(spec.n_trees)
        ]
        multipliers = np.array(
            [2 * int(rng.integers(2**63)) + 1 for rng in rngs], np.uint64
        )
        active = np.arange(spec.n_trees)
        nodes = _create_leaves(
            active, 0, 0, np.full(spec.n_trees, np.flatnonzero(class_weights).mean())
        )
        while len(active) and nodes.depth[-1] < max(spec.max_depth, 1):
            widths = np.bincount(nodes.tree[active], minlength=spec.n_trees)
            sort_keys = [
                rng.random((width, len(thresholds))) for rng, width in zip(rngs, widths)
            ]
            candidates = np.concatenate(sort_keys).argsort(axis=1)[
                :, : spec.features_per_split
            ]
            splits = _find_splits(
                blocks, nodes, active, candidates, multipliers, class_weights, spec
            )
            nodes, active = _add_level(nodes, active, candidates, splits, class_weights)
        return cls(thresholds, nodes).reduced(spec.n_trees, spec.max_depth)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "PooledTrees":
        table = spark.read.schema(TREES_SCHEMA).parquet(folder).toArrow()
        thresholds = [
            np.array(values, float) for values in table["thresholds"][0].as_py()
        ]
        nodes = Nodes(*(table[field][0].values.to_numpy() for field in Nodes._fields))
        return cls(thresholds, nodes)

    @classmethod
    def load_spark_ml(
        cls, spark: SparkSession, folder: str, n_features: int
    ) -> "PooledTrees":
        """Load a forest in the Spark ML format used by earlier versions of this library."""
        saved_df = spark.read.parquet(f"{folder}/data").select("treeID", "nodeData.*")
        down = col("impurityStats")[0]
        up = col("impurityStats")[1]
        nodes_df = saved_df.select(
            "treeID",
            "id",
            "leftChild",
            "rightChild",
            "split.featureIndex",
            get("split.leftCategoriesOrThreshold", 0).alias("threshold"),
            try_divide(up, down + up).alias("up_share"),
            (col("gain") * (down + up)).alias("gain"),
        ).orderBy("treeID", "id")
        tree, node_id, left, right, feature, threshold, up_share, gain = (
            column.to_numpy() for column in nodes_df.toArrow().columns
        )
        roots = np.flatnonzero(node_id == 0)
        is_split = left >= 0
        thresholds = [np.unique(threshold[feature == i]) for i in range(n_features)]
        split_bin = binned.to_bins([threshold] * n_features, thresholds)[
            np.arange(len(tree)), feature
        ]
        # Exclude trees whose bootstrap sample was empty.
        levels = [roots[~np.isnan(up_share[roots])]]
        while len(parents := levels[-1][is_split[levels[-1]]]):
            children = np.column_stack([left[parents], right[parents]])
            levels.append((roots[tree[parents], None] + children).ravel())
        order = np.concatenate(levels)
        is_split = is_split[order]
        nodes = Nodes(
            tree=np.unique(tree[order], return_inverse=True)[1],
            depth=np.arange(len(levels)).repeat([len(level) for level in levels]),
            feature=np.where(is_split, feature[order], 0).astype(np.int64),
            cut=np.where(is_split, split_bin[order], LEAF_SENTINEL).astype(np.int64),
            child=np.where(
                is_split,
                len(levels[0]) + 2 * is_split.cumsum() - 2,
                np.arange(len(order)),
            ),
            up_share=up_share[order],
            gain=np.where(is_split, gain[order], 0),
        )
        return cls(thresholds, nodes)

    def save(self, spark: SparkSession, folder: str) -> None:
        create_literal_df(
            spark, [(self.thresholds, *self.nodes)], TREES_SCHEMA
        ).write.parquet(folder)

    @property
    def getNumTrees(self) -> int:
        """The number of trees. Named to match the Spark ML API."""
        return int(self.nodes.depth.searchsorted(1))

    @property
    def totalNumNodes(self) -> int:
        """The number of nodes across all trees. Named to match the Spark ML API."""
        return len(self.nodes.tree)

    def reduced(self, n_trees: int, max_depth: int) -> "PooledTrees":
        """Prune to the first ``n_trees`` trees and ``max_depth``; same as training at that size."""
        keep_mask = (self.nodes.tree < n_trees) & (self.nodes.depth <= max_depth)
        nodes = Nodes(*(field[keep_mask] for field in self.nodes))
        nodes.child[:] = (keep_mask.cumsum() - 1)[nodes.child]
        leaves = np.flatnonzero(nodes.depth == max_depth)
        nodes.feature[leaves], nodes.cut[leaves], nodes.gain[leaves] = (
            0,
            LEAF_SENTINEL,
            0,
        )
        nodes.child[leaves] = leaves
        return PooledTrees(self.thresholds, nodes)

    def probability(self, features: Sequence[str]) -> Column:
        """Return the probability of class 1, predicted from the given feature columns."""
        thresholds = self.thresholds
        nodes = self.nodes._replace(tree=None, gain=None)

        def score_batches(scorer: binned.Scorer, batches: list[pa.Array]) -> pa.Array:
            bins = [binned.lists_to_bins(batch, thresholds) for batch in batches]
            return pa.array(scorer.probability(np.concatenate(bins)))

        # Each call has a fixed overhead per tree, so buffer Spark's batches up to SCORING_ROWS.
        @arrow_udf("double")
        def forest_probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            scorer = binned.Scorer(nodes, len(thresholds))
            buffer = []
            n_buffered = 0
            for batch in batches:
                if buffer and n_buffered + len(batch) > binned.SCORING_ROWS:
                    yield score_batches(scorer, buffer)
                    buffer, n_buffered = [], 0
                buffer.append(batch)
                n_buffered += len(batch)
            if buffer:
                yield score_batches(scorer, buffer)

        return forest_probability(feature_array(features))

    def importances(self) -> np.ndarray:
        """Return each feature's share of impurity reduction, averaged over trees with any gain."""
        gains = np.zeros((self.getNumTrees, len(self.thresholds)))
        np.add.at(gains, (self.nodes.tree, self.nodes.feature), self.nodes.gain)
        gains = gains[gains.any(axis=1)]
        return (gains / gains.sum(axis=1, keepdims=True)).sum(axis=0) / max(
            len(gains), 1
        )


def _compute_bin_thresholds(
    examples: DataFrame, n_rows: int, n_bins: int
) -> list[np.ndarray]:
    """Compute each feature's quantile bin thresholds as midpoints between adjacent values."""
    sample = (
        examples.where(pmod("_ticket", lit(n_rows)) < THRESHOLD_SAMPLE_ROWS)
        .distinct()
        .toArrow()
    )
    if len(sample) < min(n_rows, THRESHOLD_SAMPLE_ROWS) / 2:
        # Duplicate rows share a hash, so with few distinct rows the sample could miss them all.
        sample = (
            examples.distinct()
            .orderBy("_ticket")
            .limit(THRESHOLD_SAMPLE_ROWS)
            .toArrow()
        )

    def compute_thresholds(column: pa.ChunkedArray) -> np.ndarray:
        values, counts = np.unique(np.nan_to_num(column.to_numpy()), return_counts=True)
        lower = np.arange(len(values) - 1)
        if len(values) > n_bins:
            quantiles = counts.cumsum().searchsorted(
                np.arange(1, n_bins) * len(column) / n_bins
            )
            lower = np.unique(np.minimum(quantiles, lower[-1]))
        midpoints = values[lower] / 2 + values[lower + 1] / 2
        return np.where(midpoints < values[lower + 1], midpoints, values[lower])

    return [compute_thresholds(column) for column in sample.columns[2:]]


def _build_binned_blocks(
    examples: DataFrame, thresholds: list[np.ndarray], n_rows: int
) -> DataFrame:
    """Pack all rows into blocks of binned records, repartitioned evenly across training tasks."""

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_hash, label, values = batch.columns
            records = np.empty(len(batch), binned.record_dtype(len(thresholds)))
            records["ticket"] = row_hash.to_numpy().view(np.uint64)
            records["label"] = label.to_numpy()
            records["bins"] = binned.lists_to_bins(values, thresholds)
            blocks = np.split(
                records, range(ROWS_PER_BLOCK, len(records), ROWS_PER_BLOCK)
            )
            yield pa.record_batch([[block.tobytes() for block in blocks]], ["records"])

    cores = examples.sparkSession.sparkContext.defaultParallelism
    tasks_per_core = math.ceil(n_rows / MAX_ROWS_PER_FIT_TASK / cores)
    n_tasks = min(tasks_per_core * cores, math.ceil(n_rows / MIN_ROWS_PER_FIT_TASK))
    # Spark recomputes every Arrow column's size after each row, so pass the features as one array.
    input_df = examples.select(
        "_ticket", "target", feature_array(examples.columns[2:]).alias("x")
    )
    return materialize(
        input_df.mapInArrow(pack_blocks, "records binary").repartition(n_tasks)
    )


def _find_splits(
    blocks: DataFrame,
    nodes: Nodes,
    active: np.ndarray,
    candidates: np.ndarray,
    multipliers: np.ndarray,
    class_weights: np.ndarray,
    spec: "ForestSpec",
) -> pa.Table:
    """Return each active node's best split among its candidate features, in ``active`` order."""
    record_dtype = binned.record_dtype(len(spec.features))
    n_bins = spec.max_bins
    min_leaf = spec.min_leaf_rows
    offsets = nodes.tree[active].searchsorted(np.arange(spec.n_trees + 1))
    names = list(_SPLIT_COLUMN_TYPES)
    topology = nodes._replace(up_share=None, gain=None)
    shape = (candidates.shape[1], 2, n_bins)

    def build_partial_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        packed = b"".join(
            block for batch in batches for block in batch["records"].to_pylist()
        )
        records = np.frombuffer(packed, record_dtype)
        counts = binned.build_histograms(
            records, topology, active, candidates, multipliers, n_bins
        )
        for tree in np.flatnonzero(np.diff(offsets)):
            hist = counts[offsets[tree] : offsets[tree + 1]]
            hist = hist.astype(np.min_scalar_type(hist.max()))
            yield pa.record_batch(
                {"tree": [tree], "type": [hist.dtype.str], "n": [hist.tobytes()]}
            )

    def select_splits(key: tuple[pa.Scalar, ...], partials: pa.Table) -> pa.Table:
        tree = key[0].as_py()
        indices = np.arange(offsets[tree], offsets[tree + 1])
        counts = np.zeros((len(indices), *shape), np.int64)
        for hist, dtype in zip(partials["n"], partials["type"]):
            counts += np.frombuffer(hist.as_buffer(), dtype.as_py()).reshape(
                counts.shape
            )
        return pa.table(
            [indices, *binned.find_best_splits(counts, class_weights, min_leaf)], names
        )

    histograms = blocks.mapInArrow(
        build_partial_histograms, "tree bigint, type string, n binary"
    )
    by_tree = histograms.repartition(blocks.rdd.getNumPartitions(), "tree").groupBy(
        "tree"
    )
    schema = ", ".join(f"{name} {dtype}" for name, dtype in _SPLIT_COLUMN_TYPES.items())
    return by_tree.applyInArrow(select_splits, schema).toArrow().sort_by("place")


def _add_level(
    nodes: Nodes,
    active: np.ndarray,
    candidates: np.ndarray,
    splits: pa.Table,
    class_weights: np.ndarray,
) -> tuple[Nodes, np.ndarray]:
    """Apply splits with positive gain. Return all nodes and the indices of new impure leaves."""
    nodes, first = Nodes(*(field.copy() for field in nodes)), len(nodes.tree)
    counts = np.column_stack(
        [splits[name].to_numpy() for name in _CHILD_CLASS_COLUMNS]
    ).reshape(-1, 2, 2)

    def compute_up_share(class_counts: np.ndarray) -> np.ndarray:
        return (
            class_counts[:, 1]
            * class_weights[1]
            / (class_counts * class_weights).sum(axis=1)
        )

    has_samples = counts.any(axis=(1, 2))
    nodes.up_share[active[has_samples]] = compute_up_share(
        counts[has_samples].sum(axis=1)
    )
    accepted = np.flatnonzero(splits["gain"].to_numpy() > 0)
    parents, splits, child_counts = (
        active[accepted],
        splits.take(accepted),
        counts[accepted].reshape(-1, 2),
    )
    nodes.feature[parents] = candidates[accepted, splits["attempt"].to_numpy()]
    nodes.cut[parents], nodes.gain[parents] = (
        splits["cut"].to_numpy(),
        splits["gain"].to_numpy(),
    )
    nodes.child[parents] = first + 2 * np.arange(len(parents))
    leaves = _create_leaves(
        nodes.tree[parents].repeat(2),
        nodes.depth[-1] + 1,
        first,
        compute_up_share(child_counts),
    )
    all_nodes = Nodes(*map(np.concatenate, zip(nodes, leaves, strict=True)))
    return all_nodes, first + np.flatnonzero(child_counts.all(axis=1))


def _create_leaves(
    tree: np.ndarray, depth: int, first: int, up_share: np.ndarray
) -> Nodes:
    """Create leaves for the given trees, with node indices starting at ``first``."""
    zeros = np.zeros(len(tree), np.int64)
    indices = first + np.arange(len(tree))
    return Nodes(
        tree,
        zeros + depth,
        zeros,
        zeros + LEAF_SENTINEL,
        indices,
        up_share,
        np.zeros(len(tree)),
    )
