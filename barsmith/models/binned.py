"""Executor-side tree traversal and histogram building for the pooled random forest.

Each feature is quantized to a one-byte bin, so a split tests whether a row's bin exceeds the
split threshold (``cut``).
"""

import math
import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

BIN_BITS = 8
MAX_BINS = 2**BIN_BITS
# Split threshold that marks a leaf. No bin can exceed it.
LEAF_SENTINEL = MAX_BINS - 1
# Rows per histogram batch, large enough to amortize loading each tree's counts.
TILE_ROWS = 131_072
# Rows per scoring batch, small enough to fit in the CPU cache.
SCORING_ROWS = 32_768
# Up to this depth, per-node row bitsets are cheaper than per-row traversal.
BIT_SET_LEVELS = 7

DRAW_BITS = 16
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(10)])
POISSON_LOOKUP = _POISSON_CDF.searchsorted(
    (np.arange(2**DRAW_BITS) + 0.5) / 2**DRAW_BITS
).astype("u1")
# Rows with a lookup index below this have bootstrap weight 0 (out of bag).
FIRST_NONZERO_POISSON_INDEX = int(POISSON_LOOKUP.searchsorted(1))

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Nodes(NamedTuple):
    """Forest nodes as parallel arrays, sorted by depth and then by tree, with the roots first.

    A row goes to ``child`` if the bin of its ``feature`` is at most ``cut``, else to ``child + 1``.
    A leaf points to itself and has ``cut`` set to ``LEAF_SENTINEL``. ``gain`` is the split's
    impurity decrease.
    """

    tree: np.ndarray
    depth: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    up_share: np.ndarray
    gain: np.ndarray


class Route:
    """Precomputed traversal plan for one tree, reused across batches.

    A row's position (``places``) is an index into the nodes of the current level. ``upper`` maps
    positions to node ids after the bitset levels, and ``reached`` does so after the last level.
    Leaves drop their bitsets; ``held`` lists the positions in ``upper`` that still have one.
    """

    def __init__(self, nodes: Nodes, tree: int, n_features: int):
        node_ids = np.array([tree])
        self.bit_sets = []
        self.steps = []
        self.held = np.array([0])
        for _ in range(min(nodes.depth[-1], BIT_SET_LEVELS)):
            cut = nodes.cut[node_ids]
            child = nodes.child[node_ids]
            is_split = cut[self.held] != LEAF_SENTINEL
            places = self.held[is_split]
            mask_indices = cut[places] * n_features + nodes.feature[node_ids[places]]
            self.bit_sets.append(
                (None if is_split.all() else np.flatnonzero(is_split), mask_indices)
            )
            self.held = np.concatenate([places, places + len(node_ids)])
            node_ids = np.concatenate([child, child + (cut != LEAF_SENTINEL)])
        self.upper = node_ids
        for _ in range(BIT_SET_LEVELS, nodes.depth[-1]):
            cut = nodes.cut[node_ids]
            child = nodes.child[node_ids]
            next_node_ids = np.union1d(child, child + (cut != LEAF_SENTINEL))
            # Adding a bin above the cut carries into the position bits, selecting the right child.
            jump_table = (
                next_node_ids.searchsorted(child) << BIN_BITS | LEAF_SENTINEL - cut
            )
            self.steps.append((nodes.feature[node_ids], jump_table))
            node_ids = next_node_ids
        self.reached = node_ids


class BinnedBatch:
    """Binned rows with precomputed bitsets for traversing trees whose cuts are below ``n_cuts``."""

    def __init__(self, bins: np.ndarray, n_cuts: int):
        self.n_rows = len(bins)
        self.columns = np.pad(bins, [(0, -len(bins) % 64), (0, 0)]).T.copy()
        split_masks = [
            np.packbits(self.columns > cut, axis=1) for cut in range(max(n_cuts, 1))
        ]
        self.above = np.concatenate(split_masks).view(np.uint64)
        self.members = np.empty((2**BIT_SET_LEVELS, self.above.shape[1]), np.uint64)

    def enter(self, route: Route) -> np.ndarray:
        """Traverse the bitset levels and return each row's position in ``route.upper``."""
        places = np.zeros(self.n_rows, np.uint8)
        self.members[0] = ~np.uint64(0)
        for level, (split_indices, mask_indices) in enumerate(route.bit_sets):
            width = len(mask_indices)
            left = self.members[:width]
            right = self.members[width : 2 * width]
            if split_indices is not None:
                left[:] = self.members[split_indices]
            self.above.take(mask_indices, axis=0, out=right, mode="clip")
            right &= left
            left ^= right
            places += self.is_at(slice(width, 2 * width)).view(np.uint8) * np.uint8(
                2**level
            )
        return places

    def is_at(self, places: np.ndarray | slice) -> np.ndarray:
        """Return a mask of the rows at any of the given ``held`` entries of the latest route."""
        union = np.bitwise_or.reduce(self.members[places])
        return np.unpackbits(union.view(np.uint8), count=self.n_rows).view(bool)

    def descend(self, route: Route, rows: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Advance ``rows`` from positions in ``route.upper`` to positions in ``route.reached``."""
        places = places.astype(np.intp)
        for features, jump_table in route.steps:
            bins = _gather_feature_values(self.columns, features, rows, places)
            places = _gather(jump_table, places)
            places += bins
            places >>= BIN_BITS
        return places


class Scorer:
    """Scores binned rows using traversal plans built once per task."""

    def __init__(self, nodes: Nodes, n_features: int):
        routes = [
            Route(nodes, tree, n_features)
            for tree in range(nodes.depth.searchsorted(1))
        ]
        self.trees = [(route, nodes.up_share[route.reached]) for route in routes]
        self.n_cuts = _count_split_thresholds(nodes)

    def probability(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's class 1 leaf probability, averaged over all trees."""
        total = np.zeros(len(bins))
        for start in range(0, len(bins), SCORING_ROWS):
            batch = BinnedBatch(bins[start : start + SCORING_ROWS], self.n_cuts)
            rows = np.arange(batch.n_rows)
            votes = total[start : start + batch.n_rows]
            for route, leaf_probabilities in self.trees:
                votes += _gather(
                    leaf_probabilities, batch.descend(route, rows, batch.enter(route))
                )
        return total / len(self.trees)


def record_dtype(n_features: int) -> np.dtype:
    """Return the training record dtype: bootstrap row hash (``ticket``), label and feature bins."""
    return np.dtype([("ticket", "<u8"), ("label", "u1"), ("bins", "u1", (n_features,))])


def to_bins(
    columns: Sequence[np.ndarray], thresholds: Sequence[np.ndarray]
) -> np.ndarray:
    """Bin the feature columns. A value's bin is the number of its feature's thresholds below it."""
    pairs = zip(columns, thresholds, strict=True)
    return np.column_stack(
        [edges.searchsorted(column).astype(np.uint8) for column, edges in pairs]
    )


def lists_to_bins(rows: pa.ListArray, thresholds: Sequence[np.ndarray]) -> np.ndarray:
    """Apply ``to_bins`` to rows stored as lists of feature values. Nulls are treated as NaN."""
    values = rows.flatten().to_numpy(zero_copy_only=False)
    return to_bins(values.reshape(len(rows), len(thresholds)).T, thresholds)


def build_histograms(
    records: np.ndarray,
    nodes: Nodes,
    active_nodes: np.ndarray,
    candidates: np.ndarray,
    multipliers: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    """Count bootstrap samples by active node, candidate feature, class and bin.

    Uses a Poisson bootstrap in which each row's weight is derived from its hash and the tree's
    multiplier, so no per-row, per-tree state is kept between levels.
    """
    n_active, n_candidates = candidates.shape
    (n_features,), n_cuts = records.dtype["bins"].shape, _count_split_thresholds(nodes)
    # Rows that reach a leaf in the bitset levels are dropped; deeper leaves use a dummy slot.
    counts = np.zeros((n_candidates, n_active + 1, 2, n_bins), np.uint32)
    slot = np.full(len(nodes.tree), n_active)
    node_features = np.zeros((n_candidates, len(nodes.tree)), np.intp)
    slot[active_nodes], node_features[:, active_nodes] = (
        np.arange(n_active),
        candidates.T,
    )

    trees = []
    for tree in np.unique(nodes.tree[active_nodes]):
        route = Route(nodes, tree, n_features)
        node_ids = route.upper[route.held]
        active_bitsets = np.flatnonzero(
            (nodes.cut[node_ids] != LEAF_SENTINEL) | (slot[node_ids] != n_active)
        )
        slot_offsets = (slot[route.reached] * 2 * n_bins).astype(
            np.min_scalar_type(counts.size)
        )
        trees.append(
            (
                multipliers[tree],
                route,
                active_bitsets,
                slot_offsets,
                node_features[:, route.reached],
            )
        )

    for start in range(0, len(records), TILE_ROWS):
        chunk = records[start : start + TILE_ROWS]
        batch = BinnedBatch(chunk["bins"], n_cuts)
        row_hashes = chunk["ticket"].copy()
        # Flattened (class, bin) index into a node's histogram, for each feature and row.
        cells = batch.columns[:, : len(chunk)] + chunk["label"].astype(
            np.uint16
        ) * np.uint16(n_bins)
        cells = cells.astype(np.min_scalar_type(2 * n_bins - 1))
        for multiplier, route, active_bitsets, slot_offsets, tree_candidates in trees:
            poisson_indices = _poisson_indices(row_hashes, multiplier)
            places = batch.enter(route)
            row_mask = poisson_indices >= FIRST_NONZERO_POISSON_INDEX
            if len(active_bitsets) < len(route.upper):
                row_mask &= batch.is_at(active_bitsets)
            rows = np.flatnonzero(row_mask)
            weights = _gather(POISSON_LOOKUP, _gather(poisson_indices, rows)).astype(
                counts.dtype
            )
            if len(slot_offsets) == 1:
                # At the root all rows share the candidate features, so skip the per-row lookup.
                for histogram, feature in zip(counts, tree_candidates[:, 0]):
                    indices = _gather(cells[feature], rows).astype(np.intp)
                    np.add.at(histogram.ravel()[slot_offsets[0] :], indices, weights)
                continue
            places = batch.descend(route, rows, _gather(places, rows))
            offsets = _gather(slot_offsets, places)
            for histogram, features in zip(counts, tree_candidates):
                indices = offsets + _gather_feature_values(
                    cells, features, rows, places
                )
                np.add.at(histogram.ravel(), indices.astype(np.intp), weights)
    return counts.swapaxes(0, 1)[:-1]


def find_best_splits(
    counts: np.ndarray, weights: np.ndarray, min_leaf_rows: int
) -> list[np.ndarray]:
    """Find the split with the largest weighted Gini impurity decrease for each node.

    ``counts`` is the output of ``build_histograms``. Returns the candidate feature index, the cut,
    the gain (0 if there is no useful split), and the class 0 and class 1 sample counts of the left
    child followed by those of the right child.
    """
    left = counts.cumsum(axis=3)
    right = left[..., -1:] - left
    (left_neg, left_pos), (right_neg, right_pos) = (
        (side[:, :, 0] * weights[0], side[:, :, 1] * weights[1])
        for side in (left, right)
    )
    left_total = left_neg + left_pos
    right_total = right_neg + right_pos
    is_valid = np.minimum(left.sum(axis=2), right.sum(axis=2)) >= max(min_leaf_rows, 1)
    cross_diff = (
        1.0 * left[:, :, 1] * right[:, :, 0] - 1.0 * left[:, :, 0] * right[:, :, 1]
    )
    denominator = np.where(
        is_valid, left_total * right_total * (left_total + right_total), np.inf
    )
    gain = 2 * (cross_diff * weights.prod()) ** 2 / denominator
    node = np.arange(len(counts))
    candidate, cut = np.divmod(
        gain.reshape(len(counts), -1).argmax(axis=1), counts.shape[3]
    )
    child_counts = [
        side[node, candidate, label, cut] for side in (left, right) for label in (0, 1)
    ]
    return [candidate, cut, gain[node, candidate, cut], *child_counts]


def _poisson_indices(row_hashes: np.ndarray, multiplier: np.uint64) -> np.ndarray:
    """Return each row's ``POISSON_LOOKUP`` index for one tree, using multiply-shift hashing."""
    products = (row_hashes * multiplier).astype("<u8", copy=False)
    return (
        products.view(f"<u{DRAW_BITS // 8}").reshape(len(row_hashes), -1)[:, -1].copy()
    )


def _gather_feature_values(
    columns: np.ndarray, features: np.ndarray, rows: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Return each row's value for its node's feature: ``columns[features[places], rows]``."""
    flat_indices = _gather(features * columns.shape[1], places)
    flat_indices += rows
    return _gather(columns, flat_indices)


def _count_split_thresholds(nodes: Nodes) -> int:
    return int(nodes.cut.max(where=nodes.cut != LEAF_SENTINEL, initial=-1)) + 1


def _gather(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Call ``take`` in its fastest mode. The indices in ``places`` must be in bounds."""
    return values.take(places, mode="wrap")
