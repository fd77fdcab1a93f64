"""Decision tree node splitting based on class counts per feature and bin.

A tree is a ``NODE_DTYPE`` array sorted by position. The root is 1, and the children of ``p`` are ``2p`` and ``2p + 1``.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from scoreloom.operators.core.tallies import TallyResult, Tally
from scoreloom.operators.models.nodes import Nodes

MAX_BINS = 32
NODES_PER_BATCH = 1024

_ROWS_PER_BATCH = 2**14

# Sentinel feature indices: OPEN nodes have not been evaluated for a split yet, and LEAF nodes are final.
OPEN, LEAF = -2, -1

NODE_DTYPE = np.dtype(
    {
        "names": ["position", "good", "bad", "feature", "cut", "value", "gain"],
        "formats": [*"qqqqqdd"],
    }
)


class TreeParams(NamedTuple):
    criterion: str
    class_weights: tuple[float, float]
    min_leaf_rows: int
    min_split_rows: int
    max_depth: int

    def impurity(self, good: np.ndarray, bad: np.ndarray) -> np.ndarray:
        """Return the impurity of the given class counts, multiplied by their total weight."""
        good, bad = good * self.class_weights[0], bad * self.class_weights[1]
        if self.criterion == "gini":
            return 2 * good * bad / (good + bad)
        return -sum(
            weight * np.log2(np.where(weight > 0, weight / (good + bad), 1))
            for weight in (good, bad)
        )


def find_split_candidates(tally: Tally) -> TallyResult:
    """Find ``MAX_BINS - 1`` ascending thresholds between a feature's values, with repeats if cardinality is low."""
    num_buckets = len(tally.rows)
    split_idx = np.arange(MAX_BINS - 1)
    needs_refinement = True
    if num_buckets > MAX_BINS:
        cumulative_counts = tally.rows.cumsum()
        split_idx = np.searchsorted(
            cumulative_counts,
            (split_idx + 1) * cumulative_counts[-1] // MAX_BINS,
            side="right",
        )
        needs_refinement = np.isin(np.arange(num_buckets), split_idx)
    lower_idx = np.clip(split_idx, 0, max(num_buckets - 2, 0))
    return TallyResult(
        tally.high[lower_idx] / 2
        + tally.low[np.minimum(lower_idx + 1, num_buckets - 1)] / 2,
        needs_refinement,
    )


def binned(features: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return each value's bin index: the number of its feature's thresholds that are below it.

    With so few thresholds, vectorised comparisons on batches that fit the CPU cache are faster than a search per value.
    """
    bins = np.empty(features.shape, np.uint8)
    for start in range(0, len(features), _ROWS_PER_BATCH):
        batch = slice(start, start + _ROWS_PER_BATCH)
        for column_bins, column, edges in zip(
            bins[batch].T, np.ascontiguousarray(features[batch].T), thresholds
        ):
            column_bins[:] = len(edges) - (column <= edges[:, None]).view(np.uint8).sum(
                axis=0, dtype=np.uint8
            )
    return bins


def create_nodes(
    positions: Sequence[int],
    good_counts: Sequence[int],
    bad_counts: Sequence[int],
    params: TreeParams,
) -> np.ndarray:
    nodes = np.zeros(len(positions), NODE_DTYPE)
    nodes["position"], nodes["good"], nodes["bad"] = positions, good_counts, bad_counts
    good_weight = nodes["good"] * params.class_weights[0]
    bad_weight = nodes["bad"] * params.class_weights[1]
    has_enough_rows = nodes["good"] + nodes["bad"] >= max(
        params.min_split_rows, 2 * params.min_leaf_rows
    )
    is_open = (
        has_enough_rows
        & (good_weight * bad_weight > 0)
        & (nodes["position"] < 2**params.max_depth)
    )
    nodes["feature"], nodes["value"] = np.where(is_open, OPEN, LEAF), bad_weight / (
        good_weight + bad_weight
    )
    return nodes


def merge_tree_nodes(node_arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Merge node arrays into one tree, deduplicating by position and preferring evaluated nodes over open ones."""
    nodes = np.concatenate(node_arrays)
    nodes = nodes[np.lexsort((-nodes["feature"], nodes["position"]))]
    return nodes[np.diff(nodes["position"], prepend=0) > 0]


def tree_to_nodes(tree: np.ndarray) -> Nodes:
    """Convert a tree to ``Nodes`` for scoring binned features."""
    left = np.searchsorted(tree["position"], 2 * tree["position"])
    children = np.where(
        (tree["feature"] >= 0)[:, None],
        left[:, None] + [0, 1],
        np.arange(len(tree))[:, None],
    )
    feature = np.maximum(tree["feature"], 0)
    row_counts = tree["good"] + tree["bad"]
    return Nodes(
        np.zeros(1, int),
        children,
        feature,
        tree["cut"].copy(),
        tree["value"],
        row_counts,
        tree["gain"],
        None,
    )


def compute_class_histograms(
    node_idx: np.ndarray, target: np.ndarray, bins: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Count rows by target, node, feature and bin."""
    shape = 2, num_nodes, bins.shape[1], MAX_BINS
    offsets = (target.astype(int) * num_nodes + node_idx) * (shape[2] * MAX_BINS)
    flat_idx = offsets[:, None] + np.arange(shape[2]) * MAX_BINS + bins
    return np.bincount(flat_idx.ravel(), minlength=np.prod(shape)).reshape(shape)


def split(
    nodes: np.ndarray, counts: np.ndarray, params: TreeParams
) -> tuple[np.ndarray, np.ndarray]:
    """Give each open node its highest-gain split or mark it as a leaf. Return the updated nodes and their children."""
    good, bad = counts.cumsum(axis=3)
    left_count = good + bad
    total = (nodes["good"] + nodes["bad"])[:, None, None]
    is_valid = (
        (counts[0] + counts[1] > 0)
        & (left_count >= params.min_leaf_rows)
        & (left_count <= total - params.min_leaf_rows)
    )
    candidates = np.flatnonzero(is_valid)
    node_idx = candidates // is_valid[0].size
    good = good.ravel()
    bad = bad.ravel()
    parent_impurity = params.impurity(nodes["good"], nodes["bad"])
    right_impurity = params.impurity(
        nodes["good"][node_idx] - good[candidates],
        nodes["bad"][node_idx] - bad[candidates],
    )
    gains = np.zeros(is_valid.size)
    gains[candidates] = parent_impurity[node_idx] - (
        params.impurity(good[candidates], bad[candidates]) + right_impurity
    )

    split_idx = gains.reshape(len(nodes), -1).argmax(axis=1)
    best = np.arange(len(nodes)) * is_valid[0].size + split_idx
    has_gain = gains[best] > 1e-12 * parent_impurity
    nodes = nodes.copy()
    nodes["feature"], nodes["cut"], nodes["gain"] = (
        np.where(has_gain, split_idx // MAX_BINS, LEAF),
        split_idx % MAX_BINS,
        gains[best],
    )
    parents, best = nodes[has_gain], best[has_gain]
    child_fields = (
        (2 * parents["position"], 2 * parents["position"] + 1),
        (good[best], parents["good"] - good[best]),
        (bad[best], parents["bad"] - bad[best]),
    )
    return nodes, create_nodes(
        *(np.column_stack(pair).ravel() for pair in child_fields), params
    )


def grow_subtrees(
    top: np.ndarray, target: np.ndarray, bins: np.ndarray, params: TreeParams
) -> np.ndarray:
    """Grow full subtrees from the open nodes of ``top`` that the rows reach. The input must include all rows of those nodes."""
    root_idx, node_idx = np.unique(
        tree_to_nodes(top).leaves(bins)[:, 0], return_inverse=True
    )
    node_arrays = [top[:0]]
    pending = [(top[root_idx], node_idx, np.arange(len(target)))]
    while pending:
        nodes, node_idx, row_idx = pending.pop()
        for start in range(0, len(nodes), NODES_PER_BATCH):
            batch = nodes[start : start + NODES_PER_BATCH]
            in_batch = node_idx // NODES_PER_BATCH == start // NODES_PER_BATCH
            batch_rows = row_idx[in_batch]
            local_idx = node_idx[in_batch] - start
            batch, children = split(
                batch,
                compute_class_histograms(
                    local_idx, target[batch_rows], bins[batch_rows], len(batch)
                ),
                params,
            )
            node_arrays += [batch, children]
            child_pos = 2 * batch["position"][local_idx] + (
                bins[batch_rows, batch["feature"][local_idx]] > batch["cut"][local_idx]
            )
            children = children[children["feature"] == OPEN]
            is_active = np.isin(child_pos, children["position"])
            pending.append(
                (
                    children,
                    np.searchsorted(children["position"], child_pos[is_active]),
                    batch_rows[is_active],
                )
            )
    return merge_tree_nodes(node_arrays)
