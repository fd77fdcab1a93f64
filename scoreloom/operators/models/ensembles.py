"""Histogram-based random forests and gradient-boosted trees for large training sets.

The models match Spark ML's: regression trees on 32 bins. Random forests use a Poisson bootstrap and sample
sqrt(number of features) candidates per node; boosting fits the gradient of the log loss. Unlike in Spark ML,
rows are stored in blocks with one byte per value instead of one object per row. Each tree level takes one scan:
tasks compute histograms by node, feature and bin, and a shuffle merges them. Sampling is keyed on the row id and
the histograms hold integers, so results are independent of partitioning.

A tree is a ``_NODE_DTYPE`` array in binary heap layout: the root is at 1, and the children of ``p`` are at ``2p``
and ``2p + 1``. A leaf routes its rows and copies its value to left placeholder nodes, whose ``rows`` is zero.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Row

from scoreloom.functions.draws import random_bits
from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.core.blocks import as_matrix, iter_blocks
from scoreloom.operators.models.nodes import Nodes
from scoreloom.operators.models.splitting import MAX_BINS, binned
from scoreloom.operators.models.training_set import TrainingSet, class_weights
from scoreloom.sources.workspace import checkpoint

MAX_TASK_ROWS = 2_000_000

_NODE_DTYPE = np.dtype(
    [("feature", "i4"), ("cut", "u1"), ("rows", "i8"), ("value", "f8"), ("gain", "f8")]
)
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_TREES_PER_CHECKPOINT = 25

# Number of top tree levels with few enough nodes for the column-wise traversal in ``_get_leaf_positions``.
_MAX_COLUMNWISE_LEVELS = 5

# Within a block, the row count and the residual sum are packed into one int64. Each residual is between -4 and 4.
_BLOCK_ROWS = 2**16
_COUNT_BITS = 17
_RESIDUAL_UNIT = 2.0**-26

Block = dict[str, np.ndarray]
Thresholds = Mapping[int, np.ndarray]


def _blocks(training: TrainingSet, thresholds: Thresholds) -> RDD:
    """Return an RDD of ``(fold, block)`` pairs, where each block holds rows outside that fold.

    A block contains a random ``key``, the ``target`` and feature-major ``bins``. Rows are shuffled and
    binned once, then reused by all ensembles with the same thresholds.
    """
    parallelism = training.rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(
        training.partitions,
        parallelism
        * math.ceil(sum(training.sizes.values()) / (parallelism * MAX_TASK_ROWS)),
    )

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_size = _BLOCK_ROWS // 8
        chunks = (
            batch.slice(start, chunk_size)
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        )
        for rows in iter_blocks(chunks, _BLOCK_ROWS - chunk_size):
            for fold, fold_thresholds in thresholds.items():
                if len(train_rows := rows.filter(rows["fold"].to_numpy() != fold)):
                    block = {
                        "key": train_rows["key"].to_numpy().astype(np.uint32),
                        "target": train_rows["target"].to_numpy().astype(np.int8),
                        "bins": binned(
                            as_matrix(train_rows["features"]), fold_thresholds
                        ).T,
                    }
                    yield pa.record_batch(
                        {"fold": [fold]}
                        | {name: [array.tobytes()] for name, array in block.items()}
                    )

    def deserialize_block(row: Row) -> tuple[int, Block]:
        key = np.frombuffer(row.key, np.uint32)
        target = np.frombuffer(row.target, np.int8)
        return row.fold, {
            "key": key,
            "target": target,
            "bins": np.frombuffer(row.bins, np.uint8).reshape(-1, len(key)),
        }

    keyed_df = training.rows.select(
        "target",
        "fold",
        "features",
        *aliased_columns(key=random_bits("row_id", "bag", training.seed)),
    )
    blocks_df = keyed_df.repartition(num_partitions, "key").mapInArrow(
        serialize_blocks, "fold bigint, key binary, target binary, bins binary"
    )
    cache_key = (
        "blocks",
        *(
            (fold, fold_thresholds.tobytes())
            for fold, fold_thresholds in thresholds.items()
        ),
    )
    return training.once(cache_key, partial(checkpoint, blocks_df)).rdd.map(
        deserialize_block
    )


def _draw_uniform_uint32(key: np.ndarray, tree_no: int) -> np.ndarray:
    """Hash each row key with the tree number to get a uniformly distributed uint32."""
    bits = key + np.uint32(tree_no * 0x9E3779B9 % 2**32)
    bits = (bits ^ (bits >> 16)) * np.uint32(0x7FEB352D)
    bits = (bits ^ (bits >> 15)) * np.uint32(0x846CA68B)
    return bits ^ (bits >> 16)


def draw_bootstrap_counts(key: np.ndarray, tree_no: int) -> np.ndarray:
    """Return each row's Poisson(1) bootstrap count for one tree of a random forest."""
    draws = _draw_uniform_uint32(key, tree_no)
    counts = np.zeros(len(key), np.uint8)
    for cumulative_prob in np.cumsum(
        [math.exp(-1) / math.factorial(k) for k in range(12)]
    ):
        counts += draws >= int(cumulative_prob * 2**32)
    return counts


def _create_leaves(num_nodes: int) -> np.ndarray:
    nodes = np.zeros(num_nodes, _NODE_DTYPE)
    nodes["cut"] = MAX_BINS
    return nodes


def _split_last_level(
    tree: np.ndarray,
    histograms: np.ndarray,
    features: np.ndarray,
    compute_stats: Callable,
    min_leaf_rows: int,
) -> np.ndarray:
    """Return the tree grown by one level, choosing the splits with the largest variance reduction.

    Each child must have at least ``min_leaf_rows`` rows. ``histograms`` is indexed by statistic, node, candidate
    feature (from ``features``) and bin. ``compute_stats`` converts the statistics to row count, weight and mean.
    """
    tree, num_nodes = np.concatenate([tree, _create_leaves(len(tree))]), len(tree) // 2
    parents = tree[num_nodes : 2 * num_nodes]
    children = tree[2 * num_nodes :].reshape(num_nodes, 2).T
    left_sums = histograms.cumsum(axis=3, dtype=np.int64)
    with np.errstate(invalid="ignore"):
        row_counts, weight, mean = compute_stats(
            *np.stack([left_sums, left_sums[..., -1:] - left_sums], axis=1).reshape(
                2, 2, num_nodes, -1
            )
        )
        gains = np.where(
            row_counts.min(axis=0) >= min_leaf_rows,
            weight.prod(0) / weight.sum(0) * (mean[0] - mean[1]) ** 2,
            0,
        )
    if num_nodes == 1:
        parents["rows"], parents["value"] = row_counts[0, 0, -1], np.nan_to_num(
            mean[0, 0, -1]
        )
    node_idx = np.flatnonzero((gains.max(axis=1) > 0) & (parents["rows"] > 0))
    best_split = gains.argmax(axis=1)[node_idx]
    parents["feature"][node_idx], parents["cut"][node_idx] = (
        features[node_idx, best_split // MAX_BINS],
        best_split % MAX_BINS,
    )
    parents["gain"][node_idx], children["value"] = (
        gains[node_idx, best_split],
        parents["value"],
    )
    children["rows"][:, node_idx], children["value"][:, node_idx] = (
        row_counts[:, node_idx, best_split],
        mean[:, node_idx, best_split],
    )
    return tree


def _trees_to_nodes(
    trees: Sequence[np.ndarray], thresholds: np.ndarray, boosting: np.ndarray | None
) -> Nodes:
    """Convert equal-length tree arrays to ``Nodes`` for scoring."""
    nodes = np.concatenate(trees)
    position = np.tile(np.arange(len(trees[0])), len(trees))
    node_idx = np.flatnonzero((nodes["rows"] > 0) | (position == 1))
    feature, split_bin, row_counts, value, gain = (
        nodes[name][node_idx] for name in _NODE_DTYPE.names
    )
    left_child = np.searchsorted(node_idx, node_idx + position[node_idx])
    children = np.where(
        (split_bin < MAX_BINS)[:, None],
        left_child[:, None] + [0, 1],
        np.arange(len(node_idx))[:, None],
    )
    roots = np.flatnonzero(position[node_idx] == 1)
    return Nodes(
        roots,
        children,
        feature,
        thresholds[feature, split_bin % MAX_BINS],
        value,
        row_counts,
        gain,
        boosting,
    )


def _sample_candidate_features(
    seed: int, tree_no: int, nodes: int, width: int
) -> np.ndarray:
    """Sample the candidate split features for each node in a level."""
    draws = np.random.default_rng([seed % 2**64, tree_no, nodes]).random((nodes, width))
    return draws.argsort(axis=1)[:, : math.ceil(math.sqrt(width))]


def _compute_bootstrap_histograms(
    blocks: Sequence[Block], tree: np.ndarray, tree_no: int, features: np.ndarray
) -> np.ndarray:
    """Count a tree's bootstrap rows by target, last-level node, candidate feature and bin."""
    num_nodes = len(features)
    split_bin = tree["cut"].copy()
    top_levels = tree[: 2 << _MAX_COLUMNWISE_LEVELS]
    histograms = np.zeros((features.shape[1], 2 * num_nodes * MAX_BINS))
    for block in blocks:
        bootstrap_counts = draw_bootstrap_counts(block["key"], tree_no)
        flat_bins = block["bins"].ravel()
        row_idx = np.flatnonzero(bootstrap_counts > 0)
        feature_offsets = tree["feature"].astype(int) * len(bootstrap_counts)
        node_idx = (
            _get_leaf_positions(top_levels, block["bins"]).take(row_idx).astype(int)
        )
        weights = bootstrap_counts.take(row_idx).astype(float)
        for _ in range(_MAX_COLUMNWISE_LEVELS, num_nodes.bit_length() - 1):
            node_idx = 2 * node_idx + (
                flat_bins.take(feature_offsets.take(node_idx) + row_idx)
                > split_bin.take(node_idx)
            )
        node_idx -= num_nodes
        histogram_offsets = (
            block["target"].take(row_idx).astype(int) * num_nodes + node_idx
        ) * MAX_BINS
        for histogram, feature_offsets in zip(
            histograms, features.T * len(bootstrap_counts)
        ):
            histogram += np.bincount(
                histogram_offsets
                + flat_bins.take(feature_offsets.take(node_idx) + row_idx),
                weights,
                len(histogram),
            )
    return (
        histograms.reshape(-1, 2, num_nodes, MAX_BINS)
        .transpose(1, 2, 0, 3)
        .astype(np.min_scalar_type(int(histograms.max())))
    )


def _grow_forest(
    blocks: RDD, width: int, weights: tuple[float, float], params: Mapping, seed: int
) -> list[np.ndarray]:
    def compute_stats(good_counts: np.ndarray, bad_counts: np.ndarray) -> tuple:
        weight = good_counts * weights[0] + bad_counts * weights[1]
        return good_counts + bad_counts, weight, bad_counts * weights[1] / weight

    def compute_histograms(
        trees: Sequence[np.ndarray], partition: Iterable[Block]
    ) -> Iterator[tuple]:
        partition_blocks = list(partition)
        for tree_no, tree in enumerate(trees):
            yield tree_no, _compute_bootstrap_histograms(
                partition_blocks,
                tree,
                tree_no,
                _sample_candidate_features(seed, tree_no, len(tree) // 2, width),
            )

    def grow_level(trees: Sequence[np.ndarray], tree_histograms: tuple) -> tuple:
        tree_no, histograms = tree_histograms
        features = _sample_candidate_features(seed, tree_no, histograms.shape[1], width)
        return tree_no, _split_last_level(
            trees[tree_no], histograms, features, compute_stats, params["min_leaf_rows"]
        )

    trees = [_create_leaves(2)] * params["trees"]
    for _ in range(params["max_depth"]):
        histograms_rdd = blocks.mapPartitions(
            partial(compute_histograms, trees)
        ).reduceByKey(partial(np.add, dtype=np.int64))
        updated_trees = histograms_rdd.map(partial(grow_level, trees)).collectAsMap()
        trees = [updated_trees[tree_no] for tree_no in range(len(trees))]
    # Normalise the gains so that every tree contributes equally to the feature importances.
    for tree in trees:
        tree["gain"] /= tree["gain"].sum() or 1
    return trees


def grow_forests(
    training: TrainingSet, params: Mapping, thresholds: Thresholds
) -> dict[int, Nodes]:
    """Fit a random forest for each fold in ``thresholds``, on the rows outside that fold.

    Splits are chosen on the executors that aggregate the histograms.
    """
    blocks = _blocks(training, thresholds).persist(_STORAGE_LEVEL)

    def fit_fold(fold: int) -> Nodes:
        class_counts = (
            training.sizes_without(fold) if fold in training.folds else training.sizes
        )
        fold_blocks = blocks.filter(lambda pair: pair[0] == fold).values()
        trees = _grow_forest(
            fold_blocks,
            training.width,
            class_weights(class_counts, params["class_weight"]),
            params,
            training.seed,
        )
        return _trees_to_nodes(trees, thresholds[fold], None)

    try:
        return {fold: fit_fold(fold) for fold in thresholds}
    finally:
        blocks.unpersist()


def _get_leaf_positions(tree: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return each row's node position in the last level of the tree.

    With few nodes, comparing whole columns is faster than per-row lookups.
    """
    position = np.ones(bins.shape[1], np.min_scalar_type(len(tree) - 1))
    feature = tree["feature"].tolist()
    split_bin = tree["cut"].tolist()
    for level in range(len(tree).bit_length() - 2):
        goes_right = np.zeros(len(position), bool)
        for node in range(2**level, 2 ** (level + 1)):
            goes_right |= (position == node) & (bins[feature[node]] > split_bin[node])
        position = 2 * position + goes_right
    return position


def _update_residuals(
    tree_no: int, share: float, last: Mapping, weight: float, pair: tuple
) -> tuple[int, Block]:
    """Prepare a block for the next boosting iteration.

    Add the predictions of the ``last`` tree to ``margin``, then recompute ``residual`` and the subsample mask ``drawn``.
    """
    fold, block = pair
    margin = np.zeros(len(block["key"]))
    residual = 2.0 * block["target"] - 1
    if tree_no:
        margin = block["margin"] + (weight * last[fold]["value"]).take(
            _get_leaf_positions(last[fold], block["bins"])
        )
        residual = 2 * (residual - np.tanh(margin))
    fixed_point_residual = np.rint(residual / _RESIDUAL_UNIT).astype(np.int32)
    return fold, block | {
        "margin": margin,
        "residual": fixed_point_residual,
        "drawn": _draw_uniform_uint32(block["key"], tree_no) < share * 2**32,
    }


def _get_smaller_siblings(tree: np.ndarray) -> np.ndarray:
    """Return the position of the node with fewer rows in each last-level sibling pair.

    The other sibling's histogram is derived by subtraction from the parent's.
    """
    if len(tree) == 2:
        return np.ones(1, int)
    left = np.arange(len(tree) // 2, len(tree), 2)
    return left + (tree["rows"][left + 1] <= tree["rows"][left])


def _compute_residual_histograms(trees: Mapping, pair: tuple) -> tuple[int, np.ndarray]:
    """Compute the count and residual sum of a block's sampled rows by smaller sibling, feature and bin."""
    fold, block = pair
    position = _get_leaf_positions(trees[fold], block["bins"])
    smaller_siblings = _get_smaller_siblings(trees[fold])
    row_idx = np.flatnonzero(
        block["drawn"]
        & (position == smaller_siblings.astype(position.dtype)[:, None]).any(axis=0)
    )
    packed_stats = (block["residual"].take(row_idx).astype(np.int64) << _COUNT_BITS) + 1
    histogram_offsets = (position.take(row_idx) // 2 - len(trees[fold]) // 4).astype(
        int
    ) * MAX_BINS**2
    bins, histograms = block["bins"], []
    # Build a joint histogram for each pair of features to halve the number of additions.
    for feature in range(0, len(bins), 2):
        first_bins = bins[feature].take(row_idx)
        second_bins = bins[min(feature + 1, len(bins) - 1)].take(row_idx)
        joint_histogram = np.zeros(
            (len(smaller_siblings), MAX_BINS, MAX_BINS), np.int64
        )
        np.add.at(
            joint_histogram.ravel(),
            histogram_offsets + (first_bins * np.uint16(MAX_BINS) + second_bins),
            packed_stats,
        )
        histograms += [joint_histogram.sum(axis=2), joint_histogram.sum(axis=1)]
    packed_histograms = np.stack(histograms[: len(bins)], axis=1)
    return fold, np.stack(
        [packed_histograms & (2**_COUNT_BITS - 1), packed_histograms >> _COUNT_BITS]
    )


def _fit_residual_trees(
    blocks: RDD, folds: Sequence[int], max_depth: int
) -> dict[int, np.ndarray]:
    def compute_stats(row_counts: np.ndarray, residual_sums: np.ndarray) -> tuple:
        return (
            row_counts,
            row_counts.astype(float),
            residual_sums / row_counts * _RESIDUAL_UNIT,
        )

    trees = dict.fromkeys(folds, _create_leaves(2))
    parent_histograms = {}
    for level in range(max_depth):
        histograms_rdd = blocks.map(
            partial(_compute_residual_histograms, trees)
        ).reduceByKey(np.add, len(folds))
        for fold, histograms in histograms_rdd.collect():
            if level:
                sibling_histograms = histograms
                histograms = (parent_histograms[fold] - histograms).repeat(2, axis=1)
                histograms[:, _get_smaller_siblings(trees[fold]) - 2**level] = (
                    sibling_histograms
                )
            parent_histograms[fold] = histograms
            trees[fold] = _split_last_level(
                trees[fold],
                histograms,
                np.indices(histograms.shape[1:3])[1],
                compute_stats,
                1,
            )
    return trees


def grow_boosted(
    training: TrainingSet, params: Mapping, thresholds: Thresholds
) -> dict[int, Nodes]:
    """Fit gradient-boosted trees for each fold in ``thresholds``, on the rows outside that fold.

    All folds are trained in the same scans.
    """
    tree_weights = np.array([1.0] + [params["learning_rate"]] * (params["trees"] - 1))
    previous_blocks = blocks = _blocks(training, thresholds)
    latest_trees, trees_by_iteration = {}, []
    try:
        for tree_no in range(params["trees"]):
            update_block = partial(
                _update_residuals,
                tree_no,
                params["subsample"],
                latest_trees,
                tree_weights[tree_no - 1],
            )
            previous_blocks, blocks = blocks, blocks.map(update_block).persist(
                _STORAGE_LEVEL
            )
            if tree_no and tree_no % _TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            latest_trees = _fit_residual_trees(
                blocks, list(thresholds), params["max_depth"]
            )
            trees_by_iteration.append(latest_trees)
            previous_blocks.unpersist()
    finally:
        previous_blocks.unpersist()
        blocks.unpersist()
    return {
        fold: _trees_to_nodes(
            [trees[fold] for trees in trees_by_iteration],
            thresholds[fold],
            tree_weights,
        )
        for fold in thresholds
    }
