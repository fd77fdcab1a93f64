"""Array representation of fitted tree ensembles, so one fit can be reused for many parameter sets.

A deep tree can be pruned to any smaller depth, and an ensemble can be truncated to fewer trees. Pruning
also supports a parameter that Spark ML lacks: the minimum number of rows required to split a node.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.core.blocks import Shared, as_matrix

_NODE_VISITS_PER_BATCH = 2**18


class Extent(NamedTuple):
    """The tree count and pruning limits to apply to a fitted ensemble."""

    trees: int
    max_depth: int
    min_split_rows: int


class Nodes(NamedTuple):
    """All nodes of an ensemble as parallel arrays.

    A leaf's children point to the leaf itself. ``boosting`` holds the tree weights, or None if not boosted.
    """

    roots: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    rows: np.ndarray
    decrease: np.ndarray
    boosting: np.ndarray | None

    def scores(self, features: np.ndarray, limit_sets: Sequence[Extent]) -> np.ndarray:
        """Return the probability of a bad loan for each row of ``features``, with one column per set of limits."""
        pruned_values = {
            pruning: self.value[self._stops(*pruning)]
            for pruning in {limits[1:] for limits in limit_sets}
        }
        batch_size = max(_NODE_VISITS_PER_BATCH // len(self.roots), 1)
        tree_weights = 1.0 if self.boosting is None else self.boosting
        batch_totals = []
        for start in range(0, len(features), batch_size):
            leaves = self.leaves(features[start : start + batch_size])
            cumulative_sums = {
                pruning: np.cumsum(values[leaves] * tree_weights, axis=1)
                for pruning, values in pruned_values.items()
            }
            batch_totals.append(
                np.column_stack(
                    [
                        cumulative_sums[limits[1:]][:, limits.trees - 1]
                        for limits in limit_sets
                    ]
                )
            )
        totals = np.concatenate(batch_totals)
        if self.boosting is None:
            return np.clip(totals / [limits.trees for limits in limit_sets], 0, 1)
        return (1 + np.tanh(totals)) / 2

    def importances(self, num_features: int, limits: Extent) -> list[float]:
        """Return each feature's normalised impurity decrease over the splits that remain after pruning."""
        left_child = self.children[:, 0]
        is_split = (left_child != np.arange(len(left_child))) & (
            self._stops(*limits[1:])[left_child] == left_child
        )
        totals = np.bincount(
            self.feature[is_split], self.decrease[is_split], num_features
        )
        return (totals / (totals.sum() or 1)).tolist()

    def leaves(self, features: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row in each tree."""
        flat_features = features.ravel()
        row_offsets = np.arange(len(features))[:, None] * features.shape[1]
        nodes = np.tile(self.roots, (len(features), 1))
        while True:
            goes_right = (
                flat_features[row_offsets + self.feature[nodes]] > self.threshold[nodes]
            )
            next_nodes = self.children.ravel()[2 * nodes + goes_right]
            if np.array_equal(next_nodes, nodes):
                return nodes
            nodes = next_nodes

    def _stops(self, max_depth: int, min_split_rows: int) -> np.ndarray:
        """Map each pruned node to the ancestor that becomes its leaf, and every other node to itself."""
        node_map = np.arange(len(self.value))
        level_nodes = self.roots
        depth = 0
        while len(
            level_nodes := level_nodes[self.children[level_nodes, 0] != level_nodes]
        ):
            collapsed_nodes = level_nodes[
                (node_map[level_nodes] != level_nodes)
                | (depth >= max_depth)
                | (self.rows[level_nodes] < min_split_rows)
            ]
            node_map[self.children[collapsed_nodes]] = node_map[collapsed_nodes, None]
            level_nodes = self.children[level_nodes].ravel()
            depth = depth + 1
        return node_map


def with_ensemble_scores(
    features_df: DataFrame, nodes: Nodes, limits: Extent
) -> DataFrame:
    """Add a ``score`` column by applying the ensemble, pruned to ``limits``, to each row's ``features``."""
    broadcast_nodes = Shared(features_df.sparkSession, nodes)

    def add_score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = broadcast_nodes.value.scores(
                as_matrix(batch["features"]), [limits]
            )
            yield batch.append_column("score", pa.array(scores[:, 0]))

    return features_df.mapInArrow(
        add_score, f"{features_df.schema.toDDL()}, score double"
    )


def read_nodes(
    spark: SparkSession, model_path: str, tree_weights: Sequence[float] | None = None
) -> Nodes:
    """Read the nodes of a saved Spark ML ensemble. They use less memory than the model itself."""
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    flattened_df = nodes_df.select(
        "treeID",
        "id",
        *aliased_columns(
            left="if(leftChild < 0, id, leftChild)",
            right="if(rightChild < 0, id, rightChild)",
            feature="greatest(split.featureIndex, 0)",
            threshold="coalesce(get(split.leftCategoriesOrThreshold, 0), 0D)",
            value="prediction",
            rows="rawCount",
            decrease="greatest(gain, 0D) * impurityStats[0]",
        ),
    )
    sorted_table = flattened_df.toArrow().sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    )
    _, node_ids, left_child, right_child, *node_attributes = (
        column.to_numpy() for column in sorted_table.columns
    )
    root_offsets = np.arange(len(node_ids)) - node_ids
    children = np.column_stack([left_child, right_child]) + root_offsets[:, None]
    return Nodes(
        np.flatnonzero(node_ids == 0),
        children,
        *node_attributes,
        None if tree_weights is None else np.array(tree_weights),
    )
