"""K-d tree partitioning of the feature space into cells with similar row counts, used as neighbour join keys.

Splits are estimated from samples, as in Spark's range partitioning. They only affect how the work is
distributed: the join returns the same exact neighbours for any splits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.functions.draws import DEFAULT_SEED, random_fraction
from scoreloom.functions.sql import number
from scoreloom.operators.core.blocks import Shared, as_matrix

ROWS_PER_CELL = 2048
LEVELS_PER_PASS = 10

# Cap the broadcast size: the splits for 2^22 cells take 42 MB. Larger datasets get more rows per cell.
MAX_DEPTH = 22

_SAMPLES_PER_CELL = 48
_MIN_SAMPLES_TO_SPLIT = 16


class KDTree(NamedTuple):
    """A k-d tree with splits along ``axes``. The root is node 1, and the children of ``n`` are ``2n`` and ``2n + 1``."""

    axes: np.ndarray
    power: int
    cut_axis: np.ndarray
    cut_at: np.ndarray

    @property
    def depth(self) -> int:
        return len(self.cut_at).bit_length() - 1

    def locate(self, vectors: np.ndarray) -> np.ndarray:
        """Return the ID of the cell containing each vector."""
        coordinates = vectors @ self.axes
        row_idx = np.arange(len(vectors))
        node_ids = np.ones(len(vectors), np.int32)
        for _ in range(self.depth):
            node_ids = 2 * node_ids + (
                coordinates[row_idx, self.cut_axis[node_ids]] > self.cut_at[node_ids]
            )
        return node_ids

    def within(
        self, vectors: np.ndarray, radii: np.ndarray, beam_width: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return paired vector indices and IDs of the cells within each vector's radius, sorted by vector index.

        If ``beam_width`` is set, keep only that many nearest nodes per vector at each level.
        """
        coordinates = vectors @ self.axes
        tolerance = 1e-12 * np.abs(vectors).sum(axis=1)
        dist_bounds = (radii * (1 + 1e-9) + tolerance) ** self.power
        row_idx = np.arange(len(vectors))
        node_ids = np.ones(len(vectors), np.int32)
        axis_dists = np.zeros(coordinates.shape)
        for _ in range(self.depth):
            axis = self.cut_axis[node_ids]
            offset = coordinates[row_idx, axis] - self.cut_at[node_ids]
            near_child = 2 * node_ids + (offset > 0)
            far_axis_dists = axis_dists.copy()
            far_axis_dists[np.arange(len(row_idx)), axis] = np.abs(offset) ** self.power
            visit_far = np.isfinite(offset) & (
                far_axis_dists.sum(axis=1) <= dist_bounds[row_idx]
            )
            row_idx = np.concatenate([row_idx, row_idx[visit_far]])
            node_ids = np.concatenate([near_child, near_child[visit_far] ^ 1])
            axis_dists = np.concatenate([axis_dists, far_axis_dists[visit_far]])
            if beam_width:
                order = np.lexsort((axis_dists.sum(axis=1), row_idx))
                nearest = order[
                    np.arange(len(row_idx))
                    - np.searchsorted(row_idx[order], row_idx[order])
                    < beam_width
                ]
                row_idx = row_idx[nearest]
                node_ids = node_ids[nearest]
                axis_dists = axis_dists[nearest]
        order = np.argsort(row_idx, kind="stable")
        return row_idx[order], node_ids[order]


def _deduplicate_vectors(vectors: np.ndarray) -> np.ndarray:
    """Return the distinct vectors, sorted so the result does not depend on input order."""
    return np.unique(vectors, axis=0)


def _generate_median_splits(
    coordinates: np.ndarray, node_id: int, levels: int
) -> Iterator[tuple[int, int, float]]:
    """Recursively split a node's sample at the median of the axis with the greatest spread."""
    if levels == 0 or len(coordinates) < _MIN_SAMPLES_TO_SPLIT:
        return
    axis = int(
        np.abs(coordinates - np.median(coordinates, axis=0)).sum(axis=0).argmax()
    )
    sorted_values = np.sort(coordinates[:, axis])
    candidates = np.flatnonzero(np.diff(sorted_values))
    if len(candidates):
        threshold = float(
            sorted_values[
                candidates[np.abs(candidates + 1 - len(sorted_values) / 2).argmin()]
            ]
        )
        yield node_id, axis, threshold
        is_right = coordinates[:, axis] > threshold
        yield from _generate_median_splits(
            coordinates[~is_right], 2 * node_id, levels - 1
        )
        yield from _generate_median_splits(
            coordinates[is_right], 2 * node_id + 1, levels - 1
        )


def _extend_tree(tree: KDTree, levels: int, splits: np.ndarray) -> KDTree:
    padding = len(tree.cut_at) * (2**levels - 1)
    split_axes = np.pad(tree.cut_axis, (0, padding))
    thresholds = np.pad(tree.cut_at, (0, padding), constant_values=np.inf)
    node_ids = splits[:, 0].astype(int)
    split_axes[node_ids], thresholds[node_ids] = splits[:, 1], splits[:, 2]
    return tree._replace(cut_axis=split_axes, cut_at=thresholds)


def with_cell(points: DataFrame, broadcast_tree: Shared[KDTree]) -> DataFrame:
    """Add a ``cell`` column with the ID of the cell containing each row's ``features``."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "cell",
                pa.array(broadcast_tree.value.locate(as_matrix(batch["features"]))),
            )

    return points.mapInArrow(assign_cells, f"{points.schema.toDDL()}, cell int")


def _sample_points(points: DataFrame, num_rows: int, depth: int) -> DataFrame:
    """Sample about ``_SAMPLES_PER_CELL`` vectors per cell at ``depth``, deterministically by ``row_id``."""
    fraction = _SAMPLES_PER_CELL * 2**depth / num_rows
    return points.filter(
        f"{random_fraction('row_id', 'cells', DEFAULT_SEED)} < {number(fraction)}"
    ).select("features")


def _split_cells(points: DataFrame, num_rows: int, tree: KDTree, levels: int) -> KDTree:
    """Extend the tree by ``levels``, splitting the cells in parallel using a bounded-size sample of each."""
    axes = tree.axes

    def split_cell(sample: pa.Table) -> pa.Table:
        coordinates = _deduplicate_vectors(as_matrix(sample["features"])) @ axes
        splits = list(
            _generate_median_splits(coordinates, sample["cell"][0].as_py(), levels)
        )
        return pa.table({"cut": pa.array(splits, pa.list_(pa.float64()))})

    sample_df = with_cell(
        _sample_points(points, num_rows, tree.depth + levels).distinct(),
        Shared(points.sparkSession, tree),
    )
    splits = (
        sample_df.groupBy("cell")
        .applyInArrow(split_cell, "cut array<double>")
        .toArrow()["cut"]
    )
    return _extend_tree(
        tree, levels, as_matrix(splits) if len(splits) else np.empty((0, 3))
    )


def build_kd_tree(
    points: DataFrame,
    power: int,
    rows_per_cell: int = ROWS_PER_CELL,
    levels_per_pass: int = LEVELS_PER_PASS,
) -> KDTree | None:
    """Build a k-d tree over ``points``, or return None if the input is empty.

    ``power`` is 2 for Euclidean and 1 for Manhattan distance. Euclidean distance is rotation-invariant,
    so its splits use the principal axes, which works much better for correlated features.
    """
    num_rows, num_features = points.selectExpr(
        "count(*)", "max(array_size(features))"
    ).first()
    if not num_rows:
        return None
    tree = KDTree(
        np.eye(num_features), power, np.zeros(1, np.int16), np.full(1, np.inf)
    )
    depth = min(max(math.ceil(math.log2(num_rows / rows_per_cell)), 0), MAX_DEPTH)
    if depth == 0:
        return tree
    levels = min(depth, levels_per_pass)
    sampled_features = _sample_points(points, num_rows, levels).toArrow()["features"]
    if len(sampled_features) < _MIN_SAMPLES_TO_SPLIT:
        return tree
    sample = _deduplicate_vectors(as_matrix(sampled_features))
    if power == 2:
        centred = sample - sample.mean(axis=0)
        tree = tree._replace(axes=np.linalg.eigh(centred.T @ centred).eigenvectors)
    tree = _extend_tree(
        tree,
        levels,
        np.array(list(_generate_median_splits(sample @ tree.axes, 1, levels))).reshape(
            -1, 3
        ),
    )
    while tree.depth < depth:
        tree = _split_cells(
            points, num_rows, tree, min(depth - tree.depth, levels_per_pass)
        )
    return tree
