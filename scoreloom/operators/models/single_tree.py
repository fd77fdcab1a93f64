"""Decision trees using Gini impurity or entropy, with scans shared across hyperparameter settings and folds.

Spark ML's classifier merges leaves that predict the same class, which flattens the ranking of borrowers when
bad loans are rare. These trees keep every split. Large nodes are split level by level using class histograms
aggregated across the cluster. The rows of small nodes are then shuffled into bounded-size partitions, where
tasks grow the remaining subtrees with the same split rule. Held-out rows are shuffled with them and scored in
the same tasks, so cross-validation never collects a full deep tree.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.core.blocks import as_matrix, sum_over_blocks
from scoreloom.operators.core.frames import union_all
from scoreloom.operators.core.tallies import examine_columns
from scoreloom.operators.models.formulas import PARAMETERS, Model
from scoreloom.operators.models.nodes import Extent, Nodes, with_ensemble_scores
from scoreloom.operators.models.splitting import (
    MAX_BINS,
    NODE_DTYPE,
    NODES_PER_BATCH,
    OPEN,
    TreeParams,
    tree_to_nodes,
    binned,
    compute_class_histograms,
    grow_subtrees,
    merge_tree_nodes,
    create_nodes,
    split,
    find_split_candidates,
)
from scoreloom.operators.models.training_set import TrainingSet, class_weights
from scoreloom.sources.store import Store

MAX_SUBTREE_ROWS = 250_000

_MIN_SUBTREES = 8
_SUBTREES_PER_BATCH = 2**18
_NO_FOLD = -1


class _TreePlan(NamedTuple):
    """Specification of a tree trained without fold ``held_out``, with one row of split ``thresholds`` per feature."""

    recipe: TreeParams
    held_out: int
    sizes: dict[int, int]
    thresholds: np.ndarray


def split_thresholds(training: TrainingSet) -> np.ndarray:
    """Return one row of split thresholds per feature, based on its exact quantiles over all rows."""
    columns = {f"feature_{i}": f"features[{i}]" for i in range(training.width)}
    features_df = training.rows.select(*aliased_columns(columns))
    compute_thresholds = partial(
        examine_columns,
        features_df,
        list(columns),
        lambda _, tally: find_split_candidates(tally),
    )
    thresholds_by_column = training.once("thresholds", compute_thresholds)
    return np.array([thresholds_by_column[name] for name in columns])


def _route_rows_to_nodes(
    features: np.ndarray, plans: Sequence[_TreePlan], tops: Mapping[int, np.ndarray]
) -> Iterator[tuple]:
    """Yield the tree index, binned features and each row's node index for every tree in ``tops``."""
    bins_by_fold = {}
    for tree_idx, top in tops.items():
        fold = plans[tree_idx].held_out
        if fold not in bins_by_fold:
            bins_by_fold[fold] = binned(features, plans[tree_idx].thresholds)
        yield tree_idx, bins_by_fold[fold], tree_to_nodes(top).leaves(
            bins_by_fold[fold]
        )[:, 0]


def _compute_large_node_histograms(
    block: np.ndarray, plans: Sequence[_TreePlan], tops: Mapping, large: Mapping
) -> np.ndarray:
    target, fold = block[:, :2].T.astype(int)
    histograms = []
    for tree_idx, bins, node_idx in _route_rows_to_nodes(block[:, 2:], plans, tops):
        mask = np.isin(node_idx, large[tree_idx]) & (fold != plans[tree_idx].held_out)
        local_idx = np.searchsorted(large[tree_idx], node_idx[mask])
        histograms.append(
            compute_class_histograms(
                local_idx, target[mask], bins[mask], len(large[tree_idx])
            )
        )
    return np.concatenate(histograms, axis=1)


def _get_subtree_row_limit(training: TrainingSet) -> int:
    return min(
        math.ceil(sum(training.sizes.values()) / _MIN_SUBTREES), MAX_SUBTREE_ROWS
    )


def _grow_top_levels(
    training: TrainingSet, plans: Sequence[_TreePlan]
) -> list[np.ndarray]:
    """Grow each tree until every open node is within the subtree row limit. The trees share each level's scan."""
    blocks = training.blocks()
    row_limit = _get_subtree_row_limit(training)
    tops = [
        create_nodes([1], [plan.sizes[0]], [plan.sizes[1]], plan.recipe)
        for plan in plans
    ]
    while True:
        large_nodes, capacity = {}, NODES_PER_BATCH
        for tree_idx, top in enumerate(tops):
            if len(
                node_idx := np.flatnonzero(
                    (top["feature"] == OPEN) & (top["good"] + top["bad"] > row_limit)
                )[:capacity]
            ):
                large_nodes[tree_idx], capacity = node_idx, capacity - len(node_idx)
        if not large_nodes:
            return tops
        count_fn = partial(
            _compute_large_node_histograms,
            plans=plans,
            tops={i: tops[i] for i in large_nodes},
            large=large_nodes,
        )
        counts = sum_over_blocks(
            blocks,
            count_fn,
            (2, NODES_PER_BATCH - capacity, training.width, MAX_BINS),
            training.partitions,
        )
        for tree_idx, node_idx in large_nodes.items():
            tree_counts, counts = np.split(counts, [len(node_idx)], axis=1)
            tops[tree_idx] = merge_tree_nodes(
                [
                    tops[tree_idx],
                    *split(
                        tops[tree_idx][node_idx], tree_counts, plans[tree_idx].recipe
                    ),
                ]
            )


def _grow_and_map_subtrees(
    training: TrainingSet,
    plans: Sequence[_TreePlan],
    tops: Sequence[np.ndarray],
    map_fn: Callable,
    schema: str,
) -> DataFrame:
    """Grow each partition's subtrees, then call ``map_fn`` with its tree index, top levels, subtrees and held-out rows."""
    row_limit = _get_subtree_row_limit(training)
    row_dtype = np.dtype(
        [
            ("row_id", "i8"),
            ("target", "u1"),
            ("held_out", "?"),
            ("bins", "u1", (training.width,)),
        ]
    )

    def partition_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.empty(batch.num_rows, row_dtype)
            rows["row_id"], rows["target"] = (
                batch["row_id"].to_numpy(),
                batch["target"].to_numpy(),
            )
            for tree_idx, bins, node_idx in _route_rows_to_nodes(
                as_matrix(batch["features"]), plans, dict(enumerate(tops))
            ):
                rows["bins"], rows["held_out"] = (
                    bins,
                    batch["fold"].to_numpy() == plans[tree_idx].held_out,
                )
                is_open = tops[tree_idx]["feature"] == OPEN
                node_partition = (
                    np.cumsum(
                        (tops[tree_idx]["good"] + tops[tree_idx]["bad"]) * is_open
                    )
                    // row_limit
                )
                # A final leaf can be arbitrarily large, so partition its held-out rows by input batch to avoid skew.
                row_partition = np.where(
                    is_open[node_idx],
                    node_partition[node_idx],
                    -1 - rows["row_id"][0] % 2**62,
                )
                is_needed = is_open[node_idx] | rows["held_out"]
                order = np.flatnonzero(is_needed)[np.argsort(row_partition[is_needed])]
                partition_ids, starts = np.unique(
                    row_partition[order], return_index=True
                )
                chunks = pa.array(
                    [chunk.tobytes() for chunk in np.split(rows[order], starts)[1:]],
                    pa.binary(),
                )
                yield pa.record_batch(
                    {
                        "tree": np.full(len(partition_ids), tree_idx),
                        "part": partition_ids,
                        "rows": chunks,
                    }
                )

    def process_partition(chunks: pa.Table) -> pa.Table:
        tree_idx = chunks["tree"][0].as_py()
        rows = np.frombuffer(b"".join(chunks["rows"].to_pylist()), row_dtype)
        train_rows = rows[~rows["held_out"]]
        subtrees = grow_subtrees(
            tops[tree_idx],
            train_rows["target"],
            train_rows["bins"],
            plans[tree_idx].recipe,
        )
        return map_fn(tree_idx, tops[tree_idx], subtrees, rows[rows["held_out"]])

    chunks_df = training.rows.mapInArrow(
        partition_rows, "tree bigint, part bigint, rows binary"
    )
    return chunks_df.groupBy("tree", "part").applyInArrow(process_partition, schema)


def _build_tree_plan(
    training: TrainingSet,
    settings: Sequence[Mapping],
    held_out_fold: int,
    thresholds: np.ndarray,
) -> _TreePlan:
    """Plan one tree that can be pruned to match any of ``settings``, which must differ only in stopping criteria."""
    tree_params = TreeParams(
        settings[0]["criterion"],
        class_weights(training.sizes, settings[0]["class_weight"]),
        settings[0]["min_leaf_rows"],
        min(params["min_split_rows"] for params in settings),
        max(params["max_depth"] for params in settings),
    )
    return _TreePlan(tree_params, held_out_fold, training.sizes, thresholds)


@dataclass(frozen=True)
class SingleTree(Model):
    """A decision tree whose ``nodes`` index into split ``thresholds``. A leaf's score is its weighted bad rate."""

    nodes: np.ndarray
    thresholds: np.ndarray

    @property
    def depth(self) -> int:
        return int(self.nodes["position"][-1]).bit_length() - 1

    def _on_values(self) -> Nodes:
        binned_nodes = tree_to_nodes(self.nodes)
        return binned_nodes._replace(
            threshold=self.thresholds[binned_nodes.feature, binned_nodes.threshold]
        )

    def score(self, points: DataFrame) -> DataFrame:
        return with_ensemble_scores(points, self._on_values(), Extent(1, self.depth, 2))

    def importances(self) -> list[float]:
        return self._on_values().importances(
            len(self.thresholds), Extent(1, self.depth, 2)
        )

    def save(self, store: Store) -> None:
        store.write(
            "nodes",
            store.spark.createDataFrame(
                pa.table({name: self.nodes[name] for name in NODE_DTYPE.names})
            ),
        )
        store.write_notes(PARAMETERS, {"thresholds": self.thresholds.tolist()})

    @classmethod
    def load(cls, store: Store) -> SingleTree:
        table = store.read("nodes").toArrow().sort_by("position")
        nodes = np.rec.fromarrays(
            [table[name].to_numpy() for name in NODE_DTYPE.names], NODE_DTYPE
        )
        return cls(np.asarray(nodes), np.array(store.notes(PARAMETERS)["thresholds"]))


def fit(training: TrainingSet, params: Mapping) -> SingleTree:
    def serialize_subtrees(
        _: int, top: np.ndarray, subtrees: np.ndarray, __: np.ndarray
    ) -> pa.Table:
        return pa.table({"nodes": pa.array([subtrees.tobytes()], pa.binary())})

    plan = _build_tree_plan(training, [params], _NO_FOLD, split_thresholds(training))
    tops = _grow_top_levels(training, [plan])
    results = _grow_and_map_subtrees(
        training, [plan], tops, serialize_subtrees, "nodes binary"
    ).collect()
    return SingleTree(
        merge_tree_nodes(
            [*tops, *(np.frombuffer(row.nodes, NODE_DTYPE) for row in results)]
        ),
        plan.thresholds,
    )


def _score_tree_plans(
    training: TrainingSet,
    plans: Sequence[_TreePlan],
    plan_limits: Sequence[Mapping[int, Extent]],
) -> DataFrame:
    def score_partition(
        tree_idx: int, top: np.ndarray, subtrees: np.ndarray, rows: np.ndarray
    ) -> pa.Table:
        limits_by_setting = plan_limits[tree_idx]
        tree = tree_to_nodes(merge_tree_nodes([top, subtrees]))
        scores = (
            tree.scores(rows["bins"], list(limits_by_setting.values()))
            if len(rows)
            else np.empty(0)
        )
        return pa.table(
            {
                "row_id": np.repeat(rows["row_id"], len(limits_by_setting)),
                "target": np.repeat(rows["target"], len(limits_by_setting)).astype(
                    np.int32
                ),
                "fold": np.full(scores.size, plans[tree_idx].held_out, np.int32),
                "setting_no": np.tile(np.int32(list(limits_by_setting)), len(rows)),
                "score": scores.ravel(),
            }
        )

    schema = "row_id bigint, target int, fold int, setting_no int, score double"
    return _grow_and_map_subtrees(
        training, plans, _grow_top_levels(training, plans), score_partition, schema
    )


def held_out_scores(training: TrainingSet, settings: Sequence[Mapping]) -> DataFrame:
    """Return the out-of-fold score of every row for each hyperparameter setting.

    The trees' top levels are sent to every task, so trees are processed in batches on very large datasets.
    """
    groups = defaultdict(dict)
    plans = []
    plan_limits = []
    for setting_no, params in enumerate(settings):
        limits = Extent(1, params["max_depth"], params["min_split_rows"])
        groups[params["criterion"], params["class_weight"], params["min_leaf_rows"]][
            setting_no
        ] = limits
    train_sets = {fold: training.without(fold) for fold in training.folds}
    for fold, thresholds in zip(
        train_sets, training.side_by_side(split_thresholds, train_sets.values())
    ):
        for limits_by_setting in groups.values():
            plans.append(
                _build_tree_plan(
                    train_sets[fold],
                    [settings[i] for i in limits_by_setting],
                    fold,
                    thresholds,
                )
            )
            plan_limits.append(limits_by_setting)
    batch_size = max(
        _SUBTREES_PER_BATCH
        * _get_subtree_row_limit(training)
        // sum(training.sizes.values()),
        1,
    )
    batches = [
        slice(start, start + batch_size) for start in range(0, len(plans), batch_size)
    ]
    return union_all(
        [
            _score_tree_plans(training, plans[batch], plan_limits[batch])
            for batch in batches
        ]
    )
