"""Random forests and gradient-boosted trees, trained with Spark ML or, on large datasets, with ``ensembles``.

Spark ML's classifiers merge sibling leaves that predict the same class, which flattens the ranking
of borrowers when bad loans are rare. Its regressors do not, and on a 0/1 target their variance is
half the Gini impurity and a leaf's mean is its bad rate. Forests are therefore trained as regressors.

Spark ML has less startup overhead but a much higher cost per row, so it is used only for small training sets
and for deep trees.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, PredictionModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.operators.core.blocks import Shared
from scoreloom.operators.models import ensembles
from scoreloom.operators.models.fold_scores import score_held_out_folds
from scoreloom.operators.models.formulas import PARAMETERS, Model
from scoreloom.operators.models.nodes import (
    Extent,
    Nodes,
    read_nodes,
    with_ensemble_scores,
)
from scoreloom.operators.models.single_tree import split_thresholds
from scoreloom.operators.models.training_set import TrainingSet
from scoreloom.sources.store import Store
from scoreloom.sources.workspace import new_scratch_path

MAX_TREE_DEPTH = 30
MAX_SHARED_DEPTH = 10
MIN_ROWS_FOR_BLOCKS = 50_000

_NO_FOLD = -1
_NODE_COLUMNS = ("feature", "threshold", "value", "rows", "decrease")
_SPARK_MODELS = {
    model_cls.__name__: model_cls
    for model_cls in (GBTClassificationModel, RandomForestRegressionModel)
}


class Grower(NamedTuple):
    """The Spark ML estimator factory and block-based training function for one ensemble type."""

    estimator: Callable[[Mapping], Estimator]
    from_blocks: Callable[
        [TrainingSet, Mapping, ensembles.Thresholds], dict[int, Nodes]
    ]


def _forest(params: Mapping) -> Estimator:
    return RandomForestRegressor(
        numTrees=params["trees"],
        maxDepth=params["max_depth"],
        minInstancesPerNode=params["min_leaf_rows"],
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
    )


def _boosted_trees(params: Mapping) -> Estimator:
    return GBTClassifier(
        maxIter=params["trees"],
        maxDepth=params["max_depth"],
        stepSize=params["learning_rate"],
        subsamplingRate=params["subsample"],
    )


forest_trainer = Grower(_forest, ensembles.grow_forests)
gbt_trainer = Grower(_boosted_trees, ensembles.grow_boosted)


def _get_ensemble_limits(params: Mapping) -> Extent:
    return Extent(params["trees"], params["max_depth"], params.get("min_split_rows", 2))


def is_small(params: Mapping) -> bool:
    """Return whether the trees stay small at any row count. Deeper trees are fitted separately and scored in the JVM."""
    return params["max_depth"] <= MAX_SHARED_DEPTH


def _should_use_block_training(sizes: Mapping[int, int], params: Mapping) -> bool:
    return is_small(params) and sum(sizes.values()) >= MIN_ROWS_FOR_BLOCKS


@dataclass
class TreeModel(Model):
    """A Spark ML tree ensemble. Scoring runs in the JVM unless the model must be pruned to the ``cut_to`` limits."""

    spark: SparkSession
    grown: PredictionModel
    cut_to: Extent | None = None

    @cached_property
    def nodes(self) -> Nodes:
        path = new_scratch_path(self.spark, "trees")
        self.grown.save(path)
        return read_nodes(
            self.spark, path, self.grown.treeWeights if self._is_boosted else None
        )

    @property
    def _is_boosted(self) -> bool:
        return isinstance(self.grown, GBTClassificationModel)

    def score(self, points: DataFrame) -> DataFrame:
        if self.cut_to:
            return with_ensemble_scores(points, self.nodes, self.cut_to)
        scored_df = self.grown.transform(
            points.withColumn("features", array_to_vector("features"))
        )
        score = (
            vector_to_array("probability")[1]
            if self._is_boosted
            else F.expr("least(greatest(prediction, 0D), 1D)")
        )
        return scored_df.select(*points.columns, score.alias("score")).withColumn(
            "features", vector_to_array("features")
        )

    def importances(self) -> list[float]:
        if self.cut_to:
            return self.nodes.importances(self.grown.numFeatures, self.cut_to)
        return self.grown.featureImportances.toArray().tolist()

    def save(self, store: Store) -> None:
        with store.publishing(
            PARAMETERS, {"kind": type(self.grown).__name__, "cut_to": self.cut_to}
        ) as output_dir:
            self.grown.save(f"{output_dir}/trees")

    @classmethod
    def load(cls, store: Store) -> TreeModel:
        metadata = store.notes(PARAMETERS)
        spark_model = _SPARK_MODELS[metadata["kind"]].load(
            store.path(f"{PARAMETERS}/{store.version(PARAMETERS)}/trees")
        )
        return cls(
            store.spark, spark_model, metadata["cut_to"] and Extent(*metadata["cut_to"])
        )


@dataclass(frozen=True)
class NodeModel(Model):
    """A tree ensemble over ``width`` features, stored as ``nodes`` and evaluated within the ``extent`` limits."""

    nodes: Nodes
    width: int
    extent: Extent

    def score(self, points: DataFrame) -> DataFrame:
        return with_ensemble_scores(points, self.nodes, self.extent)

    def importances(self) -> list[float]:
        return self.nodes.importances(self.width, self.extent)

    def save(self, store: Store) -> None:
        nodes, (left, right) = self.nodes, self.nodes.children.T
        node_columns = {name: getattr(nodes, name) for name in _NODE_COLUMNS}
        table = pa.table(
            {"node": np.arange(len(left)), "left": left, "right": right} | node_columns
        )
        store.write("nodes", store.spark.createDataFrame(table))
        metadata = {
            "roots": nodes.roots.tolist(),
            "boosting": None if nodes.boosting is None else nodes.boosting.tolist(),
        }
        store.write_notes(
            PARAMETERS, metadata | {"width": self.width, "extent": self.extent}
        )

    @classmethod
    def load(cls, store: Store) -> NodeModel:
        table = store.read("nodes").toArrow().sort_by("node")
        metadata = store.notes(PARAMETERS)
        left, right, *node_columns = (
            table[name].to_numpy() for name in ("left", "right", *_NODE_COLUMNS)
        )
        tree_weights = metadata["boosting"] and np.array(metadata["boosting"])
        nodes = Nodes(
            np.array(metadata["roots"]),
            np.column_stack([left, right]),
            *node_columns,
            tree_weights,
        )
        return cls(nodes, metadata["width"], Extent(*metadata["extent"]))


def fit(
    grower: Grower, training: TrainingSet, params: Mapping
) -> TreeModel | NodeModel:
    if _should_use_block_training(training.sizes, params):
        nodes = grower.from_blocks(
            training, params, {_NO_FOLD: split_thresholds(training)}
        )[_NO_FOLD]
        return NodeModel(nodes, training.width, _get_ensemble_limits(params))
    train_df = training.labelled_vectors(params.get("class_weight", "none"))
    spark_model = (
        grower.estimator(params)
        .setSeed(training.seed)
        .setWeightCol("weight")
        .fit(train_df)
    )
    limits = _get_ensemble_limits(params)
    skip_pruning = limits.min_split_rows <= 2 * params.get("min_leaf_rows", 1)
    return TreeModel(
        train_df.sparkSession, spark_model, None if skip_pruning else limits
    )


def held_out_scores(
    grower: Grower, training: TrainingSet, settings: Sequence[Mapping]
) -> DataFrame:
    """Return out-of-fold scores for settings that differ only in ensemble limits, fitting the largest once per fold."""
    spark = training.rows.sparkSession
    setting_limits = [_get_ensemble_limits(params) for params in settings]
    max_params = {
        **settings[0],
        "trees": max(limits.trees for limits in setting_limits),
        "max_depth": max(limits.max_depth for limits in setting_limits),
    }

    def fit_fold(fold: int) -> Nodes:
        return fit(
            grower, training.without(fold).for_one_of(len(training.folds)), max_params
        ).nodes

    if all(
        _should_use_block_training(training.sizes_without(fold), max_params)
        for fold in training.folds
    ):
        thresholds = training.side_by_side(
            split_thresholds, map(training.without, training.folds)
        )
        nodes_by_fold = grower.from_blocks(
            training, max_params, dict(zip(training.folds, thresholds))
        )
    else:
        nodes_by_fold = dict(
            zip(training.folds, training.side_by_side(fit_fold, training.folds))
        )
    broadcasts = {fold: Shared(spark, nodes) for fold, nodes in nodes_by_fold.items()}
    return score_held_out_folds(
        training.rows,
        lambda fold, features: broadcasts[fold].value.scores(features, setting_limits),
    )
