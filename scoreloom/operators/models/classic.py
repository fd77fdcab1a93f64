"""Gaussian naive Bayes and k-nearest neighbours classifiers."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from scoreloom.functions.numeric import dispersion_or_zero
from scoreloom.functions.sql import array, aliased_columns
from scoreloom.operators.core.frames import union_all
from scoreloom.operators.models.formulas import PARAMETERS, GaussianBayesModel, Model
from scoreloom.operators.models.training_set import TrainingSet
from scoreloom.operators.neighbours.search import nearest_neighbours
from scoreloom.sources.store import Store
from scoreloom.sources.workspace import checkpoint

_TRAINING_POINTS_TABLE = "voters"


def fit_naive_bayes(training: TrainingSet, params: Mapping) -> GaussianBayesModel:
    """Fit each feature's mean and variance per class, adding ``var_smoothing`` to the variance."""
    feature_stats = (
        training.rows.selectExpr("target", "posexplode(features) AS (var_no, value)")
        .groupBy("var_no", "target")
        .agg(
            *aliased_columns(
                mean="avg(value)", variance=dispersion_or_zero("var_pop", "value")
            )
        )
        .collect()
    )
    stats_by_class = [
        sorted(row for row in feature_stats if row.target == target)
        for target in (0, 1)
    ]
    return GaussianBayesModel(
        math.log(training.sizes[1] / training.sizes[0]),
        [[row.mean for row in rows] for rows in stats_by_class],
        [
            [row.variance + params["var_smoothing"] for row in rows]
            for rows in stats_by_class
        ],
    )


def _build_vote_expr(params: Mapping) -> str:
    """Build the aggregate for the bad rate of a row's neighbours. With distance weighting, exact matches override all others."""
    vote = f"if(neighbour_rank <= {params['neighbours']}, neighbour_target, NULL)"
    if params["weights"] == "uniform":
        return f"avg({vote})"
    weight = f"if({vote} IS NULL, NULL, try_divide(1, distance))"
    return f"coalesce(avg(if(distance = 0, {vote}, NULL)), sum({vote} * {weight}) / sum({weight}))"


@dataclass(frozen=True)
class NeighbourModel(Model):
    """A k-nearest neighbours classifier that keeps its training rows in a distributed DataFrame."""

    voters: DataFrame
    params: dict

    def score(self, points: DataFrame) -> DataFrame:
        """Add ``score`` and ``neighbour_distance``, the distance to the farthest of the k neighbours. Requires ``row_id``."""
        queries = points.selectExpr("row_id", "features", "0 AS target")
        neighbours = nearest_neighbours(
            self.voters,
            self.params["neighbours"],
            queries,
            metric=self.params["metric"],
        )
        scores = neighbours.groupBy("row_id").agg(
            *aliased_columns(
                score=_build_vote_expr(self.params), neighbour_distance="max(distance)"
            )
        )
        return points.join(scores, "row_id", "left")

    def save(self, store: Store) -> None:
        store.write(_TRAINING_POINTS_TABLE, self.voters)
        store.write_notes(PARAMETERS, self.params)

    @classmethod
    def load(cls, store: Store) -> NeighbourModel:
        return cls(store.read(_TRAINING_POINTS_TABLE), store.notes(PARAMETERS))


def fit_neighbours(training: TrainingSet, params: Mapping) -> NeighbourModel:
    return NeighbourModel(training.rows.drop("fold"), dict(params))


def held_out_votes(training: TrainingSet, settings: Sequence[Mapping]) -> DataFrame:
    """Compute out-of-fold scores with one neighbour search per fold. All ``settings`` must use the same metric."""
    max_neighbours = max(params["neighbours"] for params in settings)
    metric = settings[0]["metric"]

    def score_fold(fold: int) -> DataFrame:
        neighbours = nearest_neighbours(
            training.without(fold).rows,
            max_neighbours,
            training.fold(fold),
            metric=metric,
        )
        fold_scores = neighbours.groupBy("row_id", "target").agg(
            *aliased_columns(
                fold=str(fold), scores=array(map(_build_vote_expr, settings))
            )
        )
        return checkpoint(fold_scores)

    scores = union_all(training.side_by_side(score_fold, training.folds))
    return scores.selectExpr("*", "posexplode(scores) AS (setting_no, score)").drop(
        "scores"
    )
