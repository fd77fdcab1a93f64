"""Supported classifier families, with their default hyperparameters and full tuning grids."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

from pyspark.sql import DataFrame

from scoreloom.operators.models import classic, logistic, single_tree, svm, trees
from scoreloom.operators.models.formulas import ConstantModel, MarginModel, Model
from scoreloom.operators.models.training_set import CLASS_WEIGHTS, TrainingSet
from scoreloom.operators.models.trees import MAX_TREE_DEPTH
from scoreloom.operators.neighbours.search import METRIC_POWERS

ParamGrid = Mapping[str, Sequence]

_PARAM_CHOICES = {
    "class_weight": CLASS_WEIGHTS,
    "criterion": ("gini", "entropy"),
    "metric": tuple(METRIC_POWERS),
    "penalty": tuple(logistic.L1_RATIOS),
    "weights": ("uniform", "distance"),
}
_PARAM_UPPER_BOUNDS = {
    "learning_rate": 1,
    "max_depth": MAX_TREE_DEPTH,
    "subsample": 1,
    "waves": 512,
}


def _is_valid_param(name: str, value: object) -> bool:
    if name in _PARAM_CHOICES:
        return value in _PARAM_CHOICES[name]
    return isinstance(value, int | float) and 0 < value <= _PARAM_UPPER_BOUNDS.get(
        name, float("inf")
    )


def _fit_constant_probability(training: TrainingSet, _: Mapping) -> Model:
    return ConstantModel(training.bad_share)


def _fit_constant_margin(training: TrainingSet, _: Mapping) -> Model:
    return MarginModel(2 * training.bad_share - 1, [0.0] * training.width)


@dataclass(frozen=True)
class ModelFamily:
    """Training functions and hyperparameters for one model type.

    Parameter sets that differ only in the ``shared`` parameters are cross-validated together by
    ``held_out_scores``, at roughly the cost of one set. Sets for which ``may_share`` is false are fitted separately.
    """

    learn: Callable[[TrainingSet, Mapping], Model]
    defaults: Mapping
    grid: ParamGrid
    shared: tuple[str, ...] = ()
    held_out_scores: Callable[[TrainingSet, Sequence[Mapping]], DataFrame] | None = None
    learn_one_class: Callable[[TrainingSet, Mapping], Model] = _fit_constant_probability
    cut_off: float = Model.cut_off
    may_share: Callable[[Mapping], bool] = lambda _: True

    def shares(self, params: Mapping) -> bool:
        return self.held_out_scores is not None and self.may_share(params)

    def complete(self, params: Mapping) -> dict:
        """Return ``params`` with missing values filled from the defaults. Raise ValueError if a parameter is invalid."""
        for name, value in params.items():
            if name not in self.defaults or not _is_valid_param(name, value):
                raise ValueError(f"Invalid model setting {name}={value!r}")
        return {**self.defaults, **params}

    def fit(self, training: TrainingSet, params: Mapping | None = None) -> Model:
        """Fit on the full training set. If it contains only one class, the model always predicts that class."""
        fit_fn = self.learn if training.has_both_classes else self.learn_one_class
        return fit_fn(training, self.complete(params or {}))


def expand_grid(grid: ParamGrid) -> list[dict]:
    """Return every parameter combination in the grid."""
    return [dict(zip(grid, values)) for values in product(*grid.values())]


# Default hyperparameters and full tuning grids. MAX_TREE_DEPTH is Spark ML's closest equivalent to unlimited depth.
MODEL_FAMILIES = {
    "logistic_regression": ModelFamily(
        logistic.fit,
        defaults={"c": 1.0, "penalty": "l1", "class_weight": "balanced"},
        grid={
            "c": (0.001, 0.01, 0.1, 1.0, 10.0, 100.0),
            "penalty": ("l1", "l2"),
            "class_weight": CLASS_WEIGHTS,
        },
        shared=("c", "penalty", "class_weight"),
        held_out_scores=logistic.held_out_scores,
    ),
    "random_forest": ModelFamily(
        partial(trees.fit, trees.forest_trainer),
        defaults={
            "trees": 100,
            "max_depth": 10,
            "min_split_rows": 2,
            "min_leaf_rows": 2,
            "class_weight": "balanced",
        },
        grid={
            "trees": (50, 100, 200, 300),
            "max_depth": (3, 5, 7, 10, MAX_TREE_DEPTH),
            "min_split_rows": (2, 5, 10),
            "min_leaf_rows": (1, 2, 4),
            "class_weight": CLASS_WEIGHTS,
        },
        shared=("trees", "max_depth", "min_split_rows"),
        held_out_scores=partial(trees.held_out_scores, trees.forest_trainer),
        may_share=trees.is_small,
    ),
    "gradient_boosting": ModelFamily(
        partial(trees.fit, trees.gbt_trainer),
        defaults={"trees": 100, "learning_rate": 0.1, "max_depth": 5, "subsample": 0.9},
        grid={
            "trees": (50, 100, 200),
            "learning_rate": (0.01, 0.1, 0.2),
            "max_depth": (3, 5, 7),
            "subsample": (0.8, 0.9, 1.0),
        },
        shared=("trees",),
        held_out_scores=partial(trees.held_out_scores, trees.gbt_trainer),
        may_share=trees.is_small,
    ),
    "decision_tree": ModelFamily(
        single_tree.fit,
        defaults={
            "max_depth": 10,
            "min_split_rows": 2,
            "min_leaf_rows": 2,
            "criterion": "gini",
            "class_weight": "balanced",
        },
        grid={
            "max_depth": (3, 5, 7, 10, 15, MAX_TREE_DEPTH),
            "min_split_rows": (2, 5, 10, 20),
            "min_leaf_rows": (1, 2, 5, 10),
            "criterion": ("gini", "entropy"),
            "class_weight": CLASS_WEIGHTS,
        },
        shared=(
            "max_depth",
            "min_split_rows",
            "min_leaf_rows",
            "criterion",
            "class_weight",
        ),
        held_out_scores=single_tree.held_out_scores,
    ),
    "linear_svm": ModelFamily(
        svm.fit_linear,
        defaults={"c": 1.0, "class_weight": "balanced"},
        grid={"c": (0.1, 1.0, 10.0, 100.0), "class_weight": CLASS_WEIGHTS},
        shared=("c", "class_weight"),
        held_out_scores=svm.held_out_margins,
        learn_one_class=_fit_constant_margin,
        cut_off=MarginModel.cut_off,
    ),
    "kernel_svm": ModelFamily(
        svm.fit_kernel,
        defaults={"c": 1.0, "gamma": 1.0, "waves": 256, "class_weight": "balanced"},
        grid={
            "c": (0.1, 1.0, 10.0, 100.0),
            "gamma": (0.03, 0.3, 1.0),
            "class_weight": CLASS_WEIGHTS,
        },
        shared=("c", "class_weight"),
        held_out_scores=svm.held_out_kernel_margins,
        cut_off=MarginModel.cut_off,
    ),
    "naive_bayes": ModelFamily(
        classic.fit_naive_bayes,
        defaults={"var_smoothing": 1e-9},
        grid={"var_smoothing": (1e-9, 1e-8, 1e-7, 1e-6)},
    ),
    "knn": ModelFamily(
        classic.fit_neighbours,
        defaults={"neighbours": 5, "weights": "uniform", "metric": "euclidean"},
        grid={
            "neighbours": (3, 5, 7, 9, 11),
            "weights": ("uniform", "distance"),
            "metric": ("euclidean", "manhattan"),
        },
        shared=("neighbours", "weights"),
        held_out_scores=classic.held_out_votes,
        learn_one_class=classic.fit_neighbours,
    ),
}

# Models compared by default. Ties are broken in this order.
STANDARD_MODELS = (
    "logistic_regression",
    "random_forest",
    "gradient_boosting",
    "decision_tree",
)

# Unweighted logistic regression with an L2 penalty, used as the baseline when no tuning is done.
BASELINE_LOGISTIC_PARAMS = {"c": 1.0, "penalty": "l2", "class_weight": "none"}
