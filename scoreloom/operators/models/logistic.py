"""Logistic regression with a lasso, ridge or elastic-net penalty."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from scoreloom.functions.numeric import sigmoid
from scoreloom.operators.models import newton
from scoreloom.operators.models.formulas import LogisticModel
from scoreloom.operators.models.training_set import TrainingSet

# Elastic-net mixing ratio for each penalty: 1 is pure L1 and 0 is pure L2.
L1_RATIOS = {"l1": 1.0, "l2": 0.0, "elasticnet": 0.5}


def _build_objective(params: Mapping) -> newton.Objective:
    l1_ratio = L1_RATIOS[params["penalty"]]
    return newton.Objective(
        "log",
        l1_ratio / params["c"],
        (1 - l1_ratio) / params["c"],
        params["class_weight"],
    )


def fit(training: TrainingSet, params: Mapping) -> LogisticModel:
    """Fit a logistic regression by minimising ``c`` times the total class-weighted log loss plus the ``penalty``."""
    intercept, *coefficients = newton.fit(training, _build_objective(params))
    return LogisticModel(intercept, coefficients)


def held_out_scores(training: TrainingSet, settings: Sequence[Mapping]) -> DataFrame:
    """Return each row's out-of-fold probability per parameter set, or NaN if the training split lacks a class."""
    margins_df = newton.compute_out_of_fold_margins(
        training, [_build_objective(params) for params in settings]
    )
    return margins_df.selectExpr("* EXCEPT (score)", f"{sigmoid('score')} AS score")
