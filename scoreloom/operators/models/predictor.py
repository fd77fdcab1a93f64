"""A fitted model bundled with its feature preprocessing, for scoring raw rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.draws import DEFAULT_SEED
from scoreloom.functions.numeric import sigmoid
from scoreloom.functions.sql import aliased_columns, number, text
from scoreloom.operators.core.frames import small_frame, union_all
from scoreloom.operators.evaluation.governance import leaderboard
from scoreloom.operators.models.classic import NeighbourModel
from scoreloom.operators.models.formulas import (
    ConstantModel,
    GaussianBayesModel,
    LogisticModel,
    MarginModel,
    Model,
)
from scoreloom.operators.models.single_tree import SingleTree
from scoreloom.operators.models.svm import KernelModel
from scoreloom.operators.models.training_set import TrainingSet
from scoreloom.operators.models.trees import NodeModel, TreeModel
from scoreloom.operators.preparation.resampling import Resampler
from scoreloom.operators.preparation.transforms import (
    Preparation,
    get_available_features,
)
from scoreloom.sources.store import MissingInputError, Store
from scoreloom.sources.workspace import checkpoint

_EXPRESSION_MODELS = (ConstantModel, GaussianBayesModel, LogisticModel, MarginModel)
_MODEL_CLASSES = {
    model_cls.__name__: model_cls
    for model_cls in (
        *_EXPRESSION_MODELS,
        KernelModel,
        NeighbourModel,
        NodeModel,
        SingleTree,
        TreeModel,
    )
}


@dataclass(frozen=True)
class Predictor:
    preparation: Preparation
    model: Model

    def predict(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return ``passthrough_cols`` with the model's ``score`` and the thresholded ``predicted_label``."""
        scored_df = self.model.score_values(
            df, list(self.preparation.columns(df).values()), passthrough_cols
        )
        return scored_df.select(
            "*",
            *aliased_columns(
                predicted_label=f"int(score > {number(self.model.cut_off)})"
            ),
        )

    def predict_probability(
        self, df: DataFrame, passthrough_cols: Sequence[str]
    ) -> DataFrame:
        """The columns ``keep`` with ``predicted_label`` and ``predicted_probability``.

        A margin is put through the logistic function, which keeps its order and its decisions.
        """
        probability_expr = (
            sigmoid("score") if type(self.model) is MarginModel else "score"
        )
        return (
            self.predict(df, passthrough_cols)
            .select("*", *aliased_columns(predicted_probability=probability_expr))
            .drop("score")
        )

    def save(self, store: Store, name: str) -> None:
        """Publish the model and preprocessor as a single version, so neither can be paired with an older artifact."""
        with store.publishing(name, {"kind": type(self.model).__name__}) as version_dir:
            version_store = Store(store.spark, version_dir)
            self.preparation.save(version_store)
            self.model.save(version_store)

    @classmethod
    def load(cls, store: Store, name: str) -> Predictor:
        version = store.version(name)
        if version is None:
            raise MissingInputError(f"No model is saved at {store.path(name)}")
        version_store = store / f"{name}/{version}"
        return cls(
            Preparation.load(version_store),
            _MODEL_CLASSES[store.notes(name)["kind"]].load(version_store),
        )


def prepare_training(
    train_df: DataFrame,
    feature_cols: Sequence[str],
    scaling: str | None = "standard",
    sampling: str = "none",
    folds: int = 0,
    seed: int = DEFAULT_SEED,
) -> tuple[Preparation, TrainingSet]:
    """Impute, resample and scale ``train_df``, in that order, then split it into folds."""
    preprocessor = Preparation(
        get_available_features(train_df, feature_cols)
    ).with_medians(train_df)
    features_df = preprocessor.points(train_df)
    if sampling != "none" and preprocessor.features:
        features_df = Resampler(features_df, seed).training_points(sampling)
    return scale_training(preprocessor, features_df, scaling, folds, seed)


def scale_training(
    imputer: Preparation,
    features_df: DataFrame,
    scaling: str | None = "standard",
    folds: int = 0,
    seed: int = DEFAULT_SEED,
) -> tuple[Preparation, TrainingSet]:
    """Scale already imputed and resampled rows and split them into folds (the last steps of ``prepare_training``)."""
    preprocessor = imputer.with_scaling(features_df, scaling) if scaling else imputer
    return preprocessor, TrainingSet.of(
        preprocessor.scale_points(features_df), len(preprocessor.features), folds, seed
    )


def build_prediction_log(
    predictors: Mapping[str, Predictor], labelled_df: DataFrame
) -> DataFrame:
    """``model_name, row_id, true_label, predicted_label, predicted_probability`` for every model and row."""
    passthrough_cols = ["row_id", "target AS true_label"]
    return union_all(
        [
            predictor.predict_probability(labelled_df, passthrough_cols).select(
                *aliased_columns(model_name=text(name)), "*"
            )
            for name, predictor in predictors.items()
        ]
    )


def compute_holdout_metrics(
    predictors: Mapping[str, Predictor], test_df: DataFrame
) -> DataFrame:
    """Compute the model ``leaderboard`` on labelled test data, checkpointing predictions so rows are scored once."""
    return leaderboard(
        checkpoint(build_prediction_log(predictors, test_df)).selectExpr(
            "*", "'test' AS data_split"
        )
    )


def build_importance_table(
    spark: SparkSession, predictors: Mapping[str, Predictor]
) -> DataFrame:
    """Return one row per model and feature, skipping models that do not provide feature importances."""
    rows = [
        (name, feature, importance)
        for name, predictor in predictors.items()
        for feature, importance in zip(
            predictor.preparation.features, predictor.model.importances() or []
        )
    ]
    return small_frame(
        spark, rows, "model_name string, var_name string, importance double"
    )
