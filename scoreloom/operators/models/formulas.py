"""The fitted model interface, and models that score as SQL expressions in Spark's generated code."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from scoreloom.functions.numeric import sigmoid
from scoreloom.functions.sql import (
    aliased_columns,
    number,
    without_wholestage_codegen,
    vector,
)
from scoreloom.sources.store import Store

PARAMETERS = "parameters"


class Model(ABC):
    """A fitted classifier. A score above ``cut_off`` predicts a bad loan."""

    cut_off = 0.5

    @abstractmethod
    def score(self, features_df: DataFrame) -> DataFrame:
        """Add a ``score`` column computed from the preprocessed ``features``."""

    def score_values(
        self,
        df: DataFrame,
        feature_exprs: Sequence[str],
        passthrough_cols: Sequence[str],
    ) -> DataFrame:
        """Return ``passthrough_cols`` and ``score``, given a SQL expression for each preprocessed feature."""
        return self.score(
            df.selectExpr(*passthrough_cols, f"{vector(feature_exprs)} AS features")
        ).drop("features")

    def importances(self) -> list[float] | None:
        """Return the feature importances, or None if the model does not provide them."""
        return None

    @abstractmethod
    def save(self, store: Store) -> None: ...

    @classmethod
    @abstractmethod
    def load(cls, store: Store) -> Model: ...


@dataclass(frozen=True)
class ParametricModel(Model):
    """A model persisted as its dataclass fields."""

    def save(self, store: Store) -> None:
        store.write_notes(PARAMETERS, asdict(self))

    @classmethod
    def load(cls, store: Store) -> ParametricModel:
        return cls(**store.notes(PARAMETERS))


@dataclass(frozen=True)
class ExpressionModel(ParametricModel):
    @abstractmethod
    def expression(self, get_feature_expr: Callable[[int], str]) -> str:
        """Build the SQL score expression, given a function that maps a feature index to its expression."""

    def score(self, features_df: DataFrame) -> DataFrame:
        return features_df.select(
            "*",
            *aliased_columns(
                score=without_wholestage_codegen(self.expression("features[{}]".format))
            ),
        )

    def score_values(
        self,
        df: DataFrame,
        feature_exprs: Sequence[str],
        passthrough_cols: Sequence[str],
    ) -> DataFrame:
        """Score directly from the feature expressions, without an intermediate array.

        A filter on the score would make Spark inline that array into every term.
        """
        return df.selectExpr(
            *passthrough_cols,
            f"{without_wholestage_codegen(self.expression(feature_exprs.__getitem__))} AS score",
        )


@dataclass(frozen=True)
class ConstantModel(ExpressionModel):
    """A fallback model that predicts the same probability for every row when there is nothing to learn from."""

    probability: float

    def expression(self, get_feature_expr: Callable[[int], str]) -> str:
        return number(self.probability)


@dataclass(frozen=True)
class MarginModel(ExpressionModel):
    """A linear model where a positive margin predicts a bad loan. The margin ranks rows but is not a probability."""

    intercept: float
    coefficients: list[float]

    cut_off = 0.0

    def expression(self, get_feature_expr: Callable[[int], str]) -> str:
        terms = [
            f"{number(coef)} * ({get_feature_expr(idx)})"
            for idx, coef in enumerate(self.coefficients)
            if coef
        ]
        return " + ".join([number(self.intercept), *terms])

    def importances(self) -> list[float]:
        return [abs(coef) for coef in self.coefficients]


@dataclass(frozen=True)
class LogisticModel(MarginModel):
    """A linear model for the log-odds of a bad loan."""

    cut_off = 0.5

    def expression(self, get_feature_expr: Callable[[int], str]) -> str:
        return sigmoid(super().expression(get_feature_expr))


@dataclass(frozen=True)
class GaussianBayesModel(ExpressionModel):
    """A Gaussian naive Bayes model. ``means`` and ``variances`` are indexed by class: good, then bad."""

    prior_log_odds: float
    means: list[list[float]]
    variances: list[list[float]]

    def expression(self, get_feature_expr: Callable[[int], str]) -> str:
        constant = (
            self.prior_log_odds
            + sum(
                math.log(good_var / bad_var)
                for good_var, bad_var in zip(*self.variances)
            )
            / 2
        )

        def build_quadratic_term(target: int, idx: int) -> str:
            # Clamp to keep the square finite. The limit is far beyond where the posterior saturates at 0 or 1.
            deviation = f"least(abs({get_feature_expr(idx)} - {number(self.means[target][idx])}), 1e100D)"
            return f"pow({deviation}, 2) * {number(0.5 / self.variances[target][idx])}"

        terms = [
            f"({build_quadratic_term(0, idx)} - {build_quadratic_term(1, idx)})"
            for idx in range(len(self.means[0]))
        ]
        return sigmoid(" + ".join([number(constant), *terms]))
