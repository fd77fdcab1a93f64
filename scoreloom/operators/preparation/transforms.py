"""Imputation and scaling, fitted on training data and applied to any DataFrame as SQL expressions.

Spark ML's transformers are not used because its medians and quartiles are approximate and its standard
scaler divides by the sample standard deviation.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame

from scoreloom.functions.numeric import is_finite, dispersion_or_zero
from scoreloom.functions.sql import aliased_columns, number, quoted, vector
from scoreloom.operators.core.long_form import elements
from scoreloom.operators.core.quantiles import MEDIAN, QUARTILES, column_quantiles
from scoreloom.sources.store import MissingInputError, Store

log = logging.getLogger(__name__)

# Centre and spread aggregate expressions for the scaling methods that need only one scan.
_SINGLE_PASS_METHODS = {
    "standard": (
        "if(min(value) = max(value), min(value), avg(value))",
        dispersion_or_zero("stddev_pop", "value"),
    ),
    "minmax": ("min(value)", "max(value) - min(value)"),
}
SCALING_METHODS = (*_SINGLE_PASS_METHODS, "robust")

_ARTIFACT_NAME = "preparation"


def get_available_features(df: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the ``features`` present in ``df`` and log a warning for any that are missing."""
    if missing_features := [
        feature for feature in features if feature not in df.columns
    ]:
        log.warning(
            "Listed features that the input lacks: %s", ", ".join(missing_features)
        )
    return [feature for feature in features if feature not in missing_features]


def unpack_feature_array(features: Sequence[str]) -> list[Column]:
    """Return the elements of the ``features`` array column as columns with the given names."""
    return aliased_columns(
        {feature: f"features[{index}]" for index, feature in enumerate(features)}
    )


def _compute_scaling_stats(
    points: DataFrame, features: Sequence[str], method: str
) -> dict[str, tuple[float, float]]:
    if method not in SCALING_METHODS:
        log.warning("Unknown scaling method %r; standard scaling is used", method)
        method = "standard"
    if method == "robust":
        quartiles = column_quantiles(
            points.select(*unpack_feature_array(features)), features, QUARTILES
        )
        return {
            feature: (median, q3 - q1)
            for feature, (q1, median, q3) in quartiles.items()
        }
    centre_expr, spread_expr = _SINGLE_PASS_METHODS[method]
    long_df = elements(points, "features").filter("value IS NOT NULL")
    stats = (
        long_df.groupBy("var_no")
        .agg(*aliased_columns(centre=centre_expr, spread=spread_expr))
        .collect()
    )
    return {features[row.var_no]: (row.centre, row.spread) for row in stats}


@dataclass(frozen=True)
class Preparation:
    """Imputes missing feature values with ``medians``, then scales them as ``(value - centre) / scale``.

    Both steps are optional. Without medians, null, NaN and infinite values are returned as null.
    """

    features: list[str]
    medians: list[float] | None = None
    centres: list[float | None] | None = None
    scales: list[float] | None = None

    def with_medians(self, train_df: DataFrame) -> Preparation:
        """Return a copy that imputes each feature's exact median in ``train_df``, or 0 if it has no finite value."""
        quantiles = column_quantiles(train_df, self.features, MEDIAN)
        return replace(
            self,
            medians=[quantiles.get(feature, [0.0])[0] for feature in self.features],
        )

    def with_scaling(self, points: DataFrame, method: str = "standard") -> Preparation:
        """Return a copy with scaling fitted on unscaled ``points``. A feature with zero spread is only centred."""
        stats_by_feature = _compute_scaling_stats(points, self.features, method)
        stats = [
            stats_by_feature.get(feature, (None, 0.0)) for feature in self.features
        ]
        return replace(
            self,
            centres=[centre for centre, _ in stats],
            scales=[spread or 1.0 for _, spread in stats],
        )

    def columns(self, df: DataFrame) -> dict[str, str]:
        """Return each feature's preprocessing expression. Features absent from ``df`` are logged and treated as null."""
        available_features = get_available_features(df, self.features)
        fill_values = [
            number(median) for median in self.medians or [None] * len(self.features)
        ]
        imputed_exprs = [
            (
                f"if({is_finite(quoted(feature))}, {quoted(feature)}, {fill_value})"
                if feature in available_features
                else fill_value
            )
            for feature, fill_value in zip(self.features, fill_values)
        ]
        return dict(zip(self.features, self._scaled(imputed_exprs)))

    def points(
        self, df: DataFrame, passthrough_cols: Sequence[str] = ("row_id", "target")
    ) -> DataFrame:
        """Select ``passthrough_cols`` and assemble the preprocessed values into a ``features`` array."""
        return df.selectExpr(
            *passthrough_cols, f"{vector(self.columns(df).values())} AS features"
        )

    def scale_points(self, points: DataFrame) -> DataFrame:
        """Scale points that are already imputed, such as resampled ones."""
        if self.centres is None:
            return points
        scaled_exprs = self._scaled(
            [f"get(features, {index})" for index in range(len(self.features))]
        )
        return points.selectExpr(
            "row_id", "target", f"{vector(scaled_exprs)} AS features"
        )

    def save(self, store: Store) -> None:
        store.write_notes(_ARTIFACT_NAME, asdict(self))

    @classmethod
    def load(cls, store: Store) -> Preparation:
        if not store.has(_ARTIFACT_NAME):
            raise MissingInputError(f"No preparation is saved at {store.root.path}")
        return cls(**store.notes(_ARTIFACT_NAME))

    def _scaled(self, exprs: list[str]) -> list[str]:
        if self.centres is None:
            return exprs
        return [
            f"({expr} - {number(centre)}) / {number(scale)}"
            for expr, centre, scale in zip(exprs, self.centres, self.scales)
        ]
