"""Support vector machines with a linear or a Gaussian (RBF) kernel.

An exact kernel SVM compares all pairs of rows. Here each row is instead mapped to random Fourier features
whose inner products approximate the kernel (Rahimi and Recht, 2007), and a linear SVM is fitted
to their leading principal components, so the cost is linear in the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.functions.numeric import sigmoid
from scoreloom.operators.core.blocks import as_matrix, packed, sum_over_blocks
from scoreloom.operators.models import newton
from scoreloom.operators.models.formulas import MarginModel, ParametricModel
from scoreloom.operators.models.training_set import TrainingSet
from scoreloom.sources.workspace import checkpoint

COMPONENTS = 64

_PLATT_SCALING = newton.Objective("log", l1=0.0, l2=1e-3, class_weight="none")


def _build_objective(params: Mapping) -> newton.Objective:
    return newton.Objective("hinge", 0.0, 1 / params["c"], params["class_weight"])


def fit_linear(training: TrainingSet, params: Mapping) -> MarginModel:
    """Minimise ``c`` times the summed, class-weighted hinge loss plus half the squared L2 norm of the coefficients."""
    intercept, *coefficients = newton.fit(training, _build_objective(params))
    return MarginModel(intercept, coefficients)


def held_out_margins(training: TrainingSet, settings: Sequence[Mapping]) -> DataFrame:
    """Return the out-of-fold linear SVM margin of every row for each hyperparameter setting."""
    return newton.compute_out_of_fold_margins(
        training, [_build_objective(params) for params in settings]
    )


def _compute_fourier_features(
    features: np.ndarray, frequencies: np.ndarray
) -> np.ndarray:
    phases = np.einsum("rf,fw->rw", features, frequencies)
    return np.hstack([np.cos(phases), np.sin(phases)]) / np.sqrt(frequencies.shape[1])


@dataclass(frozen=True)
class KernelModel(ParametricModel):
    """A linear model of the bad-class log-odds on Fourier features with the given ``frequencies``."""

    frequencies: list[list[float]]
    intercept: float
    coefficients: list[float]

    def with_margin(self, points: DataFrame) -> DataFrame:
        frequencies = np.array(self.frequencies)
        intercept = self.intercept
        coefficients = np.array(self.coefficients)

        def add_margin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                fourier_features = _compute_fourier_features(
                    as_matrix(batch["features"]), frequencies
                )
                yield batch.append_column(
                    "margin",
                    pa.array(
                        intercept + np.einsum("rw,w->r", fourier_features, coefficients)
                    ),
                )

        return points.mapInArrow(add_margin, f"{points.schema.toDDL()}, margin double")

    def score(self, points: DataFrame) -> DataFrame:
        return self.with_margin(points).selectExpr(
            "* EXCEPT (margin)", f"{sigmoid('margin')} AS score"
        )


class KernelMap(NamedTuple):
    """An approximate Gaussian kernel feature map: random Fourier features projected onto their principal ``axes``."""

    frequencies: np.ndarray
    axes: np.ndarray

    def coordinates(self, features: np.ndarray) -> np.ndarray:
        return np.einsum(
            "rw,wc->rc",
            _compute_fourier_features(features, self.frequencies),
            self.axes,
        )


def fit_kernel_map(training: TrainingSet, params: Mapping) -> KernelMap:
    """Fit the principal axes on all rows. Tasks sum the Fourier features' Gram matrices, and only the sums are collected."""
    stddev = np.sqrt(2 * params["gamma"] / training.width)
    frequencies = np.random.default_rng(training.seed).normal(
        0, stddev, (training.width, params["waves"])
    )

    def compute_gram_matrix(features: np.ndarray) -> np.ndarray:
        fourier_features = _compute_fourier_features(features, frequencies)
        return fourier_features.T @ fourier_features

    blocks = packed(training.rows.select("features"))
    dim = 2 * params["waves"]
    gram_matrix = sum_over_blocks(
        blocks, compute_gram_matrix, (dim, dim), training.partitions
    )
    return KernelMap(
        frequencies, np.linalg.eigh(gram_matrix).eigenvectors[:, -COMPONENTS:]
    )


def _apply_kernel_map(training: TrainingSet, kernel_map: KernelMap) -> TrainingSet:
    def project_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            projected = pa.array(
                list(kernel_map.coordinates(as_matrix(batch["features"])))
            )
            yield batch.select(["row_id", "target", "fold"]).append_column(
                "features", projected
            )

    projected_df = training.rows.mapInArrow(
        project_features, "row_id bigint, target int, fold int, features array<double>"
    )
    return replace(
        training, rows=checkpoint(projected_df), width=kernel_map.axes.shape[1]
    )


def held_out_kernel_margins(
    training: TrainingSet, settings: Sequence[Mapping]
) -> DataFrame:
    """Return the out-of-fold kernel SVM margin of every row for each setting. All settings must share the same kernel."""
    return held_out_margins(
        _apply_kernel_map(training, fit_kernel_map(training, settings[0])), settings
    )


def fit_kernel(training: TrainingSet, params: Mapping) -> KernelModel:
    """Fit an SVM with the kernel ``exp(-gamma * mean squared difference)``. Features should be standardised.

    A logistic regression of the target on the margins (Platt scaling) then calibrates them to log-odds.
    """
    kernel_map = fit_kernel_map(training, params)
    intercept, *coefficients = newton.fit(
        _apply_kernel_map(training, kernel_map), _build_objective(params)
    )
    model = KernelModel(
        kernel_map.frequencies.tolist(),
        intercept,
        (kernel_map.axes @ coefficients).tolist(),
    )
    margins_df = model.with_margin(training.rows).selectExpr(
        "row_id", "target", "array(margin) AS features"
    )
    offset, slope = newton.fit(TrainingSet.of(margins_df, width=1), _PLATT_SCALING)
    scaled_coefficients = [slope * coefficient for coefficient in model.coefficients]
    return replace(
        model, intercept=offset + slope * intercept, coefficients=scaled_coefficients
    )
