"""Newton's method for regularised linear classifiers, fitting many parameter sets and folds in the same scans.

Each scan aggregates the loss, gradient and Hessian of every model that has not yet converged. Convergence
takes 10 to 30 scans even with nearly collinear features, whereas a first-order solver such as Spark ML's
needs hundreds of scans per model.
"""

import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from scoreloom.operators.core.blocks import sum_over_blocks
from scoreloom.operators.models.fold_scores import score_held_out_folds
from scoreloom.operators.models.training_set import TrainingSet, class_weights

MAX_SCANS = 200

_NO_FOLD = -1
_CONVERGENCE_TOLERANCE = 1e-6

# The hinge loss has no curvature, so it is smoothed. The smoothing width is gradually reduced to this value.
_MIN_SMOOTHING_WIDTH = 1 / 256


class Objective(NamedTuple):
    """Training objective: the total class-weighted ``loss`` ("log" or "hinge") plus ``l1 * |w| + l2 / 2 * w^2``."""

    loss: str
    l1: float
    l2: float
    class_weight: str


class _LossQuery(NamedTuple):
    """A request to evaluate the loss at the coefficients ``point``, excluding the ``held_out`` fold.

    The loss per row is ``width * log(1 + exp((corner - margin) / width))``.
    """

    point: np.ndarray
    corner: float
    width: float
    weights: tuple[float, float]
    held_out: int


def _compute_loss_terms(block: np.ndarray, probes: Sequence[_LossQuery]) -> np.ndarray:
    """Return one matrix per loss query: the Hessian, followed by a gradient row and a loss row."""
    target, fold = block[:, :2].T.astype(int)
    design_matrix = np.column_stack([np.ones(len(block)), block[:, 2:]])
    signed_target = 2.0 * target - 1
    num_coefs = design_matrix.shape[1]
    terms = np.zeros((len(probes), num_coefs + 2, num_coefs))
    for query, query_terms in zip(probes, terms):
        sample_weight = np.take(query.weights, target) * (fold != query.held_out)
        margin = (
            signed_target * (design_matrix @ query.point) - query.corner
        ) / query.width
        exp_term = np.exp(-np.minimum(np.abs(margin), 200))
        sqrt_curvature = np.sqrt(sample_weight * exp_term / query.width) / (
            1 + exp_term
        )
        # Skip rows far from the hinge point, whose contribution to the Hessian is below rounding error.
        active_rows = np.flatnonzero(sqrt_curvature > 1e-8 * sqrt_curvature.max())
        weighted_design = design_matrix[active_rows] * sqrt_curvature[active_rows, None]
        query_terms[:num_coefs] = weighted_design.T @ weighted_design
        query_terms[num_coefs] = (
            -(
                sample_weight
                * signed_target
                * np.where(margin > 0, exp_term, 1.0)
                / (1 + exp_term)
            )
            @ design_matrix
        )
        query_terms[num_coefs + 1, 0] = (
            query.width * sample_weight @ (np.log1p(exp_term) - np.minimum(margin, 0))
        )
    return terms


def _solve_lasso_subproblem(
    hessian: np.ndarray, gradient: np.ndarray, start: np.ndarray, l1: np.ndarray
) -> np.ndarray:
    """Minimise the quadratic approximation around ``start`` plus ``l1 @ |w|`` using a signed active-set method."""
    coefs, signs = start.copy(), np.sign(start)
    for _ in range(50 * len(start)):
        is_active = (signs != 0) | (l1 == 0)
        current_gradient = gradient + hessian @ (coefs - start)
        step = np.zeros(len(start))
        step[is_active] = -np.linalg.solve(
            hessian[np.ix_(is_active, is_active)],
            (current_gradient + l1 * signs)[is_active],
        )
        sign_flip_idx = np.flatnonzero((l1 > 0) & ((coefs + step) * signs < 0))
        if len(sign_flip_idx):
            step_sizes = -coefs[sign_flip_idx] / step[sign_flip_idx]
            coefs += step_sizes.min() * step
            coefs[sign_flip_idx[step_sizes.argmin()]] = signs[
                sign_flip_idx[step_sizes.argmin()]
            ] = 0
            continue
        coefs += step
        current_gradient += hessian @ step
        kkt_violations = np.where(
            is_active, 0, np.abs(current_gradient) - l1 * (1 + 1e-9)
        )
        if kkt_violations.max() <= 0:
            break
        signs[kkt_violations.argmax()] = -np.sign(
            current_gradient[kkt_violations.argmax()]
        )
    return coefs


class _NewtonSolver:
    """Optimisation state for one model. The intercept is the first coefficient and is not regularised."""

    def __init__(
        self,
        objective: Objective,
        sizes: dict[int, int],
        held_out_fold: int,
        num_features: int,
    ):
        good_weight, bad_weight = class_weights(sizes, objective.class_weight)
        self.accepted = np.array(
            [
                math.log(bad_weight * sizes[1] / (good_weight * sizes[0])),
                *[0.0] * num_features,
            ]
        )
        self.probe = _LossQuery(
            self.accepted,
            float(objective.loss == "hinge"),
            1.0,
            (good_weight, bad_weight),
            held_out_fold,
        )
        self.settled = False
        self._l1, self._l2 = (
            strength * (np.arange(num_features + 1) > 0)
            for strength in (objective.l1, objective.l2)
        )
        self._least = math.inf

    def advance(self, terms: np.ndarray) -> None:
        """Take a Newton step using the loss ``terms``, or backtrack halfway if the objective increased."""
        coefs = self.probe.point
        l1 = self._l1
        l2 = self._l2
        objective_value = terms[-1, 0] + l1 @ np.abs(coefs) + l2 @ coefs**2 / 2
        if not objective_value <= self._least * (1 + 1e-12):
            self.probe = self.probe._replace(point=(coefs + self.accepted) / 2)
            return
        self.accepted, self._least = coefs, objective_value
        # Slight damping keeps the Hessian invertible when features are collinear; it does not change the optimum.
        hessian = terms[:-2] + np.diag(l2 + 1e-10 * terms.diagonal() + 1e-12)
        self.probe = self.probe._replace(
            point=_solve_lasso_subproblem(hessian, terms[-2] + l2 * coefs, coefs, l1)
        )
        step = self.probe.point - coefs
        squared_decrement = step @ hessian @ step
        if self.probe.corner and self.probe.width > _MIN_SMOOTHING_WIDTH:
            if squared_decrement < 0.01 * self.probe.width * objective_value:
                self.probe, self._least = (
                    self.probe._replace(width=self.probe.width / 2),
                    math.inf,
                )
        elif squared_decrement < _CONVERGENCE_TOLERANCE:
            self.accepted, self.settled = self.probe.point, True


def _run_solvers(training: TrainingSet, solvers: Sequence[_NewtonSolver]) -> None:
    blocks = training.blocks()

    def aggregate_loss_terms(probes: list[_LossQuery]) -> np.ndarray:
        num_coefs = len(probes[0].point)
        # The Hessian is symmetric, so only its lower triangle is transferred.
        tril_mask = np.tri(num_coefs + 2, num_coefs, dtype=bool)
        terms = np.zeros((len(probes), num_coefs + 2, num_coefs))
        terms[:, tril_mask] = sum_over_blocks(
            blocks,
            lambda block: _compute_loss_terms(block, probes)[:, tril_mask],
            (len(probes), tril_mask.sum()),
            training.partitions,
        )
        terms[:, :num_coefs] += np.tril(terms[:, :num_coefs], -1).mT
        return terms

    for _ in range(MAX_SCANS):
        active_solvers = [solver for solver in solvers if not solver.settled]
        if not active_solvers:
            return
        for solver, terms in zip(
            active_solvers,
            aggregate_loss_terms([solver.probe for solver in active_solvers]),
        ):
            solver.advance(terms)


def _check_convergence(solvers_by_objective: Iterable[Sequence[_NewtonSolver]]) -> None:
    converged = [
        all(solver.settled for solver in solvers) for solvers in solvers_by_objective
    ]
    if converged and not any(converged):
        raise ArithmeticError(
            f"The linear model had not converged after {MAX_SCANS} scans"
        )


def fit(training: TrainingSet, objective: Objective) -> list[float]:
    """Fit a linear model and return its intercept followed by its coefficients."""
    solver = _NewtonSolver(objective, training.sizes, _NO_FOLD, training.width)
    _run_solvers(training, [solver])
    _check_convergence([[solver]])
    return solver.accepted.tolist()


def compute_out_of_fold_margins(
    training: TrainingSet, objectives: Sequence[Objective]
) -> DataFrame:
    """Return each row's out-of-fold margin as ``score``, for each objective.

    The score is NaN if the training split lacks a class or the fit did not converge.
    Raise ArithmeticError if no objective converged.
    """
    solvers_by_fold = {
        fold: [
            _NewtonSolver(objective, training.sizes_without(fold), fold, training.width)
            for objective in objectives
        ]
        for fold in training.folds
        if min(training.sizes_without(fold).values()) > 0
    }
    _run_solvers(
        training,
        [
            solver
            for fold_solvers in solvers_by_fold.values()
            for solver in fold_solvers
        ],
    )
    _check_convergence(zip(*solvers_by_fold.values()))
    coefs = np.full(
        (max(training.folds) + 1, training.width + 1, len(objectives)), np.nan
    )
    for fold, fold_solvers in solvers_by_fold.items():
        coefs[fold] = np.column_stack(
            [
                np.where(solver.settled, solver.accepted, np.nan)
                for solver in fold_solvers
            ]
        )

    def compute_margins(fold: int, features: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, einsum sums in a fixed order, so identical rows get identical scores.
        return coefs[fold, 0] + np.einsum("rf,fs->rs", features, coefs[fold, 1:])

    return score_held_out_folds(training.rows, compute_margins)
