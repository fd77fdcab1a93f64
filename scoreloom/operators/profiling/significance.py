"""Univariate significance tests of whether a feature discriminates between good and bad borrowers."""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.numeric import dispersion_or_zero
from scoreloom.functions.probability import normal_p_value, student_p_value
from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.core.frames import small_frame
from scoreloom.operators.core.long_form import (
    TARGET,
    fill_missing_variables,
    finite_values,
    numeric_columns,
)
from scoreloom.operators.core.tallies import TallyResult, Tally, examine_columns

ALPHA = 0.05

_MAX_STEPS = 200


def _classify_significance(p_value: float | None, alpha: float) -> str:
    return "Significant" if p_value is not None and p_value < alpha else "Insignificant"


def run_t_tests(df: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Compare each feature's mean between good and bad rows using Student's two-sample t-test (pooled variance)."""
    columns = numeric_columns(df)
    moment_exprs = {}
    for label, target in (("good", 0), ("bad", 1)):
        value_expr = f"if(target = {target}, value, NULL)"
        moment_exprs |= {
            f"n_{label}": f"count({value_expr})",
            f"mean_{label}": f"avg({value_expr})",
            f"scatter_{label}": f"{dispersion_or_zero('var_pop', value_expr)} * count({value_expr})",
        }
    std_err_expr = "sqrt((scatter_good + scatter_bad) / (n_good + n_bad - 2) * (1 / n_good + 1 / n_bad))"
    is_defined_expr = "n_good > 0 AND n_bad > 0 AND scatter_good + scatter_bad > 0"
    stats_df = (
        finite_values(df, columns, [TARGET])
        .groupBy("var_no")
        .agg(*aliased_columns(moment_exprs))
        .select(
            "*",
            *aliased_columns(
                t_stat=f"if({is_defined_expr}, (mean_good - mean_bad) / {std_err_expr}, NULL)"
            ),
        )
    )
    results = []
    for row in (
        fill_missing_variables(stats_df, columns)
        .fillna(0, ["n_good", "n_bad"])
        .collect()
    ):
        p_value = (
            None
            if row.t_stat is None
            else student_p_value(row.t_stat, row.n_good + row.n_bad - 2)
        )
        class_stats = row.n_good, row.n_bad, row.mean_good, row.mean_bad
        results.append(
            (
                columns[row.var_no],
                *class_stats,
                row.t_stat,
                p_value,
                _classify_significance(p_value, alpha),
            )
        )
    return small_frame(
        df.sparkSession,
        results,
        "var_name string, n_good bigint, n_bad bigint, mean_good double, mean_bad double, "
        "t_stat double, p_value double, significance string",
    )


class _LogitParams(NamedTuple):
    """Parameters of the log-odds ``level + slope * (value - centre)``; centring keeps the fit well conditioned."""

    centre: float
    level: float
    slope: float


class _Likelihood(NamedTuple):
    """Negative log-likelihood, with the score and Fisher information for the intercept (``level``) and slope."""

    loss: float
    score_level: float
    score_slope: float
    info_level: float
    info_mixed: float
    info_slope: float


def _fit_newton_raphson(
    pending: dict[str, _LogitParams],
    likelihood_fn: Callable[[dict[str, _LogitParams]], dict[str, _Likelihood]],
) -> dict[str, tuple[_LogitParams, float]]:
    """Maximise all likelihoods as a batch; return the parameters and slope standard error of each converged fit."""
    accepted, converged = {}, {}
    for _ in range(_MAX_STEPS):
        if not pending:
            break
        proposed = {}
        for name, terms in likelihood_fn(pending).items():
            params = pending[name]
            determinant = terms.info_level * terms.info_slope - terms.info_mixed**2
            prev_params, prev_loss = accepted.get(
                name, (_LogitParams(params.centre, 0.0, 0.0), math.inf)
            )
            if not (determinant > 0 and terms.loss <= prev_loss * (1 + 1e-11)):
                proposed[name] = _LogitParams(*np.mean([params, prev_params], axis=0))
                continue
            accepted[name] = params, terms.loss
            intercept_step = (
                terms.info_slope * terms.score_level
                - terms.info_mixed * terms.score_slope
            ) / determinant
            slope_step = (
                terms.info_level * terms.score_slope
                - terms.info_mixed * terms.score_level
            ) / determinant
            next_params = _LogitParams(
                params.centre, params.level + intercept_step, params.slope + slope_step
            )
            std_err = math.sqrt(terms.info_level / determinant)
            if (
                abs(intercept_step) < 1e-7
                and abs(slope_step) <= 1e-7 * abs(next_params.slope) + 1e-11 * std_err
            ):
                converged[name] = next_params, std_err
            else:
                proposed[name] = next_params
        pending = proposed
    return converged


def _compute_binned_likelihood(tally: Tally, params: _LogitParams) -> _Likelihood:
    """Approximate the likelihood by replacing each value with its bin midpoint."""
    good = tally.rows - tally.bad
    bad = tally.bad
    offset = tally.low + (tally.high - tally.low) / 2 - params.centre
    log_odds = params.level + params.slope * offset
    loss_if_bad = np.logaddexp(0, -log_odds)
    loss_if_good = np.logaddexp(0, log_odds)
    residual = bad * np.exp(-loss_if_good) - good * np.exp(-loss_if_bad)
    weight = tally.rows * np.exp(-loss_if_bad - loss_if_good)
    loss = bad @ loss_if_bad + good @ loss_if_good
    return _Likelihood(
        loss,
        residual.sum(),
        residual @ offset,
        weight.sum(),
        weight @ offset,
        weight @ offset**2,
    )


def _compute_exact_likelihoods(
    df: DataFrame, params_by_column: dict[str, _LogitParams]
) -> dict[str, _Likelihood]:
    """Compute exact likelihoods in a single scan of only the columns still being fitted."""
    columns = list(params_by_column)
    rows = [
        (var_no, *params) for var_no, params in enumerate(params_by_column.values())
    ]
    params_df = small_frame(
        df.sparkSession, rows, "var_no int, centre double, level double, slope double"
    )
    likelihoods_df = (
        finite_values(df, columns, [TARGET])
        .join(F.broadcast(params_df), "var_no")
        .selectExpr(
            "var_no",
            "2 * target - 1 AS side",
            "value - centre AS x",
            "side * (level + slope * x) AS margin",
        )
        .selectExpr("*", "exp(-abs(margin)) AS tail")
        .selectExpr("*", "side * if(margin > 0, tail, 1D) / (1 + tail) AS residual")
        .selectExpr("*", "tail / (1 + tail) / (1 + tail) AS w")
        .groupBy("var_no")
        .agg(
            *aliased_columns(
                loss="sum(log1p(tail) - least(margin, 0D))",
                score_level="sum(residual)",
                score_slope="sum(residual * x)",
                info_level="sum(w)",
                info_mixed="sum(w * x)",
                info_slope="sum(w * x * x)",
            )
        )
    )
    return {
        columns[var_no]: _Likelihood(*terms)
        for var_no, *terms in likelihoods_df.collect()
    }


def _fit_binned_logit(name: str, tally: Tally) -> TallyResult:
    """Return a feature's value count and, if its classes overlap, the logit parameters fitted to its bins.

    The slope's standard error is included only if the fit is final, i.e. each bin holds a single distinct value.
    """
    n_rows = int(tally.rows.sum())
    n_bad = int(tally.bad.sum())
    good_bins = np.flatnonzero(tally.rows - tally.bad)
    bad_bins = np.flatnonzero(tally.bad)
    if not (
        len(good_bins)
        and len(bad_bins)
        and good_bins[-1] > bad_bins[0]
        and bad_bins[-1] > good_bins[0]
    ):
        return TallyResult(
            (n_rows, None, None), doubtful=(tally.bad > 0) & (tally.bad < tally.rows)
        )
    median = tally.low[np.searchsorted(tally.rows.cumsum(), n_rows / 2)]
    initial = _LogitParams(median, math.log(n_bad / (n_rows - n_bad)), 0.0)
    fits = _fit_newton_raphson(
        {name: initial},
        lambda batch: {name: _compute_binned_likelihood(tally, batch[name])},
    )
    params, std_err = fits.get(name, (initial, None))
    return TallyResult(
        (n_rows, params, std_err if np.array_equal(tally.low, tally.high) else None)
    )


def fit_univariate_logits(df: DataFrame, alpha: float = ALPHA) -> DataFrame:
    """Fit a univariate maximum-likelihood logistic regression of the target on each feature and run a Wald test.

    Each feature is first fitted on its binned counts. If binning merged distinct values, a few Newton
    steps over the raw rows refine the fit, with one aggregation per step for all features. A feature whose
    classes do not overlap has no finite estimate and is reported as not ``fitted``.
    Raises ``ArithmeticError`` if a fit does not converge.
    """
    columns = numeric_columns(df)
    binned_fits = examine_columns(df, columns, _fit_binned_logit, TARGET)
    fits = {
        name: (_LogitParams(*params), std_err)
        for name, (_, params, std_err) in binned_fits.items()
        if std_err
    }
    pending = {
        name: _LogitParams(*params)
        for name, (_, params, std_err) in binned_fits.items()
        if params and not std_err
    }
    fits |= _fit_newton_raphson(
        pending, lambda batch: _compute_exact_likelihoods(df, batch)
    )
    if unconverged := pending.keys() - fits.keys():
        raise ArithmeticError(
            f"The fit of {', '.join(sorted(unconverged))} had not converged after {_MAX_STEPS} steps"
        )
    results = []
    for name in columns:
        fit = None, None, None, None
        if name in fits:
            params, std_err = fits[name]
            z = params.slope / std_err
            fit = (
                params.level - params.slope * params.centre,
                params.slope,
                z,
                normal_p_value(z),
            )
        results.append(
            (
                name,
                binned_fits.get(name, [0])[0],
                name in fits,
                *fit,
                _classify_significance(fit[-1], alpha),
            )
        )
    return small_frame(
        df.sparkSession,
        results,
        "var_name string, n_rows bigint, fitted boolean, intercept double, coefficient double, "
        "z_stat double, p_value double, significance string",
    )
