"""Bin all numeric variables of a table at once, computing edges and row counts in the same scans."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from scoreloom.operators.binning.cuts import best_edges, edges_by_sorting
from scoreloom.operators.binning.rules import BinningSettings
from scoreloom.operators.core.frames import small_frame
from scoreloom.operators.core.long_form import TARGET
from scoreloom.operators.core.quantiles import quantile_levels, tally_quantiles
from scoreloom.operators.core.tallies import (
    TallyEvaluator,
    TallyResult,
    Tally,
    examine_columns,
)

# Tolerances for approximate binning: relative error in a cut's gain, and quantile rank error as a fraction of rows.
GAIN_TOLERANCE = 0.001
RANK_TOLERANCE = 0.0005


class NumericBins(NamedTuple):
    """A variable's bin ``edges``, total and bad row counts per bin, and number of finite values.

    Bins are right-inclusive, and the first bin also includes its lower edge.
    """

    edges: list[float]
    total: list[int]
    bad: list[int]
    n_rows: int

    @property
    def gini_decrease(self) -> float:
        """The decrease in Gini impurity from splitting the binned rows into these bins, weighted by row count."""
        rows, bad_rows = sum(self.total), sum(self.bad)
        deviations = [
            (bad * rows - bad_rows * total, total)
            for total, bad in zip(self.total, self.bad)
            if total
        ]
        return 2.0 * sum(
            deviation**2 / (total * rows**2) for deviation, total in deviations
        )


def _count_bins(
    df: DataFrame, columns: Sequence[str], find_edges: TallyEvaluator
) -> dict[str, NumericBins]:
    def evaluate(name: str, tally: Tally) -> TallyResult:
        edges, needs_refinement = find_edges(name, tally)
        bounds = np.concatenate([np.nextafter(edges[:1], -np.inf), edges[1:]])
        bin_no = np.searchsorted(bounds, tally.low)
        counts = (
            np.bincount(bin_no, arr, len(bounds) + 1)[1:-1].astype(np.int64)
            for arr in (tally.rows, tally.bad)
        )
        bins = NumericBins(
            edges, *(arr.tolist() for arr in counts), int(tally.rows.sum())
        )
        return TallyResult(
            bins, needs_refinement | (bin_no != np.searchsorted(bounds, tally.high))
        )

    return {
        name: NumericBins(*result)
        for name, result in examine_columns(df, columns, evaluate, TARGET).items()
    }


def _quantile_edges(tally: Tally, max_bins: int, tolerance: float = 0.0) -> TallyResult:
    quantiles, needs_refinement = tally_quantiles(
        tally, quantile_levels(max_bins), tolerance
    )
    return TallyResult(sorted(set(quantiles)), needs_refinement)


def quantile_bins(
    df: DataFrame,
    columns: Sequence[str],
    settings: BinningSettings,
    tolerance: float = 0.0,
) -> dict[str, NumericBins]:
    """Compute equal-frequency bins from distinct quantiles, with relative rank error of at most ``tolerance``."""
    max_bins = {name: settings.rule(name).max_bins for name in columns}
    return _count_bins(
        df,
        columns,
        lambda name, tally: _quantile_edges(tally, max_bins[name], tolerance),
    )


def supervised_bins(
    df: DataFrame,
    columns: Sequence[str],
    settings: BinningSettings,
    tolerance: float = 0.0,
    overrule: Callable[[TallyEvaluator], TallyEvaluator] = lambda evaluator: evaluator,
) -> dict[str, NumericBins]:
    """Compute the bins that best separate good and bad rows. ``overrule`` can wrap the evaluator to override edges."""
    max_bins = {name: settings.rule(name).max_bins for name in columns}
    min_share = settings.min_bin_share
    find_edges = overrule(
        lambda name, tally: best_edges(tally, max_bins[name], min_share, tolerance)
    )
    bins_by_column = _count_bins(df, columns, find_edges)
    if unresolved := [name for name, bins in bins_by_column.items() if not bins.edges]:
        edges = edges_by_sorting(
            df, unresolved, [max_bins[name] for name in unresolved], min_share
        )
        bins_by_column |= _count_bins(
            df, unresolved, overrule(lambda name, _: TallyResult(edges[name]))
        )
    return bins_by_column


def resolve_bins(
    df: DataFrame, columns: Sequence[str], settings: BinningSettings
) -> dict[str, NumericBins]:
    """Bin by user-defined splits if set, otherwise by supervised cuts, falling back to quantiles if there is no gain."""
    rules = {name: settings.rule(name) for name in columns}

    def with_overrides(find_supervised_edges: TallyEvaluator) -> TallyEvaluator:
        def select_edges(name: str, tally: Tally) -> TallyResult:
            if rules[name].user_splits:
                return TallyResult(sorted(set(map(float, rules[name].user_splits))))
            supervised_result = find_supervised_edges(name, tally)
            if len(supervised_result.answer) != 2:
                return supervised_result
            edges, needs_refinement = _quantile_edges(tally, rules[name].max_bins)
            return TallyResult(edges, needs_refinement | supervised_result.doubtful)

        return select_edges

    return supervised_bins(df, columns, settings, overrule=with_overrides)


def edge_rows(spark: SparkSession, bins: Mapping[str, NumericBins]) -> DataFrame:
    """Return a DataFrame with one row per variable and bin edge."""
    rows = [
        (name, edge_no, edge)
        for name, var_bins in bins.items()
        for edge_no, edge in enumerate(var_bins.edges)
    ]
    return small_frame(spark, rows, "var_name string, edge_no int, edge double")
