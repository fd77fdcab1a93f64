"""Supervised binning with a univariate decision tree, grown best-first using Gini impurity.

Spark ML's trees are unsuitable because they evaluate only sampled thresholds and cannot limit the number
of leaves.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.core.frames import small_frame
from scoreloom.operators.core.long_form import TARGET, finite_values
from scoreloom.operators.core.ordered import running_totals
from scoreloom.operators.core.tallies import TallyResult, Tally
from scoreloom.sources.workspace import checkpoint

MAX_SEARCHED_CELLS = 500_000
ALWAYS_EXACT_VALUES = 10_000


class _Bin(NamedTuple):
    """A contiguous range of a variable's sorted rows, defined by the cumulative counts at its boundaries."""

    var_no: int
    min_rows: int
    rows_before: int
    bad_before: int
    rows_through: int
    bad_through: int

    def contrast(self, rows: np.ndarray, bad: np.ndarray) -> np.ndarray:
        """Return ``(left bad rate - right bad rate) * n_left * n_right`` for cuts at these cumulative counts."""
        n_left = rows - self.rows_before
        n_right = self.rows_through - rows
        return (bad - self.bad_before) * n_right - (self.bad_through - bad) * n_left

    def balance(self, rows: np.ndarray) -> np.ndarray:
        """Return the denominator of a cut's gain, ``contrast ** 2 / balance``."""
        n_left = rows - self.rows_before
        n_right = self.rows_through - rows
        return n_left * n_right * (n_left + n_right)


class _Cut(NamedTuple):
    """A bin's best cut point, located by the variable's cumulative ``rows`` and ``bad`` counts."""

    divides: _Bin
    gain: float
    rows: int
    bad: int


def _grow_trees(
    roots: list[_Bin],
    max_bins: Sequence[int],
    find_best_cuts: Callable[[list[_Bin]], list[_Cut]],
) -> dict[int, list[_Cut]]:
    """Greedily apply each variable's best cut until it reaches ``max_bins`` or no cut has positive gain."""
    candidates = defaultdict(list)
    selected = defaultdict(list)
    pending_bins = roots
    while pending_bins:
        for cut in find_best_cuts(pending_bins):
            candidates[cut.divides.var_no].append(cut)
        pending_bins = []
        for var_no, cuts in candidates.items():
            if not cuts:
                continue
            best = max(cuts, key=lambda cut: (cut.gain, -cut.rows))
            cuts.remove(best)
            selected[var_no].append(best)
            if len(selected[var_no]) + 1 == max_bins[var_no]:
                cuts.clear()
            else:
                pending_bins.append(
                    best.divides._replace(rows_through=best.rows, bad_through=best.bad)
                )
                pending_bins.append(
                    best.divides._replace(rows_before=best.rows, bad_before=best.bad)
                )
    return selected


def _root_bins(
    var_no: int, values: int, rows: int, bad: int, min_share: Fraction
) -> list[_Bin]:
    """Return a variable's root bin, or an empty list if it has too few distinct values or rows to split."""
    min_rows = int(rows * min_share)
    return (
        [_Bin(var_no, min_rows, 0, 0, rows, bad)] if values > 2 and min_rows > 0 else []
    )


def _edges_from_cuts(
    lowest: float, highest: float, neighbours: list[tuple[float, float]]
) -> list[float]:
    """Return sorted edges: the minimum, the maximum and the midpoint of each pair of ``neighbours``.

    If a midpoint rounds up to the higher value, the lower value is used instead.
    """
    midpoints = [
        (lower + upper) / 2 if (lower + upper) / 2 < upper else lower
        for lower, upper in neighbours
    ]
    return sorted(map(float, {lowest, highest, *midpoints}))


def _gain_upper_bounds(tally: Tally, node: _Bin) -> np.ndarray:
    """Return an upper bound on the gain of a cut within each cell, assuming its bad rows all lie at one end."""
    cum_rows = tally.rows.cumsum().astype(float)
    cum_bad = tally.bad.cumsum().astype(float)
    first_cut = np.maximum(cum_rows - tally.rows + 1, node.rows_before + node.min_rows)
    last_cut = np.minimum(cum_rows - 1, node.rows_through - node.min_rows)
    contrast_bad_first = node.contrast(cum_rows - tally.rows + tally.bad, cum_bad)
    contrast_bad_last = node.contrast(cum_rows - tally.bad, cum_bad - tally.bad)
    min_balance = np.where(
        first_cut <= last_cut,
        np.minimum(node.balance(first_cut), node.balance(last_cut)),
        np.inf,
    )
    return np.maximum(contrast_bad_first**2, contrast_bad_last**2) / min_balance


def best_edges(
    tally: Tally, max_bins: int, min_share: Fraction, tolerance: float = 0.0
) -> TallyResult:
    """Find bin edges by cutting between cells, flagging cells as ``doubtful`` if an inner cut could change the tree.

    Variables with more than ``ALWAYS_EXACT_VALUES`` distinct values may skip cuts whose relative improvement in
    gain is at most ``tolerance``. Returns no edges if the tally exceeds ``MAX_SEARCHED_CELLS`` and still needs
    refinement. That requires billions of values nearly independent of the target; ``edges_by_sorting`` is the fallback.
    """
    rows = tally.rows.cumsum()
    bad = tally.bad.cumsum()
    best_gains = {}

    def find_best_cuts(bins: list[_Bin]) -> list[_Cut]:
        cuts = []
        for node in bins:
            start = np.searchsorted(rows, node.rows_before + node.min_rows)
            end = np.searchsorted(rows, node.rows_through - node.min_rows, side="right")
            positions = rows[start:end].astype(float)
            gains = node.contrast(positions, bad[start:end]) ** 2 / node.balance(
                positions
            )
            best_gains[node] = gains.max(initial=0.0)
            if best_gains[node] > 0:
                best_idx = start + gains.argmax()
                cuts.append(_Cut(node, best_gains[node], rows[best_idx], bad[best_idx]))
        return cuts

    is_coarse = tally.low < tally.high
    min_distinct = len(rows) + int(is_coarse.sum())
    cuts = _grow_trees(
        _root_bins(0, min_distinct, int(rows[-1]), int(bad[-1]), min_share),
        [max_bins],
        find_best_cuts,
    )[0]
    needs_refinement = is_coarse & (min_distinct <= 2)
    if is_coarse.any():
        min_selected_gain = (
            min(cut.gain for cut in cuts) if len(cuts) + 1 == max_bins else 0.0
        )
        margin = (
            1 + tolerance
            if tolerance and min_distinct > ALWAYS_EXACT_VALUES
            else 1 - 1e-9
        )
        for node, gain in best_gains.items():
            needs_refinement |= is_coarse & (
                _gain_upper_bounds(tally, node) > max(gain, min_selected_gain) * margin
            )
    if needs_refinement.any() and len(rows) > MAX_SEARCHED_CELLS:
        return TallyResult([])
    neighbours = [
        (tally.high[cell], tally.low[cell + 1])
        for cell in np.searchsorted(rows, [cut.rows for cut in cuts])
    ]
    return TallyResult(
        _edges_from_cuts(tally.low[0], tally.high[-1], neighbours), needs_refinement
    )


def edges_by_sorting(
    df: DataFrame, columns: Sequence[str], max_bins: Sequence[int], min_share: Fraction
) -> dict[str, list[float]]:
    """Compute the same edges as ``best_edges`` for any distribution of values.

    Uses one distributed sort, then one scan per cut, shared across all variables.
    """
    spark = df.sparkSession
    values = finite_values(df, columns, [TARGET])
    counts = values.groupBy("var_no", "value").agg(
        *aliased_columns(rows="count(*)", bad="sum(target)")
    )
    ranked = checkpoint(
        running_totals(counts, ["var_no"], ["value"], ["rows", "bad"]).drop(
            "total_rows", "total_bad"
        )
    )

    def find_best_cuts(bins: list[_Bin]) -> list[_Cut]:
        schema = "bin_no int, var_no int, " + ", ".join(
            f"{field} bigint" for field in _Bin._fields[1:]
        )
        bins_df = small_frame(
            spark, [(bin_no, *node) for bin_no, node in enumerate(bins)], schema
        )
        best_df = (
            ranked.join(F.broadcast(bins_df), "var_no")
            .filter(
                "running_rows BETWEEN rows_before + min_rows AND rows_through - min_rows"
            )
            .selectExpr(
                "*",
                "double(running_rows - rows_before) AS n1",
                "double(rows_through - running_rows) AS n2",
            )
            .selectExpr(
                "*",
                "(running_bad - bad_before) * n2 - (bad_through - running_bad) * n1 AS contrast",
            )
            .selectExpr("*", "-contrast * contrast / (n1 * n2 * (n1 + n2)) AS cost")
            .groupBy("bin_no")
            .agg(F.min(F.struct("cost", "running_rows", "running_bad")))
        )
        return [
            _Cut(bins[bin_no], -cost, rows, bad)
            for bin_no, (cost, rows, bad) in best_df.collect()
            if cost < 0
        ]

    stats = (
        ranked.groupBy("var_no")
        .agg(
            *aliased_columns(
                distinct="count(*)",
                rows="sum(rows)",
                bad="sum(bad)",
                low="min(value)",
                high="max(value)",
            )
        )
        .collect()
    )
    roots = [
        root
        for row in stats
        for root in _root_bins(row.var_no, row.distinct, row.rows, row.bad, min_share)
    ]
    positions = [
        (var_no, cut.rows)
        for var_no, cuts in _grow_trees(roots, max_bins, find_best_cuts).items()
        for cut in cuts
    ]
    neighbours_df = (
        ranked.join(
            F.broadcast(small_frame(spark, positions, "var_no int, place bigint")),
            "var_no",
        )
        .filter("place IN (running_rows, running_rows - rows)")
        .groupBy("var_no", "place")
        .agg(*aliased_columns(below="min(value)", above="max(value)"))
    )
    neighbours = defaultdict(list)
    for pair in neighbours_df.collect():
        neighbours[pair.var_no].append((pair.below, pair.above))
    return {
        columns[row.var_no]: _edges_from_cuts(row.low, row.high, neighbours[row.var_no])
        for row in stats
    }
