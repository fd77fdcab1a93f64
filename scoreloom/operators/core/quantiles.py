"""Exact quantiles computed without collecting a column on a single node.

Quantile ``p`` lies at position ``(n - 1) * p`` among the sorted values and is interpolated
linearly. Positions use exact arithmetic, so an integer position returns the value at that index.
"""

from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from math import ceil, floor

import numpy as np
from pyspark.sql import DataFrame

from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.core.long_form import TARGET
from scoreloom.operators.core.ordered import running_totals
from scoreloom.operators.core.tallies import TallyResult, Tally, examine_columns

MEDIAN = (Fraction(1, 2),)
QUARTILES = (Fraction(1, 4), Fraction(1, 2), Fraction(3, 4))


def quantile_levels(num_bins: int) -> list[Fraction]:
    """Return the quantile levels 0, 1/num_bins, ..., 1."""
    return [Fraction(step, num_bins) for step in range(num_bins + 1)]


def tally_quantiles(
    tally: Tally, levels: Iterable[Fraction], tolerance: float = 0.0
) -> TallyResult:
    """Compute quantiles from a tally. Cells with at most a ``tolerance`` fraction of the rows are approximated by their maximum."""
    cumulative_rows = tally.rows.cumsum()
    quantiles = []
    needs_refinement = np.zeros(len(cumulative_rows), bool)
    for level in levels:
        position = (int(cumulative_rows[-1]) - 1) * level
        cell_indices = np.searchsorted(
            cumulative_rows, [floor(position), ceil(position)], side="right"
        )
        lower, upper = (tally.high if level else tally.low)[cell_indices].tolist()
        quantiles.append(
            lower if tolerance else lower + (upper - lower) * float(position % 1)
        )
        needs_refinement[cell_indices] = True
    return TallyResult(
        quantiles, needs_refinement & (tally.rows > tolerance * cumulative_rows[-1])
    )


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    levels: Sequence[Fraction] | Callable[[int], Iterable[Fraction]],
) -> dict[str, list[float]]:
    """Compute exact quantiles of each column's finite values, omitting columns that have none.

    ``levels`` is a sequence of quantile levels, or a function that returns them given a column's finite value count.
    """

    def evaluate_tally(_: str, tally: Tally) -> TallyResult:
        return tally_quantiles(
            tally, levels(int(tally.rows.sum())) if callable(levels) else levels
        )

    return examine_columns(df, columns, evaluate_tally)


def class_quantiles(
    df: DataFrame, columns: Sequence[str], levels: Sequence[Fraction]
) -> dict[tuple[str, int], list[float]]:
    """Compute exact quantiles per column and target class, sharing scans between both classes."""

    def evaluate_tally(_: str, tally: Tally) -> TallyResult:
        class_tallies = {
            0: tally._replace(rows=tally.rows - tally.bad),
            1: tally._replace(rows=tally.bad),
        }
        results = {
            target: tally_quantiles(counts, levels)
            for target, counts in class_tallies.items()
            if counts.rows.any()
        }
        by_class = [(target, result.answer) for target, result in results.items()]
        return TallyResult(
            by_class, np.any([result.doubtful for result in results.values()], axis=0)
        )

    by_column = examine_columns(df, columns, evaluate_tally, TARGET)
    return {
        (name, target): quantiles
        for name, by_class in by_column.items()
        for target, quantiles in by_class
    }


def group_quantiles(
    counts_df: DataFrame, keys: Sequence[str], num_bins: int
) -> DataFrame:
    """Return each group's quantiles at levels 0, 1/num_bins, ..., 1 as an ascending ``quantiles`` array.

    ``counts_df`` holds the number of ``rows`` per group and ``value``. Unlike ``column_quantiles``, this
    requires a sort, but it supports any number of groups.
    """
    ranked_df = running_totals(counts_df, keys, ["value"], ["rows"])
    first_step = f"if(running_rows - rows < 1, 0, (running_rows - rows - 1) * {num_bins} DIV (total_rows - 1) + 1)"
    last_step = f"if(running_rows = total_rows, {num_bins}, (running_rows * {num_bins} - 1) DIV (total_rows - 1))"
    neighbours_df = (
        ranked_df.select(
            "*", *aliased_columns(first_step=first_step, last_step=last_step)
        )
        .filter("first_step <= last_step")
        .selectExpr(
            *keys,
            "value",
            "total_rows",
            "explode(sequence(first_step, last_step)) AS step",
        )
    )
    fraction_expr = f"((max(total_rows) - 1) * step % {num_bins} / {num_bins})"
    return (
        neighbours_df.groupBy(*keys, "step")
        .agg(
            *aliased_columns(
                quantile=f"min(value) + (max(value) - min(value)) * {fraction_expr}"
            )
        )
        .groupBy(*keys)
        .agg(*aliased_columns(quantiles="sort_array(collect_list(quantile))"))
    )
