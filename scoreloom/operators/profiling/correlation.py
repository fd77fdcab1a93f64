"""Pearson correlation for all column pairs, each computed over the rows where both values are finite.

Spark's built-in ``Correlation`` does not support pairwise deletion, and thousands of ``corr`` aggregates
are slow to compile and run. Instead, each batch of rows is reduced to pairwise moments with four
matrix products, and Spark merges the moments.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.functions.sql import array, aliased_columns, number, quoted
from scoreloom.operators.core.blocks import as_matrix
from scoreloom.operators.core.frames import small_frame
from scoreloom.operators.core.long_form import var_name

HIGH_CORRELATION = 0.7
REDUNDANT_CORRELATION = 0.95
MAX_VIF = 10

_CANCELLATION_THRESHOLD = 1e-4
_ROUNDING_TOLERANCE = 1e-10


class _Moments(NamedTuple):
    """Pairwise moments: entry ``[a, b]`` describes column ``a`` over the rows where ``b`` is also finite."""

    rows: np.ndarray
    mean: np.ndarray
    scatter: np.ndarray
    joint: np.ndarray


def _compute_batch_moments(block: np.ndarray) -> _Moments:
    finite = np.isfinite(block)
    sorted_values = np.sort(np.where(finite, block, np.inf), axis=0)
    medians = sorted_values[
        np.maximum(finite.sum(axis=0) - 1, 0) // 2, np.arange(block.shape[1])
    ]
    centre = np.where(np.isfinite(medians), medians, 0.0)
    offsets = np.where(finite, block - centre, 0.0)
    mask = finite.astype(float)
    counts = mask.T @ mask
    sums = offsets.T @ mask
    sums_sq = (offsets**2).T @ mask
    shift = sums / np.maximum(counts, 1)
    moments = _Moments(
        counts,
        centre[:, None] + shift,
        sums_sq - sums * shift,
        offsets.T @ offsets - sums * shift.T,
    )

    # Recompute pairs affected by catastrophic cancellation, where the shared values cluster far from the median.
    unstable = moments.scatter < _CANCELLATION_THRESHOLD * sums_sq
    for pair in np.argwhere(np.triu(unstable | unstable.T, 1)):
        complete_rows = block[:, pair][finite[:, pair].all(axis=1)]
        mean = complete_rows[0] + (complete_rows - complete_rows[0]).mean(axis=0)
        cross_products = (complete_rows - mean).T @ (complete_rows - mean)
        symmetric_idx = pair, pair[::-1]
        moments.mean[symmetric_idx], moments.scatter[symmetric_idx] = (
            mean,
            cross_products.diagonal(),
        )
        moments.joint[symmetric_idx] = cross_products[0, 1]
    return moments


def _merge_moments(left: _Moments, right: _Moments) -> _Moments:
    counts = left.rows + right.rows
    right_weight = right.rows / np.maximum(counts, 1)
    delta = right.mean - left.mean
    return _Moments(
        counts,
        np.where(left.rows > 0, left.mean + delta * right_weight, right.mean),
        left.scatter + right.scatter + delta * delta * left.rows * right_weight,
        left.joint + right.joint + delta * delta.T * left.rows * right_weight,
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        moments = _compute_batch_moments(as_matrix(batch.column(0)))
        total = moments if total is None else _merge_moments(total, moments)
    if total is not None:
        a, b = np.triu_indices(len(total.rows), 1)
        yield pa.record_batch(
            {
                "a": a.astype(np.int32),
                "b": b.astype(np.int32),
                "rows": total.rows[a, b].astype(np.int64),
                "mean_a": total.mean[a, b],
                "mean_b": total.mean[b, a],
                "scatter_a": total.scatter[a, b],
                "scatter_b": total.scatter[b, a],
                "joint": total.joint[a, b],
            }
        )


def compute_pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column pair, with ``var_a`` preceding ``var_b`` in ``columns``.

    The correlation is null if either column is constant over the rows where both are finite.
    """
    partials_df = df.selectExpr(
        f"CAST({array(map(quoted, columns))} AS array<double>)"
    ).mapInArrow(
        _compute_partition_moments,
        "a int, b int, rows bigint, mean_a double, mean_b double, scatter_a double, scatter_b double, joint double",
    )
    # Centre on the mean of the pair's largest partition so that a constant column's variance stays exactly 0.
    deltas = {
        f"step_{side}": f"mean_{side} - max_by(mean_{side}, rows) OVER (PARTITION BY a, b)"
        for side in "ab"
    }

    def build_comoment_expr(partial_col: str, dx: str, dy: str) -> str:
        return f"sum({partial_col} + rows * {dx} * {dy}) - sum(rows * {dx}) * sum(rows * {dy}) / sum(rows)"

    moments_df = (
        partials_df.filter("rows > 0")
        .select("*", *aliased_columns(deltas))
        .groupBy("a", "b")
        .agg(
            *aliased_columns(
                n_rows="sum(rows)",
                scatter_a=build_comoment_expr("scatter_a", "step_a", "step_a"),
                scatter_b=build_comoment_expr("scatter_b", "step_b", "step_b"),
                joint=build_comoment_expr("joint", "step_a", "step_b"),
            )
        )
    )
    pairs_df = df.sparkSession.range(1, len(columns), numPartitions=1).selectExpr(
        "explode(sequence(0, int(id) - 1)) AS a", "int(id) AS b"
    )
    coefficient_expr = (
        "least(greatest(joint / (sqrt(scatter_a) * sqrt(scatter_b)), -1D), 1D)"
    )
    correlation_expr = f"if(scatter_a > 0 AND scatter_b > 0, {coefficient_expr}, NULL)"
    return (
        pairs_df.join(moments_df, ["a", "b"], "left")
        .select(
            var_name(columns, "var_a", "a"),
            var_name(columns, "var_b", "b"),
            *aliased_columns(
                n_rows="coalesce(n_rows, 0)", correlation=correlation_expr
            ),
        )
        .select(
            "*",
            *aliased_columns(
                is_high=f"coalesce(abs(correlation) >= {number(HIGH_CORRELATION)}, false)",
                is_redundant=f"coalesce(abs(correlation) >= {number(REDUNDANT_CORRELATION)}, false)",
            ),
        )
    )


def compute_vif(
    df: DataFrame, columns: Sequence[str], max_vif: float = MAX_VIF
) -> DataFrame:
    """Compute each column's R-squared against the other columns, and its variance inflation factor (VIF).

    Assumes no missing values. ``vif`` is infinite for an exact linear combination of other columns,
    and null for a constant column.
    """
    col_index = {name: i for i, name in enumerate(columns)}
    corr_matrix = np.eye(len(columns))
    pairs = (
        compute_pairwise_correlations(df, columns)
        .filter("correlation IS NOT NULL")
        .collect()
    )
    for pair in pairs:
        a = col_index[pair.var_a]
        b = col_index[pair.var_b]
        corr_matrix[a, b] = corr_matrix[b, a] = pair.correlation
    non_constant_columns = {name for pair in pairs for name in (pair.var_a, pair.var_b)}

    def compute_vif_row(name: str) -> tuple:
        if name not in non_constant_columns:
            return name, None, None, False
        others = np.arange(len(columns)) != col_index[name]
        corrs = corr_matrix[col_index[name], others]
        r2 = min(
            corrs
            @ np.linalg.lstsq(
                corr_matrix[np.ix_(others, others)], corrs, _ROUNDING_TOLERANCE
            )[0],
            1.0,
        )
        vif = 1 / (1 - r2) if r2 < 1 - _ROUNDING_TOLERANCE else np.inf
        return name, r2, vif, bool(vif > max_vif)

    schema = "var_name string, r_squared double, vif double, is_collinear boolean"
    return small_frame(df.sparkSession, map(compute_vif_row, columns), schema)
