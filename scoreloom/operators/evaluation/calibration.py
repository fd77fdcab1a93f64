"""Calibration of model scores to default probabilities using isotonic regression.

The pool adjacent violators algorithm (PAVA) gives the same fit regardless of merge order. Each score range is
therefore pooled in its own task, and only the few remaining steps are shuffled for a final merge per model.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.evaluation.discrimination import score_counts

_STEPS_SCHEMA = "model_name string, low double, high double, rows bigint, bad bigint"
_GRID_CELLS = 256


def _pool_adjacent_violators(steps: pa.Table) -> pa.Table:
    """Merge each model's adjacent steps, sorted by score, until their bad rates are strictly increasing."""
    model_ids = (
        steps["model_name"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    first_idx = np.arange(steps.num_rows)
    counts = steps["rows"].to_numpy()
    bad_counts = steps["bad"].to_numpy()
    while not (
        is_start := np.append(
            True,
            (np.diff(bad_counts / counts) > 0) | (np.diff(model_ids[first_idx]) != 0),
        )
    ).all():
        starts = np.flatnonzero(is_start)
        first_idx = first_idx[starts]
        counts = np.add.reduceat(counts, starts)
        bad_counts = np.add.reduceat(bad_counts, starts)
    last_idx = np.append(first_idx[1:], steps.num_rows) - 1
    range_columns = [
        steps["model_name"].take(first_idx),
        steps["low"].take(first_idx),
        steps["high"].take(last_idx),
    ]
    return pa.table([*range_columns, counts, bad_counts], schema=steps.schema)


def _pool_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if pooled_tables := [
        _pool_adjacent_violators(pa.table(batch)) for batch in batches
    ]:
        yield from _pool_adjacent_violators(
            pa.concat_tables(pooled_tables)
        ).to_batches()


def _pool_model(steps: pa.Table) -> pa.Table:
    return _pool_adjacent_violators(steps.sort_by("low"))


def isotonic_steps(outcomes: DataFrame) -> DataFrame:
    """Fit isotonic regression per ``model_name``, returning a ``probability`` for each ``low`` to ``high`` score range."""
    return (
        score_counts(outcomes, ["model_name"])
        .repartitionByRange("model_name", "score")
        .sortWithinPartitions("model_name", "score")
        .selectExpr(
            "model_name", "score AS low", "score AS high", "good + bad AS rows", "bad"
        )
        .mapInArrow(_pool_range, _STEPS_SCHEMA)
        .groupBy("model_name")
        .applyInArrow(_pool_model, _STEPS_SCHEMA)
        .selectExpr("*", "bad / rows AS probability")
    )


def with_calibrated(df: DataFrame, steps: DataFrame) -> DataFrame:
    """Add ``calibrated_probability`` for each ``score`` in [0, 1]; null if its model has no ``isotonic_steps``.

    Probabilities are interpolated between steps and clamped outside the fitted range. Each step is extended to
    the start of the next and exploded over the grid cells it overlaps, which turns the range join into an equi-join.
    """
    window = "OVER (PARTITION BY model_name ORDER BY low)"
    overlapping_cells = f"sequence(floor(_from * {_GRID_CELLS}), floor(least(_before, 1) * {_GRID_CELLS}))"
    intervals_df = steps.select(
        *aliased_columns(
            _model="model_name",
            _from=f"if(lag(low) {window} IS NULL, 0D, low)",
            _flat_to="high",
            _before=f"lead(low, 1, 2D) {window}",
            _own="probability",
            _next=f"coalesce(lead(probability) {window}, probability)",
        )
    ).selectExpr("*", f"explode({overlapping_cells}) AS _cell")
    condition = f"model_name = _model AND floor(score * {_GRID_CELLS}) = _cell AND score >= _from AND score < _before"
    interpolated = "least(_own + (_next - _own) * (greatest(score - _flat_to, 0) / (_before - _flat_to)), _next)"
    return df.join(intervals_df, F.expr(condition), "left").select(
        *df.columns, *aliased_columns(calibrated_probability=interpolated)
    )
