"""Out-of-fold scoring for multiple parameter sets in a single scan."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.operators.core.blocks import as_matrix

_PASSTHROUGH_COLUMNS = ("row_id", "target", "fold")


def score_held_out_folds(
    df: DataFrame, score_fn: Callable[[int, np.ndarray], np.ndarray]
) -> DataFrame:
    """Return ``(row_id, target, fold, setting_no, score)`` rows for every fold except 0, which is never held out.

    ``score_fn`` takes a fold number and a feature matrix from that fold, and returns one column per parameter set.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                fold_batch = batch.filter(folds == fold)
                scores = score_fn(int(fold), as_matrix(fold_batch["features"]))
                offsets = np.arange(0, scores.size + 1, scores.shape[1], dtype=np.int32)
                yield fold_batch.select(_PASSTHROUGH_COLUMNS).append_column(
                    "scores", pa.ListArray.from_arrays(offsets, scores.ravel())
                )

    held_out_df = df.filter("fold > 0")
    scored_df = held_out_df.mapInArrow(
        score_batches, "row_id bigint, target int, fold int, scores array<double>"
    )
    return scored_df.selectExpr(
        *_PASSTHROUGH_COLUMNS, "posexplode(scores) AS (setting_no, score)"
    )
