"""Exact order statistics by iterative histogram refinement, without sorting the table.

The first scan reduces each column to a tally: a histogram whose ascending cells (bins) count values of similar
magnitude. Evaluating a tally gives a result and flags the cells that are too coarse for it to be exact. The next
scan recounts only those cells at a finer resolution and reuses all other counts. Only counts are shuffled, and a
few scans determine a quantile or bin edge, whether the column has a thousand values or billions.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scoreloom.functions.sql import (
    aliased_columns,
    number,
    quoted,
    without_wholestage_codegen,
    vector,
)
from scoreloom.operators.core.blocks import as_matrix, iter_blocks

NEW_CELLS_PER_SCAN = 2**13

_MIN_PARTS = 8
_MAX_SPLIT_CELLS = 2**14
_VALUES_PER_BLOCK = 2**22

# Remaining columns are deferred to a later scan once the combined cell count exceeds this limit.
_CELLS_PER_SCAN = 2**22

# Dropping a double's low 46 bits maps it to one of 2^18 cells, 64 per power of two.
_FINE_BITS = 46

# Splitting such a cell into this many parts puts each distinct value in its own part.
_EVERY_VALUE = 2 ** (_FINE_BITS + 1)

_CELLS_SCHEMA = (
    "var_no int, cell bigint, low double, high double, rows bigint, bad bigint"
)


class Tally(NamedTuple):
    """Histogram of non-empty cells in ascending order, with each cell's minimum, maximum, row count and bad count."""

    low: np.ndarray
    high: np.ndarray
    rows: np.ndarray
    bad: np.ndarray


class TallyResult(NamedTuple):
    """Result of evaluating a tally. It is final once every ``doubtful`` cell holds a single distinct value."""

    answer: Any
    doubtful: np.ndarray | bool = False


TallyEvaluator = Callable[[str, Tally], TallyResult]


class _CellSplit(NamedTuple):
    """Cells to refine, in ascending order, with the number of equal-width ``parts`` to split each into."""

    low: np.ndarray
    high: np.ndarray
    parts: np.ndarray

    def cells_of(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the values that fall within these cells, and the sub-cell ID of each."""
        cell_idx = np.minimum(np.searchsorted(self.high, values), len(self.high) - 1)
        in_range = (values >= self.low[cell_idx]) & (values <= self.high[cell_idx])
        values = values[in_range]
        cell_idx = cell_idx[in_range]
        offset = (
            (values - self.low[cell_idx])
            / (self.high - self.low)[cell_idx]
            * self.parts[cell_idx]
        )
        return values, cell_idx * 2 * _EVERY_VALUE + offset.astype(np.int64)


def _count_cells(
    batches: Iterator[pa.RecordBatch], splits: Sequence[_CellSplit | None]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches, _VALUES_PER_BLOCK // len(splits)):
        is_bad = block["target"].to_numpy() == 1
        for var_no, (column, split) in enumerate(
            zip(as_matrix(block["features"]).T, splits)
        ):
            column = column + 0.0  # Normalise -0.0 to 0.0.
            values = np.sort(column[np.isfinite(column)])
            values, cell_ids = (
                split.cells_of(values)
                if split
                else (values, values.view(np.int64) >> _FINE_BITS)
            )
            if len(values):
                last_idx = np.append(
                    np.flatnonzero(cell_ids[1:] != cell_ids[:-1]), len(values) - 1
                )
                counts = np.diff(last_idx, prepend=-1)
                bad_values = np.sort(column[is_bad])
                low = values[last_idx - counts + 1]
                high = values[last_idx]
                tally = Tally(
                    low,
                    high,
                    counts,
                    np.searchsorted(bad_values, high, "right")
                    - np.searchsorted(bad_values, low),
                )
                keys = {
                    "var_no": np.full(len(last_idx), var_no, np.int32),
                    "cell": cell_ids[last_idx],
                }
                yield pa.record_batch(keys | tally._asdict())


def _scan_tallies(
    frame: DataFrame, splits: Mapping[str, _CellSplit | None], target: str
) -> dict[str, Tally]:
    """Tally each column's split cells in one scan. Columns without a split have all finite values binned by magnitude."""
    names = list(splits)
    column_splits = list(splits.values())
    if all(column_splits):
        spans = [
            (quoted(name), number(split.low[0]), number(split.high[-1]))
            for name, split in splits.items()
        ]
        frame = frame.filter(
            without_wholestage_codegen(
                " OR ".join("{0} >= {1} AND {0} <= {2}".format(*span) for span in spans)
            )
        )
    cell_table = (
        frame.select(
            *aliased_columns(features=vector(map(quoted, names)), target=target)
        )
        .mapInArrow(lambda batches: _count_cells(batches, column_splits), _CELLS_SCHEMA)
        .groupBy("var_no", "cell")
        .agg(
            *aliased_columns(
                low="min(low)", high="max(high)", rows="sum(rows)", bad="sum(bad)"
            )
        )
        .drop("cell")
        .toArrow()
    )
    var_no, *fields = (column.to_numpy() for column in cell_table.columns)
    order = np.lexsort((fields[0], var_no))
    by_column = np.split(order, np.searchsorted(var_no[order], range(1, len(names))))
    return {
        name: Tally(*(field[indices] for field in fields))
        for name, indices in zip(names, by_column)
        if len(indices)
    }


def _plan_cell_split(tally: Tally, coarse_idx: np.ndarray) -> tuple[_CellSplit, int]:
    """Allocate ``NEW_CELLS_PER_SCAN`` to the most populated coarse cells; return the split and its maximum cell count.

    A cell with fewer rows than its quota is split into its distinct values, and the unused quota goes to other cells.
    """
    coarse_idx = np.sort(
        coarse_idx[np.argsort(-tally.rows[coarse_idx], kind="stable")][
            :_MAX_SPLIT_CELLS
        ]
    )
    counts = tally.rows[coarse_idx]
    sorted_counts = np.sort(counts)
    quotas = (NEW_CELLS_PER_SCAN - sorted_counts.cumsum() + sorted_counts) // np.arange(
        len(counts), 0, -1
    )
    quota = max(quotas.max(), _MIN_PARTS)
    parts = np.where(counts <= quota, _EVERY_VALUE, quota)
    return _CellSplit(tally.low[coarse_idx], tally.high[coarse_idx], parts), int(
        np.minimum(counts, quota + 1).sum()
    )


def _refine_tally(tally: Tally, split: _CellSplit, parts: Tally) -> Tally:
    is_unsplit = ~np.isin(tally.low, split.low)
    insert_idx = np.searchsorted(tally.low[is_unsplit], parts.low)
    return Tally(
        *(np.insert(old[is_unsplit], insert_idx, new) for old, new in zip(tally, parts))
    )


def examine_columns(
    frame: DataFrame, columns: Sequence[str], examine: TallyEvaluator, target: str = "0"
) -> dict[str, Any]:
    """Refine the tally of each numeric column that has finite values, and return the final result of ``examine``.

    ``examine`` receives a column's name and tally. Rows are counted as bad where ``target`` is 1.
    """
    results, tallies = {}, (
        _scan_tallies(frame, dict.fromkeys(columns), target) if columns else {}
    )
    while tallies:
        splits, num_cells = {}, 0
        for name, tally in list(tallies.items()):
            results[name], needs_refinement = examine(name, tally)
            if not len(
                coarse_idx := np.flatnonzero(
                    needs_refinement & (tally.low < tally.high)
                )
            ):
                del tallies[name]
                continue
            splits[name], num_new_cells = _plan_cell_split(tally, coarse_idx)
            if (
                num_cells := num_cells + len(tally.rows) + num_new_cells
            ) > _CELLS_PER_SCAN:
                break
        split_tallies = _scan_tallies(frame, splits, target) if splits else {}
        tallies |= {
            name: _refine_tally(tallies[name], split, split_tallies[name])
            for name, split in splits.items()
        }
    return {name: results[name] for name in columns if name in results}
