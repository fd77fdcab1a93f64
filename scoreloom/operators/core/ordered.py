"""Distributed ranks and running totals for groups of any size.

A standard window sorts an entire group in one task. Here each group is split into contiguous
slices of the sort order. Each slice is summed independently and then offset by the totals of the
preceding slices, which take only a few rows per group.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.draws import random_bits
from scoreloom.functions.sql import aliased_columns, quoted
from scoreloom.operators.core.frames import small_frame
from scoreloom.sources.workspace import checkpoint


def _over_clause(group_cols: Sequence[str], order_by: Sequence[str] = ()) -> str:
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""
    order_clause = (
        f"ORDER BY {', '.join(order_by)} ROWS UNBOUNDED PRECEDING" if order_by else ""
    )
    return f"OVER ({partition_clause} {order_clause})"


def _accumulate(
    sliced_df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    slice_keys = [*group_cols, "_slice"]
    offsets_df = (
        sliced_df.groupBy(*slice_keys)
        .agg(*aliased_columns({col: f"sum({col})" for col in count_cols}))
        .selectExpr(
            *slice_keys,
            *[
                f"sum({col}) {_over_clause(group_cols, ['_slice'])} - {col} AS _before_{col}"
                for col in count_cols
            ],
            *[
                f"sum({col}) {_over_clause(group_cols)} AS total_{col}"
                for col in count_cols
            ],
        )
    )
    running_exprs = [
        f"_before_{col} + sum({col}) {_over_clause(slice_keys, order_by)} AS running_{col}"
        for col in count_cols
    ]
    input_cols = [quoted(col) for col in sliced_df.columns if col != "_slice"]
    return sliced_df.join(offsets_df, slice_keys).selectExpr(
        *input_cols, *running_exprs, *[f"total_{col}" for col in count_cols]
    )


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add per-group ``running_<col>`` and ``total_<col>`` for each of ``count_cols``. Group keys must be non-null.

    Rows are accumulated in ascending ``order_by`` order, with ties accumulated one row at a time.
    Slices are Spark range partitions, so they stay balanced on skewed data; large runs of ties
    are split by source partition. The checkpoint fixes the sampled partition boundaries.
    """
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*group_cols, *map(F.expr, order_by), "_origin")
    # Presorting on numeric values alone is fast and reduces work for the window sort, whose key comparisons are slower.
    presorted_df = partitioned_df.drop("_origin").sortWithinPartitions(
        *map(F.expr, order_by)
    )
    sliced_df = checkpoint(presorted_df.withColumn("_slice", F.spark_partition_id()))
    return _accumulate(sliced_df, group_cols, order_by, count_cols)


def _draw_slice(draw_expr: str, rows: int) -> str:
    """Build a SQL expression that assigns a random draw to a slice by its leading bits.

    Draws are uniform, so this gives roughly ``sqrt(rows)`` evenly sized slices.
    """
    return f"shiftright({draw_expr}, {63 - rows.bit_length() // 2})"


def shuffled_rank(
    df: DataFrame,
    group_cols: Sequence[str],
    id_cols: Sequence[str],
    purpose: str,
    seed: int,
    rows: int | None = None,
) -> DataFrame:
    """Add ``place``, a 1-based pseudo-random rank within each group.

    For a given ``purpose`` and ``seed``, the order depends only on ``id_cols``.
    Passing the row count as ``rows`` avoids a count job and does not affect the result.
    """
    draw_expr = random_bits(", ".join(id_cols), purpose, seed)
    rows = df.count() if rows is None else rows
    sliced_df = df.select(
        "*",
        *aliased_columns(
            _draw=draw_expr, _slice=_draw_slice(draw_expr, rows), _rows="1"
        ),
    )
    ranked_df = _accumulate(sliced_df, group_cols, ["_draw", *id_cols], ["_rows"])
    return ranked_df.withColumnRenamed("running__rows", "place").drop(
        "_draw", "_rows", "total__rows"
    )


def draws_at_ranks(
    draws_df: DataFrame, target_ranks: Iterable[tuple[int, int]], rows: int
) -> dict[tuple[int, int], int]:
    """Return the 64-bit random ``draw`` at each of a few ``(stratum, place)`` pairs, where ``place`` is a 1-based rank.

    The first scan counts the rows per slice. The second sorts only the slices that contain a target rank.
    """
    target_ranks_df = small_frame(
        draws_df.sparkSession, target_ranks, "stratum int, place bigint"
    )
    sliced_df = draws_df.select("*", *aliased_columns(slice=_draw_slice("draw", rows)))
    target_slices_df = (
        sliced_df.groupBy("stratum", "slice")
        .count()
        .select(
            "*",
            *aliased_columns(
                before=f"sum(count) {_over_clause(['stratum'], ['slice'])} - count"
            ),
        )
        .join(F.broadcast(target_ranks_df), "stratum")
        .filter("place > before AND place <= before + count")
    )
    ranked_df = sliced_df.join(
        F.broadcast(target_slices_df), ["stratum", "slice"]
    ).selectExpr(
        "*",
        "before + row_number() OVER (PARTITION BY stratum, place ORDER BY draw) AS reached",
    )
    return {
        (row.stratum, row.place): row.draw
        for row in ranked_df.filter("reached = place").collect()
    }
