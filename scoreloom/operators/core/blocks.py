"""Matrix operations on the Arrow batches of a DataFrame."""

import math
from collections.abc import Callable, Iterator
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

MAX_SHARED_BYTES = 2**30
MAX_UNMERGED_BYTES = 2**18

_SUMS_PER_MERGE = 64
_PARTIAL_SUM_SCHEMA = "task int, total binary"

Record = TypeVar("Record", bound=tuple)


class Shared(Generic[Record]):
    """A named tuple of arrays, broadcast once to each executor.

    Only the arrays are broadcast. The tuple's class is serialized with the task closure, as functions are.
    """

    def __init__(self, spark: SparkSession, record: Record):
        size_bytes = sum(getattr(field, "nbytes", 0) for field in record)
        if size_bytes > MAX_SHARED_BYTES:
            raise ValueError(
                f"{type(record).__name__} of {size_bytes} bytes are too large to send to every executor"
            )
        self._kind = type(record)
        self._fields = spark.sparkContext.broadcast(tuple(record))

    @property
    def value(self) -> Record:
        return self._kind(*self._fields.value)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def iter_blocks(
    batches: Iterator[pa.RecordBatch], rows_per_block: int
) -> Iterator[pa.Table]:
    """Concatenate a task's batches into blocks of about ``rows_per_block`` rows."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_rows += batch.num_rows
        if buffered_rows >= max(rows_per_block, 1):
            yield pa.Table.from_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.Table.from_batches(buffer)


def packed(df: DataFrame) -> DataFrame:
    """Stack numeric and fixed-length array columns into a matrix per batch, serialized as one binary row.

    These rows are very cheap to transfer to Python, which helps when the same data is scanned many times.
    """

    def serialize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [
                as_matrix(col) if pa.types.is_list(col.type) else col.to_numpy()
                for col in batch.columns
            ]
            matrix = np.column_stack(columns).astype(float)
            yield pa.record_batch(
                {"rows": np.int32([len(matrix)]), "cells": [matrix.tobytes()]}
            )

    return df.mapInArrow(serialize_batches, "rows int, cells binary")


def _deserialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for num_rows, payload in zip(batch["rows"], batch["cells"]):
            yield np.frombuffer(payload.as_buffer()).reshape(num_rows.as_py(), -1)


def sum_over_blocks(
    blocks: DataFrame,
    summand: Callable[[np.ndarray], np.ndarray],
    shape: tuple,
    partitions: int,
) -> np.ndarray:
    """Sum ``summand`` over the matrices in ``packed`` blocks. ``partitions`` is their approximate partition count.

    Partial sums are tree-reduced in a fixed order, so the result is bitwise reproducible.
    Unless they are tiny, the final merge also runs on an executor, so the driver collects a single sum
    regardless of the number of tasks.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(summand, _deserialize_blocks(batches)), np.zeros(shape))
        yield pa.record_batch(
            {
                "task": np.int32([TaskContext.get().partitionId()]),
                "total": [total.tobytes()],
            }
        )

    def sum_partials(partial_sums: pa.Table) -> np.ndarray:
        arrays = (
            np.frombuffer(payload.as_py()).reshape(shape)
            for payload in partial_sums.sort_by("task")["total"]
        )
        return sum(arrays, np.zeros(shape))

    def merge_group(key: tuple, partial_sums: pa.Table) -> pa.Table:
        return pa.table(
            {
                "task": np.int32([key[0].as_py()]),
                "total": [sum_partials(partial_sums).tobytes()],
            }
        )

    sums_df = blocks.mapInArrow(sum_partition, _PARTIAL_SUM_SCHEMA)
    max_collected_sums = min(
        max(MAX_UNMERGED_BYTES // max(8 * math.prod(shape), 1), 1), _SUMS_PER_MERGE
    )
    while partitions > max_collected_sums:
        partitions = math.ceil(partitions / _SUMS_PER_MERGE)
        sums_df = (
            sums_df.selectExpr("*", f"task % {partitions} AS parent")
            .groupBy("parent")
            .applyInArrow(merge_group, _PARTIAL_SUM_SCHEMA)
        )
    return sum_partials(sums_df.toArrow())
