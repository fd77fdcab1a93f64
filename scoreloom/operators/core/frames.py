"""Helpers for moving small results between Python and Spark, repartitioning, and running jobs concurrently."""

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_SETTINGS_ROWS = 100_000
CONCURRENT_JOBS = 8

_MIN_REPARTITION_BYTES = 4 * 2**20
_FULL_TASK_BYTES = 64 * 2**20

Item = TypeVar("Item")
Result = TypeVar("Result")


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame of fitted parameters, so grouping and sorting it need no shuffle."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def materialize_summary(summary_df: DataFrame) -> DataFrame:
    """Materialize a summary through the driver so that it is computed only once.

    Its size should depend on the number of columns, bins or models, not on the number of input rows.
    """
    return summary_df.sparkSession.createDataFrame(
        summary_df.toArrow(), summary_df.schema
    ).coalesce(1)


def collect_settings_rows(df: DataFrame) -> list[Row]:
    """Collect a table of rules, bins or weights, raising ``ValueError`` if it exceeds ``MAX_SETTINGS_ROWS``."""
    rows = df.coalesce(1).limit(MAX_SETTINGS_ROWS + 1).collect()
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(f"A settings table may have at most {MAX_SETTINGS_ROWS} rows")
    return rows


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to keep the query plan shallow."""
    if len(dfs) == 1:
        return dfs[0]
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def spread(df: DataFrame, min_bytes: int = _MIN_REPARTITION_BYTES) -> DataFrame:
    """Repartition an input of a few medium-sized files across all cores before expensive per-row work.

    Such a file is often a single Parquet row group, which only one task can read. Inputs that are
    already large enough to use the whole cluster are not shuffled.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    is_medium_sized = min_bytes < size_bytes < num_cores * _FULL_TASK_BYTES
    return (
        df.repartition(num_cores)
        if is_medium_sized and 0 < 2 * len(df.inputFiles()) < num_cores
        else df
    )


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
