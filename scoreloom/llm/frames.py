"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.functions.sql import quoted
from scoreloom.sources.workspace import new_scratch_path

SPACE = r"[\x20\x09-\x0D]"
NOT_SPACE = r"[^\x20\x09-\x0D]"

MAX_BROADCAST_ROWS = 500_000

_LOW_RESOURCE_SETTINGS = {
    # Delete shuffle files as soon as a query finishes instead of waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: each one is copied several times off-heap when transferred to Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply Spark settings that reduce disk and memory usage."""
    original_conf = {key: spark.conf.get(key) for key in _LOW_RESOURCE_SETTINGS}
    try:
        for key, value in _LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back, so it is computed once and survives executor loss.

    Joins against the result start from two plain shuffles, which lets adaptive query execution handle skewed keys.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with frugally(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``MAX_BROADCAST_ROWS`` rows. Triggers a count; assumes narrow rows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def text_or_empty(col_name: str = "text") -> Column:
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if a nested lambda references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def document_key() -> Column:
    """Build a row key that sorts by ``doc_id`` and uses a text hash to disambiguate duplicate or null IDs."""
    return F.struct("doc_id", F.hash("text").alias("text_hash"))


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return F.struct(*map(quoted, df.columns)).alias("row")


def unpack_with_results(df: DataFrame, *result_cols: str) -> DataFrame:
    """Unpack the ``row`` struct and append ``result_cols``, which replace packed columns of the same name."""
    packed_cols = df.schema["row"].dataType.names
    replaced = {name.lower() for name in packed_cols} & set(result_cols)
    row_cols = [
        name.lower() if name.lower() in replaced else F.col("row")[name].alias(name)
        for name in packed_cols
    ]
    return df.select(*row_cols, *[name for name in result_cols if name not in replaced])
