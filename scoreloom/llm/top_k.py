"""Exact top-k maximum inner product search over integer vectors, using blockwise dual cover trees.

Queries and data are partitioned into blocks of bounded size. Each pair of blocks forms one group, in which both
sides are indexed and searched together. Each group emits at most k rows per query, and Spark selects the global
top k from those.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.llm.cover_tree import SCORE_LIMIT, CoverTree, DualTreeSearch
from scoreloom.llm.frames import materialize

BLOCK_ROWS = 16_384

_MATCHES = ("query_id", "vec_id", "score")


def quantize_vector(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of each component; null where that is not finite or does not fit 64 bits.

    A finite vector that does not fit is an error, as a null would silently keep it out of the search.
    """
    scaled = F.transform(vector, lambda component: component.cast("double") * scale)
    quantized = F.transform(
        scaled, lambda component: F.when(F.abs(component) < 2.0**63, F.floor(component))
    )
    is_too_large = F.exists(scaled, lambda component: F.abs(component) >= 2.0**63)
    is_finite = F.forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    )
    return F.when(
        is_too_large & is_finite,
        F.raise_error("A quantized vector does not fit 64 bits"),
    ).otherwise(quantized)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return rows.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda component: component.isNotNull())
    )


def _to_padded_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


def _search_blocks(rows: pa.Table, k: int) -> pa.Table:
    points = _to_padded_matrix(rows["vector"])
    ids = rows["vec_id"].to_numpy()
    is_query = rows["is_query"].to_numpy()
    matches = [np.empty((0, len(_MATCHES)), np.int64)]
    if is_query.any() and not is_query.all():
        matches += DualTreeSearch(
            ids[is_query],
            CoverTree(points[is_query]),
            ids[~is_query],
            CoverTree(points[~is_query]),
            k,
        ).matches()
    return pa.table(dict(zip(_MATCHES, np.concatenate(matches).T)))


def _assign_blocks(
    vectors: DataFrame, block_col: str, block_rows: int, fewest: int = 1
) -> tuple[DataFrame, Column]:
    """Return the rows with a block id in ``block_col``, and a column expression that explodes to all block ids.

    Uses at least ``fewest`` blocks. Rows are hashed by a generated id, so duplicates are spread across blocks.
    """
    numbered = materialize(
        vectors.withColumn("serial", F.monotonically_increasing_id()), "vectors"
    )
    num_blocks = max(math.ceil(numbered.count() / block_rows), fewest)
    assigned = numbered.select(
        "vec_id", "vector", F.pmod(F.hash("serial"), F.lit(num_blocks)).alias(block_col)
    )
    return assigned, F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias(
        block_col
    )


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to ``k`` top matches in ``data`` for each query, as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs have ``vec_id`` and an integer ``vector``; other columns are ignored. A query never matches its own
    id, and ties go to the smaller id. Duplicate data rows count separately, while queries are deduplicated by id,
    keeping the lexicographically smallest vector. Shorter vectors are zero-padded. Rows with a null id, vector or
    component are dropped. Raises an error if any of a query's top ``k`` scores reaches the 64-bit limit.
    If either input is empty, the output is empty.
    """
    if min(k, block_rows) < 1:
        raise ValueError("k and block_rows must be positive")
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    blocked_queries, all_query_blocks = _assign_blocks(
        unique_queries, "query_block", block_rows
    )
    parallelism = data.sparkSession.sparkContext.defaultParallelism
    blocked_data, all_data_blocks = _assign_blocks(
        _filter_valid_vectors(data), "data_block", block_rows, fewest=parallelism
    )
    block_pairs = blocked_queries.select(
        "*", all_data_blocks, F.lit(True).alias("is_query")
    ).unionByName(
        blocked_data.select("*", all_query_blocks, F.lit(False).alias("is_query"))
    )

    def search(rows: pa.Table) -> pa.Table:
        return _search_blocks(rows, k)

    schema = ", ".join(f"{name} long" for name in _MATCHES)
    matches = block_pairs.groupBy("query_block", "data_block").applyInArrow(
        search, schema
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    top_matches = matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)
    overflow_error = F.raise_error(
        F.format_string(
            "The score of %d and %d does not fit 64 bits", "query_id", "vec_id"
        )
    )
    return top_matches.withColumn(
        "score",
        F.when(F.abs("score") < SCORE_LIMIT, F.col("score")).otherwise(overflow_error),
    )
