"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.sql import aliased_columns

ROWS_PER_SALT = 20_000
MAX_SALTS = 8192
MAX_HOT_KEYS = 50_000
MAX_BROADCAST_GROUPS = 50_000


def find_hot_keys(
    key_counts_df: DataFrame, key: str, min_rows: int = ROWS_PER_SALT
) -> DataFrame:
    """Return the keys whose ``key_rows`` exceeds ``min_rows``, with a broadcast hint.

    Only the ``MAX_HOT_KEYS`` most frequent are returned, which bounds the broadcast size. Any remaining
    key accounts for too small a fraction of the rows to need skew handling.
    """
    hot_keys_df = key_counts_df.select(key, "key_rows").filter(f"key_rows > {min_rows}")
    return F.broadcast(hot_keys_df.orderBy(F.desc("key_rows"), key).limit(MAX_HOT_KEYS))


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner join ``df`` to ``lookup_df``, which has one row per ``join_key`` with its row count in ``key_rows``.

    Rows with hot keys (see ``find_hot_keys``) are spread across several salts, and the lookup row is replicated per salt.
    """
    num_salts = f"int(least(ceil(key_rows / {rows_per_salt}), {MAX_SALTS}))"
    hot_keys_df = find_hot_keys(lookup_df, join_key, rows_per_salt).select(
        join_key, *aliased_columns(_salts=num_salts)
    )
    salted_df = (
        df.withColumn("_draw", F.hash(F.spark_partition_id(), *df.columns))
        .join(hot_keys_df, join_key, "left")
        .withColumn("_salt", F.expr("pmod(_draw, coalesce(_salts, 1))"))
        .drop("_draw", "_salts")
    )
    replicated_df = (
        lookup_df.join(hot_keys_df, join_key, "left")
        .withColumn("_salt", F.expr("explode(sequence(0, coalesce(_salts, 1) - 1))"))
        .drop("_salts", "key_rows")
    )
    return salted_df.join(replicated_df, [join_key, "_salt"]).drop("_salt")


def join_group_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_groups: int = MAX_BROADCAST_GROUPS,
) -> DataFrame:
    """Join per-group statistics to each row, optimised for a small number of large groups.

    Spark would estimate the summary's size from its source table and shuffle all rows on a few keys.
    To avoid that, the summary is broadcast if it has at most ``max_groups`` rows. Otherwise the join
    shuffles, and adaptive query execution splits the skewed partitions.
    """
    summary_table = summary_df.limit(max_groups + 1).toArrow()
    if summary_table.num_rows <= max_groups:
        summary_df = F.broadcast(
            df.sparkSession.createDataFrame(summary_table, summary_df.schema)
        )
    return df.join(summary_df, list(keys), how)
