"""Weighted source mixing using Sainte-Laguë apportionment of fixed-size word blocks.

1. Convert weights to target word counts. Each source is read at most ``max_repeats`` times, and any
   shortfall is redistributed among the other sources by weight.
2. Allocate blocks to sources by highest quotient, ``target / (2 * allocated_blocks + 1)``.
3. Hash-partition each source into shards, and allocate its blocks to those shards by the same rule.
4. Fill each shard's quota by cycling through its documents in a seeded order. Documents therefore
   repeat evenly, and at most one per shard straddles the quota boundary.
5. The plan counts that document's words up to the quota. The final mix includes or skips it in full.

Only sizes are shuffled. For large sources, both shard size and shard count scale with the square root of the
source size, so each shard and the apportionment across shards fit in a single task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.llm.frames import (
    NOT_SPACE,
    SPACE,
    document_key,
    broadcast_if_small,
    materialize,
    text_or_empty,
    pack_row,
    unpack_with_results,
)


@dataclass(frozen=True)
class Mixture:
    """Configuration for source mixing.

    ``weights`` is either a mapping from source to weight (omitted sources get 0) or a sequence that is cycled over
    the sources in code point order, nulls last. The word budget is ``share`` times the corpus word count.
    Shards hold about ``shard_words`` words, and grow only for sources larger than ``shard_words ** 2 / 64``.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    share: float = 1.0
    max_repeats: int = 3
    block_words: int = 32
    shard_words: int = 50_000
    seed: int = 42

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.share < 0:
            raise ValueError(
                "A mixture needs weights, and neither they nor its share may be negative"
            )
        if min(self.max_repeats, self.block_words, self.shard_words) < 1:
            raise ValueError(
                "max_repeats, block_words and shard_words must be positive"
            )


def sainte_lague(df: DataFrame, group_cols: Sequence[str], key_col: str) -> DataFrame:
    """Apportion each group's total (``house``) among its rows in proportion to ``votes``, adding a ``seats`` column.

    Ties are broken by ascending ``key_col``. For a group of n rows, the cutoff quotient lies between those of
    the exact proportional allocations of ``house - n / 2`` and ``house + n / 2`` seats. Seats above that range are
    assigned directly, so only a few quotients per row need ranking, regardless of the total.
    """
    group_window = Window.partitionBy(*group_cols)
    share = F.coalesce(
        F.try_divide("votes", F.sum("votes").over(group_window)), F.lit(0.0)
    )
    margin = F.count("*").over(group_window) / 2
    with_bounds = df.withColumns(
        {
            "sure": F.greatest(F.floor(share * (F.col("house") - margin)), F.lit(0)),
            "most": F.floor(share * (F.col("house") + margin)) + 1,
        }
    )
    candidate_seats = with_bounds.withColumn(
        "open", F.col("house") - F.sum("sure").over(group_window)
    ).withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, "most")))
    quotient = F.col("votes") / (2 * F.col("seat") - 1)
    rank = F.row_number().over(
        group_window.orderBy(quotient.desc(), F.col(key_col).asc_nulls_last())
    )
    return (
        candidate_seats.withColumn("won", rank <= F.col("open"))
        .groupBy(*df.columns)
        .agg((F.max("sure") + F.count_if("won")).alias("seats"))
    )


def _weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        ]
        return F.coalesce(*cases, F.lit(0.0))
    source_idx = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.lit([float(weight) for weight in weights])[source_idx % len(weights)]


def _source_quotas(sizes: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute ``source_size``, the ``target`` word count and the allocated ``source_blocks`` for each source."""
    global_window = Window.partitionBy()
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumns(
            {
                "weight": _weight(mixture.weights),
                "supply": F.col("source_size") * mixture.max_repeats,
                "budget": F.sum("source_size").over(global_window) * mixture.share,
            }
        )
    )
    # Water-filling: for each source, compute the words per unit of weight assuming that all sources with
    # less supply per unit of weight are exhausted. The maximum is the final level.
    supply_window = Window.orderBy(
        F.try_divide("supply", "weight").asc_nulls_last(), "source"
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    words_left = F.col("budget") - F.sum("supply").over(supply_window) + F.col("supply")
    weight_left = (
        F.sum("weight").over(global_window)
        - F.sum("weight").over(supply_window)
        + F.col("weight")
    )
    with_levels = sources.withColumn(
        "level", F.when(F.col("weight") > 0, words_left / weight_left).otherwise(0.0)
    )
    targets = with_levels.select(
        "source",
        "source_size",
        F.least(F.col("weight") * F.max("level").over(global_window), "supply").alias(
            "votes"
        ),
    ).withColumn(
        "house",
        F.round(F.sum("votes").over(global_window) / mixture.block_words).cast("long"),
    )
    return sainte_lague(targets, [], "source").select(
        F.struct("source").alias("origin"),
        "source_size",
        F.col("votes").alias("target"),
        F.col("seats").alias("source_blocks"),
    )


def _allocate_document_quotas(docs: DataFrame, mixture: Mixture) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(f"{NOT_SPACE}+")).cast("long")
    source = F.col("source").cast("string").alias("source")
    sizes = materialize(
        docs.select(document_key().alias("document"), source, word_count.alias("size")),
        "sizes",
    )
    source_quotas = broadcast_if_small(
        materialize(_source_quotas(sizes, mixture), "source-quotas")
    )

    shard_words = F.greatest(8 * F.sqrt("source_size"), F.lit(mixture.shard_words))
    num_shards = F.greatest(F.ceil(F.col("source_size") / shard_words), F.lit(1))
    sharded_docs = (
        sizes.select("document", "size", F.struct("source").alias("origin"))
        .join(source_quotas, "origin")
        .withColumn("draw", F.xxhash64(F.lit(mixture.seed), "document"))
        .withColumn("shard", F.pmod("draw", num_shards))
    )
    shard_sizes = sharded_docs.groupBy("origin", "shard").agg(
        F.sum("size").alias("votes"), F.max("source_blocks").alias("house")
    )
    shard_quotas = sainte_lague(shard_sizes, ["origin"], "shard").select(
        "origin",
        "shard",
        F.col("votes").alias("shard_size"),
        F.col("seats").alias("shard_blocks"),
    )

    window = (
        Window.partitionBy("origin", "shard")
        .orderBy("draw", "document")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    word_quota = F.least(
        F.col("shard_blocks") * mixture.block_words,
        F.col("shard_size") * mixture.max_repeats,
    )
    with_offsets = sharded_docs.join(shard_quotas, ["origin", "shard"]).withColumns(
        {"wanted": word_quota, "before": F.sum("size").over(window) - F.col("size")}
    )
    allocation_expr = "(wanted DIV shard_size) * size + least(greatest(wanted % shard_size - before, 0), size)"
    return with_offsets.withColumn(
        "taken", F.when(F.col("size") > 0, F.expr(allocation_expr)).otherwise(0)
    )


def plan_mix(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Compute how many words to sample from each row of ``docs`` (``doc_id``, ``source``, ``text``), including repeats.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source``, ``source_blocks``,
    ``shard`` and ``shard_blocks``; other input columns are ignored. Null or blank text has size 0 and is
    never sampled. A null source is treated as its own source. Duplicate rows and rows with a null ID each count as
    a document, and empty input produces empty output. The result depends on the seed, not on the partitioning.
    """
    return _allocate_document_quotas(docs, mixture).select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "origin.source",
        "source_blocks",
        "shard",
        "shard_blocks",
    )


def _with_copy_counts(allocations: DataFrame) -> DataFrame:
    """Add the number of whole ``copies`` of each row needed to approximate its shard's quota.

    The document that straddles the quota boundary is either included, or skipped and backfilled with the documents
    after it, whichever is closer to the quota. Without backfilling, one very long document would skew the weight
    of its source.
    """
    window = Window.partitionBy("origin", "shard")
    size = F.col("size")
    offset = F.col("before")
    remainder = F.try_mod("wanted", "shard_size")
    partial_words = F.try_mod("taken", "size")
    with_boundary = allocations.withColumns(
        {
            "gap": F.max(partial_words).over(window),
            "boundary_size": F.max(F.when(partial_words > 0, size)).over(window),
        }
    )
    is_backfill = (offset >= remainder) & (
        2 * (offset - F.col("boundary_size")) + size < 2 * remainder
    )
    with_backfill = with_boundary.withColumn(
        "filled", F.sum(F.when(is_backfill, size).otherwise(0)).over(window)
    )
    needs_extra = F.when(
        F.expr("boundary_size - gap <= abs(gap - filled)"), partial_words > 0
    ).otherwise(is_backfill)
    num_copies = F.expr("taken DIV size") + F.when(needs_extra, 1).otherwise(0)
    return with_backfill.withColumn("copies", F.when(size > 0, num_copies).otherwise(0))


def mix_documents(docs: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Build the mix described by ``plan_mix``, emitting each row of ``docs`` once per copy, numbered by ``epoch``.

    Texts are never truncated, so a shard deviates from its quota by at most half its boundary document. Copies are
    split evenly across rows with the same ID, source and text. Other columns pass through, except that an existing
    ``epoch`` column is overwritten.
    """
    join_keys = ["document", "origin"]
    copy_counts = (
        _with_copy_counts(_allocate_document_quotas(docs, mixture))
        .groupBy(*join_keys)
        .agg(F.sum("copies").alias("copies"), F.count("*").alias("listings"))
        .filter("copies > 0")
        .selectExpr(
            *join_keys,
            "int(copies DIV listings) AS copies",
            "copies % listings AS spare",
        )
    )
    source_key = F.struct(F.col("source").cast("string").alias("source"))
    joined = docs.select(
        pack_row(docs), document_key().alias("document"), source_key.alias("origin")
    ).join(materialize(copy_counts, "copies").hint("shuffle_hash"), join_keys)
    # row_number() sorts the full texts, so apply it only to duplicate rows whose copies do not divide evenly.
    row_num = F.row_number().over(
        Window.partitionBy(*join_keys).orderBy(F.col("row").cast("string"))
    )
    num_copies = F.col("copies") + (row_num <= F.col("spare")).cast("int")
    allocated = joined.filter("spare = 0").unionByName(
        joined.filter("spare > 0").withColumn("copies", num_copies)
    )
    exploded = allocated.filter("copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )
    return unpack_with_results(
        exploded.withColumn("text", text_or_empty("row.text")), "text", "epoch"
    )
