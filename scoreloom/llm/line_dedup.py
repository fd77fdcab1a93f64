"""Corpus-wide removal of lines that are exact or near duplicates of an earlier line.

Exact duplicates are collapsed first by an aggregation that keeps only the first occurrence, so a line that appears
in a third of all documents costs no more than any other. The distinct lines then go through the segment join in
``edit_join``, and long lines also go through ``word_variants``. Text is shuffled twice: once to fetch the lines
with candidate matches, and once to rewrite the documents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.edit_join import (
    EditJoin,
    aligned_candidates,
    bucket_entries,
    shared_buckets,
)
from scoreloom.llm.frames import (
    NOT_SPACE,
    document_key,
    let,
    broadcast_if_small,
    materialize,
    text_or_empty,
    pack_row,
    unpack_with_results,
)
from scoreloom.llm.word_variants import affix_keys, word_links


def _split_lines(col_name: str = "text") -> Column:
    return F.split(text_or_empty(col_name), "\n")


def _first_occurrences(docs: DataFrame, config: EditJoin) -> DataFrame:
    """Return the first position (``place``) and blocking keys of each non-blank line, deduplicated by 96-bit hash."""
    lines = (
        docs.select(document_key().alias("document"), "text")
        .select("document", F.posexplode_outer(_split_lines()).alias("number", "line"))
        .filter(F.col("line").rlike(NOT_SPACE))
        .withColumn("length", F.length("line"))
    )
    keyed_lines = lines.select(
        F.xxhash64("line").alias("hash"),
        F.hash("line").alias("check"),
        F.struct("document", "number").alias("place"),
        config.keys(F.col("line"), F.col("length")).alias("keys"),
        config.short_keys(F.col("line"), F.col("length")).alias("short_keys"),
        affix_keys(F.col("line"), config.min_words).alias("ends"),
    )
    key_aggs = [F.first(name).alias(name) for name in ("keys", "short_keys", "ends")]
    unique_lines = keyed_lines.groupBy("hash", "check").agg(
        F.min("place").alias("place"), *key_aggs
    )
    return materialize(unique_lines.drop("hash", "check"), "distinct-lines")


def _lines_sharing_affix(unique_lines: DataFrame) -> DataFrame:
    affixes = unique_lines.select("place", F.explode("ends").alias("key"))
    shared_keys = materialize(
        affixes.groupBy("key").count().filter("count > 1").select("key"), "line-ends"
    )
    return affixes.join(broadcast_if_small(shared_keys), "key").select("place")


def _lines_with_candidates(
    docs: DataFrame, unique_lines: DataFrame, config: EditJoin
) -> DataFrame:
    """Fetch ``place`` and ``line`` for lines that share edit-join ``buckets`` or an affix (``shares_end``)."""
    entries = bucket_entries(unique_lines, config)
    key = F.col("key")
    bucket = F.when(key.isNotNull(), F.struct("key", "indexed", "short", "tiles"))
    candidates_by_doc = (
        entries.join(
            materialize(shared_buckets(entries, config), "line-buckets").hint(
                "shuffle_hash"
            ),
            "key",
        )
        .unionByName(_lines_sharing_affix(unique_lines), allowMissingColumns=True)
        .groupBy("place")
        .agg(
            F.collect_list(bucket).alias("buckets"),
            F.bool_or(key.isNull()).alias("shares_end"),
        )
        .groupBy(F.col("place.document").alias("document"))
        .agg(F.collect_list(F.struct("place", "buckets", "shares_end")).alias("wanted"))
    )
    with_text = let(
        _split_lines(),
        lambda lines: F.transform(
            "wanted", lambda x: x.withField("line", lines[x.place.number])
        ),
    )
    candidate_lines = (
        docs.select(document_key().alias("document"), "text")
        .join(
            materialize(candidates_by_doc, "wanted-lines").hint("shuffle_hash"),
            "document",
        )
        .select("document", with_text.alias("lines"))
        .dropDuplicates(["document"])
        .select(F.inline_outer("lines"))
    )
    return materialize(candidate_lines, "lines")


def _edit_links(lines: DataFrame, config: EditJoin) -> DataFrame:
    return materialize(aligned_candidates(lines, config), "line-pairs").filter(
        "edits <= allowed"
    )


def _similarity_links(
    docs: DataFrame, unique_lines: DataFrame, config: EditJoin
) -> DataFrame:
    lines = _lines_with_candidates(docs, unique_lines, config)
    word_matches = materialize(word_links(lines.filter("shares_end")), "word-links")
    return (
        _edit_links(lines, config)
        .select("earlier", "later")
        .unionByName(word_matches)
        .distinct()
    )


def similar_lines(docs: DataFrame, config: EditJoin = EditJoin()) -> DataFrame:
    """Find all pairs of distinct lines in ``docs`` (``doc_id``, ``text``) within the allowed edit distance.

    Returns ``earlier_doc_id``, ``earlier_line``, ``doc_id``, ``line`` and ``edits``. Each line is reported at its
    first occurrence, and line numbers are zero-based.
    """
    return _edit_links(
        _lines_with_candidates(docs, _first_occurrences(docs, config), config), config
    ).selectExpr(
        "earlier.document.doc_id AS earlier_doc_id",
        "earlier.number AS earlier_line",
        "later.document.doc_id AS doc_id",
        "later.number AS line",
        "edits",
    )


def _summarize_line_matches(unique_lines: DataFrame, links: DataFrame) -> DataFrame:
    """Aggregate each document's link count and the line numbers of its ``first`` occurrences and ``similar`` lines."""
    link_counts = links.groupBy(F.col("later").alias("place")).agg(
        F.count("*").alias("links")
    )
    stats = (
        unique_lines.select("place", F.lit(0).alias("links"))
        .unionByName(link_counts)
        .select("place.*", "links")
    )
    return stats.groupBy("document").agg(
        F.collect_list(F.when(F.col("links") == 0, F.col("number"))).alias("first"),
        F.collect_list(F.when(F.col("links") > 0, F.col("number"))).alias("similar"),
        F.sum("links").alias("n_links"),
    )


def dedup_lines(docs: DataFrame, config: EditJoin = EditJoin()) -> DataFrame:
    """Return every row of ``docs`` with exact and near duplicates of earlier lines removed from ``text``.

    Lines are ordered by ``doc_id``, then by line number. Adds ``n_lines``, the removal counts ``n_equal_lines`` and
    ``n_similar_lines``, and ``n_links``, the number of links from near duplicates to distinct earlier lines.
    Lines that differ at the same word position link to the first such line, and to each other only if they are
    within the allowed edit distance. Input columns with these names are overwritten; all others pass through.

    Blank lines are preserved and not counted, and null text stays null. Null IDs sort first. Rows with the same ID
    and text are treated as one document and get the same result; other rows that share an ID are ordered by text
    hash. Empty input produces empty output.
    """
    unique = _first_occurrences(docs, config)
    summary = materialize(
        _summarize_line_matches(unique, _similarity_links(docs, unique, config)),
        "line-verdicts",
    )
    blank_indices = F.array_compact(
        F.transform("lines", lambda line, i: F.when(~line.rlike(NOT_SPACE), i))
    )
    annotated_docs = (
        docs.select(pack_row(docs), document_key().alias("document"))
        .join(summary.hint("shuffle_hash"), "document", "left")
        .withColumns(
            {name: F.coalesce(name, F.array()) for name in ("first", "similar")}
        )
        .withColumn("lines", _split_lines("row.text"))
        .withColumn("blank", blank_indices)
    )
    retained_indices = F.sort_array(
        F.concat(F.array_except("first", "similar"), "blank")
    )
    retained_lines = let(
        F.col("lines"), lambda lines: F.transform(retained_indices, lambda i: lines[i])
    )
    counts = {
        "n_lines": F.size("lines") - F.size("blank"),
        "n_equal_lines": F.size("lines") - F.size("blank") - F.size("first"),
        "n_similar_lines": F.size("similar"),
        "n_links": F.coalesce("n_links", F.lit(0)),
    }
    text = F.when(F.col("row.text").isNotNull(), F.array_join(retained_lines, "\n"))
    result_cols = {"text": text} | {
        name: count.cast("long") for name, count in counts.items()
    }
    return unpack_with_results(annotated_docs.withColumns(result_cols), *result_cols)
