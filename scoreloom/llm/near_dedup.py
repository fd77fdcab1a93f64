"""Cluster near-duplicate documents using Order MinHash and banded alignment.

1. Documents with identical word sequences are collapsed into one node, identified by a 64-bit fingerprint.
2. Nodes are bucketed by sketch entry. Each is aligned with its bucket's leader, the member with the highest
   sketch agreement with other nodes, so a cluster of n variants costs about n alignments.
3. A bucket is resolved if those edges connect all its members. Unresolved buckets, such as those of unrelated
   documents that share a passage, are handled exactly by prefix filtering, without enumerating all pairs: near
   duplicates must share one of their rarest k-mers, and only such pairs that are not yet connected are aligned.
4. The duplicate classes are the connected components of the verified edges.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.llm.components import connected_components, relabel_nodes
from scoreloom.llm.frames import (
    document_key,
    materialize,
    pack_row,
    unpack_with_results,
)
from scoreloom.llm.order_minhash import (
    OrderMinHash,
    fingerprint,
    hash_kmer_occurrences,
    hash_words,
)
from scoreloom.llm.words import as_struct, map_texts


def _decode_word_hashes(words: pa.Scalar) -> np.ndarray:
    return np.frombuffer(words.as_buffer(), "<u4")


def _compute_sketches(docs: DataFrame, minhash: OrderMinHash) -> DataFrame:
    def sketch_batch(texts: pa.Array) -> pa.Array:
        word_hashes = hash_words(texts)
        return as_struct(
            node=np.int64([*map(fingerprint, word_hashes)]),
            entries=pa.array(list(minhash.sketches(word_hashes))),
        )

    sketch_col = map_texts(
        sketch_batch, "node long, entries array<long>", F.col("text")
    ).alias("sketch")
    return materialize(
        docs.select(document_key().alias("document"), sketch_col).select(
            "document", "sketch.*"
        ),
        "sketches",
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one node, with the ``merit`` sort key used to select leaders."""
    entries = nodes.select("node", "copies", F.explode("entries").alias("bucket"))
    shared_buckets = materialize(
        entries.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1"),
        "buckets",
    )
    agreement = F.sum(F.floor(8 * F.log2("members"))).over(Window.partitionBy("node"))
    members = entries.join(shared_buckets.hint("shuffle_hash"), "bucket").select(
        "bucket",
        "members",
        "node",
        F.struct(agreement.alias("agreement"), "copies", "node").alias("merit"),
    )
    return materialize(members, "bucket-members")


def _node_word_hashes(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the serialized word hashes of each node's representative document as ``words``."""

    def encode_word_hashes(texts: pa.Array) -> pa.Array:
        return pa.array([hashes.tobytes() for hashes in hash_words(texts)], pa.binary())

    texts = docs.select(document_key().alias("document"), "text").join(
        nodes.hint("shuffle_hash"), "document"
    )
    word_hashes = texts.select(
        "node", map_texts(encode_word_hashes, "binary", F.col("text")).alias("words")
    )
    return materialize(word_hashes.dropDuplicates(["node"]), "words")


def _verify_pairs(
    pairs: DataFrame, word_hashes: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return the candidate ``pairs`` whose ``node`` and ``other`` meet the similarity threshold."""

    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(
            [
                minhash.similarity(_decode_word_hashes(a), _decode_word_hashes(b))
                for a, b in zip(left, right)
            ],
            pa.float64(),
        )

    similarity = F.arrow_udf(compute_similarity, "double").asNondeterministic()(
        "words", "other_words"
    )
    # Leaders appear in many pairs. Join them first so alignments are partitioned by the non-leader key, avoiding skew.
    joined = pairs.join(word_hashes.toDF("other", "other_words"), "other").join(
        word_hashes, "node"
    )
    return materialize(
        joined.select(*pairs.columns, similarity.alias("similarity")).filter(
            "similarity IS NOT NULL"
        ),
        "links",
    )


def _rarest_kmers(word_hashes: DataFrame, minhash: OrderMinHash) -> DataFrame:
    """Return each node's rarest ``allowed edits + 1`` labelled k-mers, excluding those unique to that node.

    ``needed`` is the minimum k-mer overlap with a near duplicate. ``place`` is the k-mer's rank within its node
    by descending frequency.
    """

    def label_kmers(texts: pa.Array) -> pa.Array:
        kmers = [
            hash_kmer_occurrences(minhash.kmers(_decode_word_hashes(text))).view(
                np.int64
            )
            for text in texts
        ]
        min_overlaps = [
            len(hashes) - minhash.allowed_edits(len(hashes)) for hashes in kmers
        ]
        return as_struct(needed=np.int32(min_overlaps), kmers=pa.array(kmers))

    labelled = (
        F.arrow_udf(label_kmers, "needed int, kmers array<long>")
        .asNondeterministic()("words")
        .alias("labelled")
    )
    kmers = word_hashes.select("node", labelled).select(
        "node", "labelled.needed", F.explode("labelled.kmers").alias("kmer")
    )
    shared_kmers = materialize(
        kmers.groupBy("kmer").count().filter("count > 1"), "shared-kmers"
    )
    frequency_window = Window.partitionBy("node").orderBy(F.desc("count"), "kmer")
    ranked = kmers.join(shared_kmers.hint("shuffle_hash"), "kmer").withColumn(
        "place", F.row_number().over(frequency_window)
    )
    return ranked.filter("place >= needed").select("node", "kmer", "place", "needed")


def _remaining_pairs(
    members: DataFrame,
    components: DataFrame,
    word_hashes: DataFrame,
    minhash: OrderMinHash,
) -> DataFrame:
    """Return candidate pairs from unresolved buckets, with their component ids as ``component`` and ``rival``."""
    large_buckets = materialize(
        members.filter("members > 2").select("bucket", "node").join(components, "node"),
        "crowds",
    )
    unresolved = (
        large_buckets.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("open"))
        .filter("open")
    )
    candidate_nodes = (
        large_buckets.join(materialize(unresolved, "unsettled-buckets"), "bucket")
        .select("node")
        .distinct()
    )
    rare_kmers = materialize(
        _rarest_kmers(word_hashes.join(candidate_nodes, "node"), minhash).join(
            components, "node"
        ),
        "rare-kmers",
    )
    # Join through component ids to avoid generating intra-component pairs, which are most of a cluster's pairs.
    left = rare_kmers.join(
        rare_kmers.selectExpr("kmer", "component AS rival").distinct(), "kmer"
    ).filter("component < rival")
    right = rare_kmers.selectExpr(
        "kmer",
        "component AS rival",
        "node AS other",
        "place AS reach",
        "needed AS wanted",
    )
    candidate_pairs = left.join(right, ["kmer", "rival"]).filter(
        "place >= wanted AND reach >= needed"
    )
    return candidate_pairs.select("node", "other", "component", "rival").distinct()


def _merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Relabel ``nodes`` so that components connected by ``edges`` share one component id."""
    return materialize(
        relabel_nodes(nodes, connected_components(edges), "component"), "components"
    )


def _node_classes(
    docs: DataFrame, sketches: DataFrame, minhash: OrderMinHash
) -> DataFrame:
    """Return each node with its class's minimum document key (``first``) and document count (``class_size``)."""
    deduplicated = sketches.groupBy("node").agg(
        F.min("document").alias("document"),
        F.count("*").alias("copies"),
        F.first("entries").alias("entries"),
    )
    nodes = materialize(deduplicated, "nodes")
    members = _bucket_members(nodes)
    word_hashes = _node_word_hashes(
        docs,
        nodes.join(members.select("node").distinct(), "node").select(
            "node", "document"
        ),
    )

    leaders = materialize(
        members.groupBy("bucket").agg(F.max("merit").alias("leader")), "leaders"
    )
    leader_pairs = members.join(leaders, "bucket").select(
        "node", F.col("leader.node").alias("other"), "leader"
    )
    leader_edges = _verify_pairs(
        leader_pairs.filter("node <> other").distinct(), word_hashes, minhash
    )
    best_leaders = materialize(
        leader_edges.groupBy("node").agg(F.max("leader")["node"].alias("label")),
        "anchors",
    )
    labelled_nodes = relabel_nodes(
        nodes.selectExpr("node", "document", "copies", "node AS component"),
        best_leaders,
        "component",
    )
    components = _merge_components(
        labelled_nodes, relabel_nodes(leader_edges, best_leaders, "node", "other")
    )

    candidate_pairs = _remaining_pairs(
        members, components.select("node", "component"), word_hashes, minhash
    )
    merged = _merge_components(
        components,
        _verify_pairs(candidate_pairs, word_hashes, minhash).selectExpr(
            "component AS node", "rival AS other"
        ),
    )
    classes = merged.groupBy("component").agg(
        F.min("document").alias("first"), F.sum("copies").alias("class_size")
    )
    return merged.join(materialize(classes, "classes"), "component").select(
        "node", "first", "class_size"
    )


def near_duplicate_classes(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Assign each row of ``docs`` (``doc_id``, ``text``) to a near-duplicate class.

    Returns ``doc_id``, ``class_id`` (the smallest id in the class, nulls first) and ``class_size``.

    Matching ignores case and whitespace differences. Null, empty and blank texts form one class, and texts
    shorter than a k-mer match only exact duplicates. Duplicate rows are all returned and counted.
    Other columns are ignored, and empty input produces empty output.
    """
    sketches = _compute_sketches(docs, minhash)
    classified = sketches.join(_node_classes(docs, sketches, minhash), "node")
    return classified.select(
        "document.doc_id", F.col("first.doc_id").alias("class_id"), "class_size"
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep the row with the smallest id in each class of ``near_duplicate_classes``, preserving all columns."""
    representative_keys = (
        _node_classes(docs, _compute_sketches(docs, minhash), minhash)
        .select(F.col("first").alias("document"))
        .distinct()
    )
    representatives = docs.select(
        pack_row(docs), document_key().alias("document")
    ).join(representative_keys.hint("shuffle_hash"), "document")
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy(F.hash(F.col("row").cast("string")))
    )
    return unpack_with_results(
        representatives.withColumn("listing", row_number).filter("listing = 1")
    )
