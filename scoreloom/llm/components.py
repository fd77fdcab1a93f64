"""Distributed connected components, computed without collecting the graph to the driver."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.frames import materialize


def relabel_nodes(df: DataFrame, labels: DataFrame, *columns: str) -> DataFrame:
    """Replace the nodes in ``columns`` using ``labels`` (``node``, ``label``). Unmatched nodes are unchanged."""
    for column in columns:
        joined_df = df.join(labels.withColumnRenamed("node", column), column, "left")
        df = joined_df.withColumn(column, F.coalesce("label", column)).drop("label")
    return df


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    pairs = F.array(
        F.struct("node", "other"),
        F.struct(F.col("other").alias("node"), F.col("node").alias("other")),
    )
    return materialize(
        edges.filter("node <> other").select(F.inline(pairs)).distinct(), "edges"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a component representative (``label``) for each non-isolated ``node`` in ``edges`` (``node``, ``other``).

    Each iteration labels every node with its highest-degree neighbour (including itself) and contracts the edges
    accordingly. A star collapses in one iteration. Ties are broken by a hash reseeded each iteration, so even a path
    shrinks by a constant factor, and the iteration count is logarithmic in the size of the largest component.
    """
    edges, mappings = _symmetrize_edges(edges), []
    for iteration in count():
        if edges.isEmpty():
            break
        rank = F.struct(
            "count", F.xxhash64(F.lit(iteration), "other").alias("draw"), "other"
        )
        ranks = materialize(
            edges.groupBy("other").count().select("other", rank.alias("merit")),
            "degrees",
        )
        candidates = (
            edges.join(ranks, "other")
            .select("node", "merit")
            .unionByName(ranks.toDF("node", "merit"))
        )
        mappings.append(
            materialize(
                candidates.groupBy("node").agg(F.max("merit")["other"].alias("label")),
                "labels",
            )
        )
        edges = _symmetrize_edges(relabel_nodes(edges, mappings[-1], "node", "other"))
    labels = mappings.pop() if mappings else edges.toDF("node", "label")
    for mapping in reversed(mappings):
        relabelled_df = relabel_nodes(
            mapping.withColumnRenamed("label", "moved"), labels, "moved"
        )
        labels = materialize(
            relabelled_df.selectExpr("node", "moved AS label"), "labels"
        )
    return labels
