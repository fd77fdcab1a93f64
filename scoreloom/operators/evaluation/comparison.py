"""DeLong's test for a significant difference between two models' ROC AUCs on the same borrowers.

An observation's placement value is the fraction of the opposite class that the model ranks correctly relative
to it. The AUC is the mean placement, so the standard error follows from the variance of the placement differences.

Scores are bucketed into bands. Only band counts are accumulated across the cluster, and each observation is ranked
within its band. Bands only affect how the work is partitioned: any choice of edges gives the same exact placements.
"""

import math

import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.functions.probability import normal_p_value
from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.core.skew import join_group_summary
from scoreloom.operators.evaluation.discrimination import score_counts, score_curve
from scoreloom.sources.workspace import checkpoint

PAIR_KEY = ("data_split", "model_a", "model_b")

_MIN_STANDARD_ERROR = "1e-12D"
_MIN_EDGES = 256
_EDGES_PER_PARTITION = 4


def _observations(outcomes: DataFrame) -> DataFrame:
    """Collect each observation's ``scores`` into an array with one entry per model."""
    scores_expr = "sort_array(collect_set(struct(model_name, score)))"
    return (
        outcomes.groupBy("data_split", "row_index", "target")
        .agg(*aliased_columns(scores=scores_expr))
        .drop("row_index")
    )


def _shared_observations(observations_df: DataFrame) -> DataFrame:
    """Return one row per model pair and observation scored by both models."""
    return (
        observations_df.selectExpr(
            "data_split", "target", "scores", "inline(scores) AS (model_a, score_a)"
        )
        .selectExpr(
            "data_split",
            "target",
            "model_a",
            "score_a",
            "inline(scores) AS (model_b, score_b)",
        )
        .where("model_a < model_b")
    )


def _band_edges(observations_df: DataFrame) -> list[float]:
    """Return approximate score quantiles, spaced so that each band fills only part of a shuffle partition."""
    num_partitions = int(
        observations_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_edges = max(_MIN_EDGES, _EDGES_PER_PARTITION * num_partitions)
    scores_df = observations_df.selectExpr("explode(scores.score) AS score")
    quantiles = scores_df.approxQuantile(
        "score", [step / num_edges for step in range(num_edges)], 0.5 / num_edges
    )
    return sorted({edge + 0.0 for edge in quantiles if math.isfinite(edge)}) or [0.0]


def _with_band(df: DataFrame, score_col: str, edges: list[float]) -> DataFrame:
    """Add the ``band`` of ``score_col``: odd on an edge, even between edges. Frequent scores always fall on an edge."""
    shifted_edges = [math.nextafter(edge, math.inf) for edge in edges]
    bucketizer = Bucketizer(
        splitsArray=[
            [-math.inf, *edges, math.inf],
            [-math.inf, *shifted_edges, math.inf],
        ],
        inputCols=[score_col, score_col],
        outputCols=["reached", "passed"],
        handleInvalid="keep",
    )
    # Adding 0 normalises -0.0 to 0.0; Bucketizer would otherwise treat them as different values.
    bucketed_df = bucketizer.transform(df.withColumn(score_col, F.col(score_col) + 0.0))
    return bucketed_df.select(
        *df.columns, *aliased_columns(band="int(reached + passed)")
    )


def _placements(paired_df: DataFrame, edges: list[float]) -> DataFrame:
    """Compute the class counts needed for placement values, per model pair, ``side`` and ``band``."""
    keys = [*PAIR_KEY, "side"]
    unpivoted_df = paired_df.selectExpr(
        *PAIR_KEY, "target", "stack(2, 'a', score_a, 'b', score_b) AS (side, score)"
    )
    banded_df = _with_band(unpivoted_df, "score", edges).selectExpr(
        *keys, "target", "band AS score"
    )
    offsets = aliased_columns(
        band="score",
        bad_above="running_bad - bad",
        good_below="total_good - running_good",
    )
    return score_curve(score_counts(banded_df, keys), keys).select(
        *keys, *offsets, "good", "bad", "total_good", "total_bad"
    )


def _count_other_class_below(keys: list[str], score_col: str) -> str:
    """Build SQL that counts opposite-class rows in the same group with a lower score. Ties count as half."""
    partition_by = f"PARTITION BY {', '.join(keys)}"
    by_class = f"OVER ({partition_by} ORDER BY {score_col}, target)"
    by_score = f"OVER ({partition_by} ORDER BY {score_col})"
    # Derive tie counts from ranks, because a window frame of only the tied rows cannot spill to disk.
    class_ties, all_ties = (
        f"(count(*) {window} - rank() {window})" for window in (by_class, by_score)
    )
    cumulative_count = (
        f"if(target = 1, sum(1 - target) {by_score}, sum(target) {by_score})"
    )
    return f"({class_ties} - {all_ties}) / 2 + {cumulative_count}"


def _with_placement(
    paired_df: DataFrame, side: str, band_counts_df: DataFrame, edges: list[float]
) -> DataFrame:
    """Replace the score of one ``side`` with its placement value. Rows on an edge are all tied and need no ranking."""
    keys = ["band", *PAIR_KEY]
    score_col = f"score_{side}"
    df = _with_band(paired_df, score_col, edges)
    counts_df = band_counts_df.where(f"side = '{side}'")
    on_edge = F.expr("band % 2 = 1")
    tied_df = join_group_summary(df.where(on_edge), counts_df.where(on_edge), keys)
    tied_df = tied_df.select(
        "*", *aliased_columns(below="if(target = 1, good, bad) / 2")
    )
    ranked_df = (
        df.where(~on_edge)
        .select("*", *aliased_columns(below=_count_other_class_below(keys, score_col)))
        .join(counts_df, keys)
    )
    good_placement = "try_divide(bad_above + bad - below, total_bad)"
    bad_placement = "try_divide(good_below + below, total_good)"
    placement = aliased_columns(
        {side: f"if(target = 1, {bad_placement}, {good_placement})"}
    )
    return tied_df.unionByName(ranked_df).select(
        *paired_df.drop(score_col).columns, *placement
    )


def _p_values(z: pd.Series) -> pd.Series:
    return z.map(normal_p_value)


def paired_auc_tests(outcomes: DataFrame) -> DataFrame:
    """Compute both AUCs and DeLong's test per ``data_split`` and model pair, matching observations on ``row_index``."""
    observations_df = checkpoint(_observations(outcomes))
    paired_df = _shared_observations(observations_df)
    edges = _band_edges(observations_df)
    counts_df = checkpoint(_placements(paired_df, edges))
    placements_df = _with_placement(
        checkpoint(_with_placement(paired_df, "a", counts_df, edges)),
        "b",
        counts_df,
        edges,
    )
    variance_terms = [
        f"try_divide(var_samp(a - b) FILTER (WHERE target = {y}), count_if(target = {y}))"
        for y in (0, 1)
    ]
    return (
        placements_df.groupBy(*PAIR_KEY)
        .agg(
            *aliased_columns(
                n_good="count_if(target = 0)", n_bad="count_if(target = 1)"
            ),
            *aliased_columns(
                {
                    f"auc_{side}": f"avg({side}) FILTER (WHERE target = 1)"
                    for side in "ab"
                }
            ),
            *aliased_columns(std_error=f"sqrt({' + '.join(variance_terms)})"),
        )
        .select(
            "*",
            *aliased_columns(
                z_stat=f"if(std_error > {_MIN_STANDARD_ERROR}, (auc_a - auc_b) / std_error, NULL)"
            ),
        )
        .withColumn("p_value", F.pandas_udf(_p_values, "double")("z_stat"))
    )
