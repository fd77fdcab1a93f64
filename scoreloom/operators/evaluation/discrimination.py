"""Discrimination metrics and curves (AUC, Gini, KS) that measure how well scores rank bad rows above good ones.

Functions take ``outcomes``: rows with non-null group keys, a ``score`` and a ``target`` of 0 or 1.
Rows are aggregated to counts per distinct score, followed by a distributed cumulative sum, so results
are exact and no group has to be processed by a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from scoreloom.functions.sql import aliased_columns
from scoreloom.operators.core.ordered import running_totals

KS_GRID_STEPS = 99
SKETCH_POINTS = 2000
SKETCH_ACCURACY = 4000

_PAIRS = "(double(max(total_good)) * max(total_bad))"
_GAP = "abs(double(running_good) * total_bad - double(running_bad) * total_good)"

# Aggregate expressions over a score curve. All are null when a class is absent.
RANKING_METRICS = {
    "roc_auc": f"try_divide(sum(good * (running_bad - bad / 2)), {_PAIRS})",
    "pr_auc": f"if({_PAIRS} > 0, sum(bad * (running_bad / (running_bad + running_good))) / max(total_bad), NULL)",
    "gini": f"2 * try_divide(sum(good * (running_bad - bad / 2)), {_PAIRS}) - 1",
    "ks_statistic": f"try_divide(max({_GAP}), {_PAIRS})",
}


def logged_outcomes(predictions: DataFrame) -> DataFrame:
    """Convert logged predictions to ``outcomes``, keeping rows with a known label and a valid probability."""
    is_valid = "true_label IN (0, 1) AND predicted_probability >= 0 AND predicted_probability <= 1"
    return predictions.filter(is_valid).selectExpr(
        "*", "predicted_probability AS score", "true_label AS target"
    )


def score_counts(
    outcomes: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute ``good`` and ``bad`` counts, plus any extra aggregates, per group and distinct score."""
    return outcomes.groupBy(*keys, "score").agg(
        *aliased_columns(good="sum(1 - target)", bad="sum(target)", **extra_aggs)
    )


def score_curve(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add running and total counts to ``score_counts`` output, in descending score order."""
    return running_totals(counts_df, keys, ["-score"], ["good", "bad"])


def short_score_curve(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``score_curve`` with plain window functions, for groups known to have few distinct scores."""
    partition_by = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return counts_df.select(
        "*",
        *aliased_columns(
            {
                f"running_{label}": f"sum({label}) OVER ({partition_by} ORDER BY score DESC)"
                for label in ("good", "bad")
            }
        ),
        *aliased_columns(
            {
                f"total_{label}": f"sum({label}) OVER ({partition_by})"
                for label in ("good", "bad")
            }
        ),
    )


def compute_ranking_metrics(counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``RANKING_METRICS`` per group from ``score_counts`` output. Tied scores count as half."""
    return (
        score_curve(counts_df, keys)
        .groupBy(*keys)
        .agg(*aliased_columns(RANKING_METRICS))
    )


def ranking_metrics(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``RANKING_METRICS`` per group from row-level outcomes."""
    return compute_ranking_metrics(score_counts(outcomes, keys), keys)


def compute_curve_points(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute every point on each group's ROC and precision-recall curves."""
    counts_df = score_counts(outcomes, keys, points="1")
    return running_totals(
        counts_df, keys, ["-score"], ["good", "bad", "points"]
    ).select(
        *keys,
        *aliased_columns(
            point_no="running_points",
            threshold="score",
            true_positives="running_bad",
            false_positives="running_good",
            tpr="try_divide(running_bad, total_bad)",
            fpr="try_divide(running_good, total_good)",
            precision_score="running_bad / (running_bad + running_good)",
        ),
    )


def compute_ks_statistic(
    outcomes: DataFrame, keys: Sequence[str], grid_steps: int = KS_GRID_STEPS
) -> DataFrame:
    """Compute the exact KS statistic, the lowest threshold that attains it, and KS over an evenly spaced grid.

    CDF gaps are compared as integer numerators, so floating-point error cannot break ties.
    """
    gap_expr = "abs(CAST(running_good AS decimal(18)) * total_bad - CAST(running_bad AS decimal(18)) * total_good)"
    nearest_step = f"rint(score * {grid_steps})"
    # Each grid point takes the gap of the highest score at or below it.
    grid_df = (
        running_totals(score_counts(outcomes, keys), keys, ["score"], ["good", "bad"])
        .select("*", *aliased_columns(gap=gap_expr))
        .groupBy(
            *keys,
            *aliased_columns(
                grid_point=f"{nearest_step} + int({nearest_step} / {grid_steps} < score)"
            ),
        )
        .agg(
            *aliased_columns(
                best="min(struct(-gap AS shortfall, score))",
                gap="max_by(gap, score)",
                pairs=_PAIRS,
            )
        )
    )
    return grid_df.groupBy(*keys).agg(
        *aliased_columns(
            ks_exact="try_divide(double(-min(best).shortfall), max(pairs))",
            ks_threshold="if(max(pairs) > 0, min(best).score, NULL)",
            ks_grid="try_divide(double(max(gap)), max(pairs))",
        )
    )


def compute_cumulative_bad_rate(
    outcomes: DataFrame, keys: Sequence[str], tie_breaker: str
) -> DataFrame:
    """Compute each row's ``risk_rank`` by descending score, and the cumulative bad rate at that rank."""
    counts_df = outcomes.selectExpr(
        *keys, tie_breaker, "score", "target AS bad", "1 AS rows"
    )
    return running_totals(
        counts_df, keys, ["-score", tie_breaker], ["rows", "bad"]
    ).selectExpr(
        *keys,
        "running_rows AS risk_rank",
        tie_breaker,
        "score",
        "running_bad AS cumulative_bad",
        "running_bad / running_rows AS cumulative_bad_rate",
    )


def sketched_ranking_metrics(outcomes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Approximate AUC, Gini and KS to within about 0.001, in one scan that shuffles only quantile sketches.

    Each class is represented by ``SKETCH_POINTS`` evenly spaced quantiles. The sketch bounds rank
    error, so accuracy does not degrade when scores are clustered or tied.
    """
    levels = ", ".join(
        f"{(point + 0.5) / SKETCH_POINTS}D" for point in range(SKETCH_POINTS)
    )
    counts_df = (
        outcomes.groupBy(*keys, "target")
        .agg(
            *aliased_columns(
                class_rows="count(*)",
                points=f"percentile_approx(score, array({levels}), {SKETCH_ACCURACY})",
            )
        )
        .selectExpr(*keys, "target", "class_rows", "explode(points) AS score")
        .repartition(*keys)
        .groupBy(*keys, "score")
        .agg(
            *aliased_columns(good="sum(1 - target)", bad="sum(target)"),
            *aliased_columns(
                good_rows="max((1 - target) * class_rows)",
                bad_rows="max(target * class_rows)",
            ),
        )
    )
    count_aggs = aliased_columns(
        n_rows="max(good_rows) + max(bad_rows)", bad_rows="max(bad_rows)"
    )
    metric_aggs = aliased_columns(
        {name: RANKING_METRICS[name] for name in ("roc_auc", "gini", "ks_statistic")}
    )
    return (
        short_score_curve(counts_df, keys).groupBy(*keys).agg(*count_aggs, *metric_aggs)
    )
