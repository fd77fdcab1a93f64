"""Model comparison, grading and deployment checks.

Functions take ``predictions`` with the schema of the ``model_scores`` log.
"""

from pyspark.sql import DataFrame

from scoreloom.functions.sql import case, aliased_columns, number, text
from scoreloom.operators.core.frames import run_concurrently
from scoreloom.operators.evaluation.decisions import class_metrics
from scoreloom.operators.evaluation.discrimination import (
    RANKING_METRICS,
    logged_outcomes,
    ranking_metrics,
    score_counts,
    score_curve,
)
from scoreloom.operators.evaluation.stability import compute_score_psi

MODEL_SPLIT_KEYS = ("model_name", "data_split")
MIN_PROBABILITY = 2.0**-52

# Minimum ROC AUC, Gini and KS for each grade, best grade first.
GRADE_THRESHOLDS = {
    "EXCELLENT": (0.85, 0.70, 0.40),
    "GOOD": (0.75, 0.50, 0.30),
    "ACCEPTABLE": (0.65, 0.30, 0.20),
}
LOWEST_GRADE = "NEEDS IMPROVEMENT"
RECOMMENDATIONS = {
    "EXCELLENT": "Deploy now",
    "GOOD": "Ready to deploy",
    "ACCEPTABLE": "Deploy only with close monitoring",
    LOWEST_GRADE: "Do not deploy; improve the model first",
}

# Checks a model must pass before deployment.
DEPLOYMENT_CHECKS = (
    "roc_auc >= 0.70D",
    "gini >= 0.40D",
    "ks_statistic >= 0.30D",
    "psi < 0.10D",
    "auc_gap < 0.05D",
    "cv_std < 0.02D",
)


def leaderboard(predictions: DataFrame) -> DataFrame:
    """Compute nine metrics per model and split in one scan, and rank models by ROC AUC within each split."""
    counts_df = score_counts(
        logged_outcomes(predictions),
        MODEL_SPLIT_KEYS,
        flagged="count_if(predicted_label = 1)",
        caught="count_if(predicted_label = 1 AND target = 1)",
    )
    epsilon = number(MIN_PROBABILITY)
    loss_expr = f"-sum(bad * ln(greatest(score, {epsilon})) + good * ln(greatest(1 - score, {epsilon})))"
    metrics_df = (
        score_curve(counts_df, MODEL_SPLIT_KEYS)
        .groupBy(*MODEL_SPLIT_KEYS)
        .agg(
            *aliased_columns(
                n_rows="sum(good + bad)",
                accuracy="sum(good - flagged + 2 * caught) / sum(good + bad)",
            ),
            *aliased_columns(class_metrics("sum(caught)", "sum(flagged)", "sum(bad)")),
            *aliased_columns(
                RANKING_METRICS,
                log_loss=f"if(count(*) > 1, {loss_expr} / sum(good + bad), NULL)",
            ),
        )
    )
    rank_expr = "row_number() OVER (PARTITION BY data_split ORDER BY roc_auc DESC NULLS LAST, model_name)"
    return metrics_df.select("*", *aliased_columns(auc_rank=rank_expr))


def grade_models(leaderboard_df: DataFrame) -> DataFrame:
    """Assign a grade, recommendation and deployment attributes to each model in a single-split ``leaderboard``."""

    def build_grade_expr(metrics: tuple[str, ...]) -> str:
        grade_cases = [
            (
                " AND ".join(
                    f"{metric} >= {number(minimum)}"
                    for metric, minimum in zip(metrics, thresholds)
                ),
                text(grade),
            )
            for grade, thresholds in GRADE_THRESHOLDS.items()
        ]
        return case(grade_cases, text(LOWEST_GRADE))

    metrics = ("roc_auc", "gini", "ks_statistic")
    recommendation_cases = [
        (f"grade = {text(grade)}", text(message))
        for grade, message in RECOMMENDATIONS.items()
    ]
    return leaderboard_df.select(
        "model_name",
        *metrics,
        *aliased_columns(
            grade=build_grade_expr(metrics),
            auc_grade=build_grade_expr(metrics[:1]),
            interpretability="if(model_name IN ('logistic_regression', 'decision_tree'), 'High', 'Medium to Low')",
            deployment_complexity="if(model_name IN ('logistic_regression', 'naive_bayes'), 'Low', 'Medium to High')",
            low_risk="grade IN ('EXCELLENT', 'GOOD')",
            is_leader="auc_rank = 1",
            recommendation=case(recommendation_cases, "NULL"),
        ),
    )


def evaluate_deployment_checks(predictions: DataFrame) -> DataFrame:
    """Check whether each model is deployable, based on test discrimination, stability, overfitting and fold variation."""
    outcomes = (
        logged_outcomes(predictions)
        .filter(
            "data_split IN ('train', 'test') OR (data_split = 'cv' AND fold IS NOT NULL)"
        )
        .selectExpr(
            *MODEL_SPLIT_KEYS,
            "if(data_split = 'cv', fold, 0) AS fold",
            "score",
            "target",
        )
    )
    psi_df, metrics_df = run_concurrently(
        predictions.sparkSession,
        lambda: compute_score_psi(predictions),
        lambda: ranking_metrics(outcomes, [*MODEL_SPLIT_KEYS, "fold"]),
    )

    def metric_for_split(split: str, metric: str) -> str:
        return f"if(data_split = {text(split)}, {metric}, NULL)"

    model_metrics_df = metrics_df.groupBy("model_name").agg(
        *aliased_columns(
            {
                metric: f"max({metric_for_split('test', metric)})"
                for metric in ("roc_auc", "gini", "ks_statistic")
            }
        ),
        *aliased_columns(
            auc_gap=f"max({metric_for_split('train', 'roc_auc')}) - max({metric_for_split('test', 'roc_auc')})",
            cv_std=f"if(count({metric_for_split('cv', 'roc_auc')}) > 1, stddev_pop({metric_for_split('cv', 'roc_auc')}), NULL)",
        ),
    )
    failure_count_expr = " + ".join(f"if({check}, 0, 1)" for check in DEPLOYMENT_CHECKS)
    return (
        psi_df.join(model_metrics_df, "model_name", "left")
        .select(
            "model_name", "roc_auc", "gini", "ks_statistic", "psi", "auc_gap", "cv_std"
        )
        .select(
            "*",
            *aliased_columns(
                checks_failed=failure_count_expr, deployable="checks_failed = 0"
            ),
        )
    )
