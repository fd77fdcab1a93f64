"""Model monitoring jobs: performance metrics for logged predictions, feature drift and score drift."""

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.dates import month_start
from scoreloom.operators.applications import current_revisions
from scoreloom.operators.core.long_form import double_columns
from scoreloom.operators.evaluation import (
    bands,
    decisions,
    discrimination,
    governance,
    stability,
)
from scoreloom.operators.evaluation.calibration import isotonic_steps, with_calibrated
from scoreloom.operators.evaluation.comparison import paired_auc_tests
from scoreloom.operators.evaluation.governance import MODEL_SPLIT_KEYS
from scoreloom.sources.store import Store
from scoreloom.sources.tables import read_table
from scoreloom.sources.workspace import checkpoint


def _read_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return discrimination.logged_outcomes(_read_predictions(spark, data_dir))


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute nine credit metrics per model, rank by ROC AUC within each split and write ``leaderboard``."""
    store = Store.for_job(spark, output_dir, "monitoring")
    return store.write(
        "leaderboard", governance.leaderboard(_read_predictions(spark, data_dir))
    )


def ks_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact KS statistic, the threshold where it occurs, and KS on a 100-point grid."""
    return discrimination.compute_ks_statistic(
        _read_outcomes(spark, data_dir), MODEL_SPLIT_KEYS
    )


def approx_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate AUC, Gini and KS from sketches, for prediction logs too large to sort."""
    return discrimination.sketched_ranking_metrics(
        _read_outcomes(spark, data_dir), MODEL_SPLIT_KEYS
    )


def roc_pr_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all points on each model's ROC and precision-recall curves."""
    return discrimination.compute_curve_points(
        _read_outcomes(spark, data_dir), MODEL_SPLIT_KEYS
    )


def cumulative_bad_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative bad rate over borrowers in descending order of predicted risk."""
    ranked = discrimination.compute_cumulative_bad_rate(
        _read_outcomes(spark, data_dir), MODEL_SPLIT_KEYS, "row_index"
    )
    return ranked.withColumnRenamed("score", "predicted_probability")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's confusion matrix, classifying probabilities of 0.5 or more as bad."""
    return decisions.confusion_counts(_read_outcomes(spark, data_dir), MODEL_SPLIT_KEYS)


def decision_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's optimal loan rejection threshold for four objectives, as alternatives to a fixed 0.5.

    The objectives are maximum F1, minimum error count, a false positive rate (good borrowers rejected) of
    at most 20%, and a false negative rate (bad borrowers accepted) of at most 30%.
    """
    return decisions.best_thresholds(_read_outcomes(spark, data_dir), MODEL_SPLIT_KEYS)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class precision, recall and F1 of the logged predicted labels, with macro and weighted averages."""
    return decisions.class_report(_read_predictions(spark, data_dir), MODEL_SPLIT_KEYS)


def probability_bands_lift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute bad rate and lift for ten risk bands per model; write ``probability_bands`` rounded to four decimals."""
    report = checkpoint(
        bands.probability_bands(_read_outcomes(spark, data_dir), MODEL_SPLIT_KEYS)
    )
    Store.for_job(spark, output_dir, "monitoring").write(
        "probability_bands", bands.rounded_report(report)
    )
    return report


def score_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of each model's predicted probabilities, overall and for good and bad borrowers."""
    return bands.score_distribution(_read_outcomes(spark, data_dir), MODEL_SPLIT_KEYS)


def model_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grade each model on its test predictions and rate its interpretability and deployment risk."""
    leaderboard = governance.leaderboard(
        _read_predictions(spark, data_dir).filter("data_split = 'test'")
    )
    return governance.grade_models(leaderboard).drop("recommendation")


def deployment_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each model's deployment checks: discrimination, stability, overfitting and variation across CV folds."""
    return governance.evaluate_deployment_checks(_read_predictions(spark, data_dir))


def score_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the population stability index (PSI) of each model's scores between the training and test splits."""
    return stability.compute_score_psi(_read_predictions(spark, data_dir))


def feature_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PSI of each model feature between the training and test sets."""
    train = read_table(spark, data_dir, "model_train")
    return stability.compute_feature_psi(
        train, read_table(spark, data_dir, "model_test"), double_columns(train)
    )


def monthly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly feature PSI against the training set, using the latest revision of each application."""
    train = read_table(spark, data_dir, "model_train")
    submitted_applications = (
        current_revisions(read_table(spark, data_dir, "loan_applications"))
        .filter("submitted_at IS NOT NULL")
        .selectExpr("*", f"{month_start('submitted_at')} AS month_start")
    )
    return stability.compute_feature_psi(
        train, submitted_applications, double_columns(train), periods=["month_start"]
    )


def calibrate_default_probabilities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Calibrate each model's test predictions to the default rates observed in its out-of-fold predictions.

    Resampling and class weights bias predicted probabilities. An isotonic regression, written to ``calibration``,
    corrects the bias while preserving their order. Duplicate log rows are dropped first.
    """
    predictions = _read_predictions(spark, data_dir).filter(
        "predicted_probability BETWEEN 0 AND 1"
    )
    columns = ["model_name", "row_index", "true_label", "predicted_probability"]
    cv_predictions, test_predictions = (
        predictions.filter(f"data_split = '{split}'").select(columns).distinct()
        for split in ("cv", "test")
    )
    store = Store.for_job(spark, output_dir, "monitoring")
    calibration_steps = store.write(
        "calibration", isotonic_steps(discrimination.logged_outcomes(cv_predictions))
    )
    return with_calibrated(
        test_predictions.selectExpr("*", "predicted_probability AS score"),
        calibration_steps,
    ).drop("score")


def compare_models_paired(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each pair of models for a significant AUC difference on the borrowers scored by both."""
    return paired_auc_tests(_read_outcomes(spark, data_dir))
