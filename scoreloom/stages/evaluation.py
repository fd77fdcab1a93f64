"""Stage 5: evaluate the saved models on the test set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.operators.core.frames import materialize_summary, run_concurrently
from scoreloom.operators.evaluation.bands import probability_bands, rounded_report
from scoreloom.operators.evaluation.discrimination import logged_outcomes
from scoreloom.operators.evaluation.governance import grade_models, leaderboard
from scoreloom.operators.models.predictor import build_prediction_log
from scoreloom.sources.store import Store
from scoreloom.sources.tables import require_rows
from scoreloom.stages.training import CATALOGUE, load_models

PREDICTIONS = "predictions"


def evaluate_models(test_df: DataFrame, store: Store) -> DataFrame:
    """Evaluate the saved models without refitting and return their predictions.

    Writes ``predictions`` and ``metrics`` for all models, and ``grade`` for the top model on the test set.
    ``risk_bands`` uses the best cross-validated model, falling back to the top test model if there is none.
    """
    require_rows(test_df, "the test set")
    predictions = store.write(
        PREDICTIONS, build_prediction_log(load_models(store), test_df)
    )
    metrics = materialize_summary(
        leaderboard(predictions.selectExpr("*", "'test' AS data_split"))
    )
    top_model_grade = grade_models(metrics).filter("is_leader")
    best_model_name = (
        store.notes(CATALOGUE)["best"] or top_model_grade.first().model_name
    )
    best_model_outcomes = logged_outcomes(
        predictions.filter(F.col("model_name") == best_model_name)
    )
    run_concurrently(
        store.spark,
        lambda: store.write("metrics", metrics),
        lambda: store.write("grade", top_model_grade),
        lambda: store.write(
            "risk_bands",
            rounded_report(probability_bands(best_model_outcomes, ["model_name"])),
        ),
    )
    return predictions
