"""Streaming scoring and drift monitoring for ``loan_applications``.

Rerunning a job with the same ``output_dir`` processes only new files. Late rows are never dropped,
so the streaming state retains one small entry per application or revision.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from scoreloom.functions.dates import week_start
from scoreloom.functions.sql import array, aliased_columns, number
from scoreloom.operators.applications import REVISION_KEY
from scoreloom.operators.binning.scorecard import Scorecard
from scoreloom.operators.core.frames import materialize_summary
from scoreloom.operators.core.quantiles import column_quantiles, quantile_levels
from scoreloom.operators.evaluation.stability import (
    PSI_BINS,
    build_decile_bounds,
    build_decile_count_aggs,
    build_psi_columns,
    with_decile,
)
from scoreloom.operators.models.families import MODEL_FAMILIES, BASELINE_LOGISTIC_PARAMS
from scoreloom.operators.models.predictor import Predictor, prepare_training
from scoreloom.plans.settings import load_scorecard_points
from scoreloom.sources.store import Store
from scoreloom.sources.tables import MODEL_FEATURES, read_table, stream_table
from scoreloom.sources.workspace import checkpoint
from scoreloom.streaming.sinks import (
    AVAILABLE_NOW_TRIGGER,
    deduplicate_stream,
    build_idempotent_writer,
    read_sink_table,
    run_streams,
    build_upsert_writer,
)

_BASELINE = "drift_baseline"
_DEFAULT_MODEL = "application_model"
_DRIFT_REPORT_SCHEMA = (
    "week_start date, n_rows bigint, avg_score double, psi double, verdict string"
)


def stream_score_applications(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Upsert the credit score of each application's highest revision into ``current_scores``."""
    store = Store.for_job(spark, output_dir, "stream-scores")
    table_name = "current_scores"
    scored_df = Scorecard(load_scorecard_points(spark, data_dir)).score(
        stream_table(spark, data_dir, "loan_applications")
    )
    latest_scores = scored_df.groupBy("application_id").agg(
        *aliased_columns(
            revision="max(revision)",
            customer_id="max_by(customer_id, revision)",
            credit_score="max_by(credit_score, revision)",
        )
    )
    run_streams(
        store,
        {
            table_name: build_upsert_writer(
                latest_scores, store, table_name, ["application_id"]
            )
        },
        trigger,
    )
    return read_sink_table(store, table_name, latest_scores.schema.toDDL())


def stream_model_predictions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
    model: str | None = None,
) -> DataFrame:
    """Append the saved ``model``'s prediction for each new revision to ``application_predictions``.

    ``model`` names a model saved in ``output_dir`` by a training job; an error is raised if it does not exist.
    If omitted, a baseline logistic regression is fitted once on ``model_train`` and saved as ``application_model``.
    """
    store = Store.for_job(spark, output_dir, "stream-predictions")
    table_name = "application_predictions"
    if model is None and not store.has(_DEFAULT_MODEL):
        preparation, training_set = prepare_training(
            read_table(spark, data_dir, "model_train"), MODEL_FEATURES
        )
        fitted_model = MODEL_FAMILIES["logistic_regression"].fit(
            training_set, BASELINE_LOGISTIC_PARAMS
        )
        Predictor(preparation, fitted_model).save(store, _DEFAULT_MODEL)
    model = model or _DEFAULT_MODEL
    predictor = Predictor.load(
        store, f"models/{model}" if store.has(f"models/{model}") else model
    )
    predictions = predictor.predict_probability(
        stream_table(spark, data_dir, "loan_applications"), REVISION_KEY
    )
    deduplicated_df = deduplicate_stream(predictions, REVISION_KEY)
    writer = build_idempotent_writer(
        deduplicated_df,
        store,
        table_name,
        lambda batch_df, metadata: store.append(table_name, batch_df, metadata),
    )
    run_streams(store, {table_name: writer}, trigger)
    return read_sink_table(store, table_name, deduplicated_df.schema.toDDL())


def _with_decile(scores: DataFrame, deciles: list[float | None]) -> DataFrame:
    return with_decile(
        scores.select("*", *build_decile_bounds(array(map(number, deciles))))
    )


def _compute_baseline(scored_df: DataFrame) -> dict:
    """Return the decile boundaries of the training scores and the row count per decile."""
    scores = checkpoint(scored_df.selectExpr("double(credit_score) AS value"))
    deciles = column_quantiles(scores, ["value"], quantile_levels(PSI_BINS)).get(
        "value", [None] * (PSI_BINS + 1)
    )
    counts = (
        _with_decile(scores, deciles)
        .agg(*aliased_columns(build_decile_count_aggs("expected")))
        .first()
    )
    return {"deciles": deciles, "counts": counts.asDict()}


def _update_weekly_drift(
    batch_df: DataFrame, existing_df: DataFrame | None, baseline: dict
) -> DataFrame:
    """Return the cumulative counts and PSI for each submission week in ``batch_df``."""
    aggregates = build_decile_count_aggs("actual") | {"score_sum": "sum(value)"}
    weekly_df = materialize_summary(
        _with_decile(batch_df, baseline["deciles"])
        .groupBy("week_start")
        .agg(*aliased_columns(aggregates))
    )
    if existing_df is not None:
        affected_weeks = existing_df.join(weekly_df, "week_start", "left_semi").select(
            weekly_df.columns
        )
        weekly_df = (
            weekly_df.union(affected_weeks)
            .groupBy("week_start")
            .agg(*aliased_columns({column: f"sum({column})" for column in aggregates}))
        )
    is_constant_baseline = baseline["deciles"][0] == baseline["deciles"][-1]
    return (
        weekly_df.select(
            "*",
            *aliased_columns(
                {column: f"{count}L" for column, count in baseline["counts"].items()}
            ),
        )
        .select(
            "*",
            *aliased_columns(n_rows="actual_rows", avg_score="score_sum / actual_rows"),
        )
        .select("*", *build_psi_columns(str(is_constant_baseline)))
        .coalesce(1)
    )


def stream_drift_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW_TRIGGER,
) -> DataFrame:
    """Upsert each week's credit score PSI against the ``model_train`` baseline into ``weekly_drift``.

    The baseline is computed once and persisted before the first batch, so later runs reuse it.
    """
    store = Store.for_job(spark, output_dir, "stream-drift")
    table_name = "weekly_drift"
    scorecard = Scorecard(load_scorecard_points(spark, data_dir))
    if not store.has(_BASELINE):
        store.write_notes(
            _BASELINE,
            _compute_baseline(
                scorecard.score(read_table(spark, data_dir, "model_train"))
            ),
        )
    baseline = store.notes(_BASELINE)
    submitted_df = stream_table(spark, data_dir, "loan_applications").filter(
        "submitted_at IS NOT NULL"
    )
    scores = scorecard.score(submitted_df).select(
        *REVISION_KEY,
        *aliased_columns(week_start=week_start("submitted_at"), value="credit_score"),
    )

    def upsert_batch(batch_df: DataFrame, metadata: dict) -> None:
        existing_df = store.read(table_name) if store.has(table_name) else None
        store.upsert(
            table_name,
            _update_weekly_drift(batch_df, existing_df, baseline),
            ["week_start"],
            metadata,
        )

    run_streams(
        store,
        {
            table_name: build_idempotent_writer(
                deduplicate_stream(scores, REVISION_KEY),
                store,
                table_name,
                upsert_batch,
            )
        },
        trigger,
    )
    return read_sink_table(store, table_name, _DRIFT_REPORT_SCHEMA).select(
        "week_start", "n_rows", "avg_score", "psi", "verdict"
    )
