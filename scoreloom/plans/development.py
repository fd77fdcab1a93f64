"""Jobs that run the model development stages, individually or end to end, on the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scoreloom.plans.settings import read_settings
from scoreloom.sources.exports import read_export_lines
from scoreloom.sources.store import Store
from scoreloom.sources.tables import read_table
from scoreloom.stages import training
from scoreloom.stages.development import Development
from scoreloom.stages.evaluation import evaluate_models
from scoreloom.stages.exploration import explore_features
from scoreloom.stages.ingestion import ingest_exports, label_transactions
from scoreloom.stages.training import TrainingSettings
from scoreloom.stages.variable_selection import select_variables


def ingest_label_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse, validate and label ``export_lines``, then write the ``labelled`` and ``quarantine`` tables."""
    return ingest_exports(
        read_table(spark, data_dir, "export_lines"),
        Store.for_job(spark, output_dir, "ingestion"),
    )


def ingest_csv_folder(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the same ingestion as ``ingest_label_transactions`` on a directory of CSV files with header rows."""
    return ingest_exports(
        read_export_lines(spark, data_dir),
        Store.for_job(spark, output_dir, "ingestion"),
    )


def explore_transaction_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Derive features from ``merchant_txns``, prune and test them, and return the results per column."""
    store = Store.for_job(spark, output_dir, "exploration")
    return explore_features(
        read_table(spark, data_dir, "merchant_txns"), store, columns
    )


def bin_and_select_variables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split ``borrower_features``, score each variable on the training set, and write the selected variables."""
    settings = read_settings(spark, data_dir)
    store = Store.for_job(spark, output_dir, "selection")
    iv_df = select_variables(
        read_table(spark, data_dir, "borrower_features"), store, settings
    )
    return iv_df.select(
        "var_name",
        "dropped",
        "bins",
        "iv",
        "quality_score",
        "selected",
        "train_rows",
        "test_rows",
    )


def train_and_select_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = training.TUNED,
) -> DataFrame:
    """Tune four classifiers on the oversampled ``model_train``, save them, and compare them on ``model_test``."""
    train_df = read_table(spark, data_dir, "model_train")
    test_df = read_table(spark, data_dir, "model_test")
    return training.train_models(
        train_df, test_df, Store.for_job(spark, output_dir, "training"), settings
    )


def full_grid_model_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a full grid search for each of the four classifiers and save its best model.

    Returns the five-fold cross-validated AUC of every hyperparameter combination.
    """
    store = Store.for_job(spark, output_dir, "training")
    training.fit_models(
        read_table(spark, data_dir, "model_train"),
        store,
        TrainingSettings(grids=training.FULL_GRIDS),
    )
    return store.read(training.TUNING_RESULTS)


def evaluate_saved_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return predictions for ``model_test`` from the models in ``output_dir``; write metrics, bands and a grade.

    If no saved models exist there, untuned models are first fitted on ``model_train``.
    """
    store = Store.for_job(spark, output_dir, "evaluation")
    if not store.has(training.CATALOGUE):
        training.fit_models(
            read_table(spark, data_dir, "model_train"), store, training.UNTUNED
        )
    return evaluate_models(read_table(spark, data_dir, "model_test"), store)


def develop_model_end_to_end(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: TrainingSettings = training.UNTUNED,
    stage: str | None = None,
    csv_dir: str | None = None,
) -> DataFrame:
    """Run all five stages from ``merchant_txns`` to graded models and return the intermediate tables' row counts.

    Rerunning with the same ``output_dir`` resumes after the last completed stage. Pass ``stage`` to run
    only that stage, even if it has already completed. Pass ``csv_dir`` to read the transactions from
    CSV exports instead.
    """

    def ingest(store: Store) -> DataFrame:
        if csv_dir:
            return ingest_exports(read_export_lines(spark, csv_dir), store)
        return label_transactions(read_table(spark, data_dir, "merchant_txns"), store)

    store = Store.for_job(spark, output_dir, "development")
    pipeline = Development(store, ingest, read_settings(spark, data_dir), settings)
    if stage:
        pipeline.run_stage(stage)
    else:
        pipeline.run()
    return pipeline.row_counts()
