"""Tests for streaming jobs across micro-batches, with failures injected just before and after publishing."""

import shutil
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from scoreloom.operators.models.families import MODEL_FAMILIES
from scoreloom.operators.models.predictor import Predictor, prepare_training
from scoreloom.sources.store import MissingInputError, Store
from scoreloom.sources.tables import read_table
from scoreloom.streaming import applications, transactions
from tests.support import (
    FEATURES,
    assert_same_rows,
    to_pandas,
    logistic,
    fit_reference_logistic,
    load_preprocessed,
)

STREAMS = [
    (transactions.stream_ingest_transactions, "export_lines"),
    (transactions.stream_customer_features, "merchant_txns"),
    (applications.stream_score_applications, "loan_applications"),
    (applications.stream_model_predictions, "loan_applications"),
    (applications.stream_drift_monitor, "loan_applications"),
]


def prepare_empty_source(
    odd_dir: str, table: str, dest_dir: Path
) -> tuple[Path, list[Path]]:
    """Copy the dataset with ``table`` left empty, and return its empty directory and the files to stream into it."""
    shutil.copytree(
        odd_dir, dest_dir, ignore=shutil.ignore_patterns(f"{table}.parquet")
    )
    (dest_dir / f"{table}.parquet").mkdir()
    return dest_dir / f"{table}.parquet", sorted(
        Path(odd_dir, f"{table}.parquet").iterdir()
    )


@pytest.mark.parametrize(("job", "table"), STREAMS)
def test_incremental_runs_with_restarts_match_single_run(
    spark, odd_dir, tmp_path, monkeypatch, job, table
):
    source_dir, files = prepare_empty_source(odd_dir, table, tmp_path / "in")
    job_args = (spark, str(tmp_path / "in"), str(tmp_path / "out"))
    original_publish = Store._publish
    assert job(*job_args).isEmpty()

    def fail_before_publish(*_):
        raise InterruptedError

    def fail_after_publish(*args):
        original_publish(*args)
        raise InterruptedError

    for file, failing_publish in zip(
        files, (fail_before_publish, fail_after_publish, None), strict=True
    ):
        shutil.copy(file, source_dir)
        if failing_publish:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(Store, "_publish", failing_publish)
                job(*job_args)
        result_df = job(*job_args)
    assert_same_rows(result_df, job(spark, odd_dir))
    if table == "export_lines":
        totals = to_pandas(result_df).sum()
        assert (
            spark.read.parquet(f"{tmp_path}/out/labelled_stream").count()
            == totals.loaded_rows
        )
        assert (
            spark.read.parquet(f"{tmp_path}/out/quarantine_stream").count()
            == totals.quarantined_lines
        )


def test_streaming_predictions_match_reference_logistic_model(spark, data_dir):
    keys = ["application_id", "revision"]
    train = load_preprocessed(data_dir, scaled=True)
    pdf = (
        load_preprocessed(data_dir, "loan_applications", scaled=True)
        .drop_duplicates(keys)
        .set_index(keys)
        .sort_index()
    )
    coefficients = fit_reference_logistic(train[FEATURES], train.target, l2=1)
    actual = to_pandas(applications.stream_model_predictions(spark, data_dir), *keys)
    assert actual.index.equals(pdf.index)
    expected = logistic(coefficients[0] + pdf[FEATURES] @ coefficients[1:])
    np.testing.assert_allclose(actual.predicted_probability, expected, atol=1e-5)


def test_streaming_with_saved_model_matches_batch_predictions(spark, odd_dir, tmp_path):
    preprocessor, training_set = prepare_training(
        read_table(spark, odd_dir, "model_train"), FEATURES
    )
    predictor = Predictor(
        preprocessor,
        MODEL_FAMILIES["gradient_boosting"].fit(
            training_set, {"trees": 3, "max_depth": 2}
        ),
    )
    predictor.save(Store(spark, str(tmp_path)), "boosted")
    keys = ["application_id", "revision"]
    expected = predictor.predict(
        read_table(spark, odd_dir, "loan_applications"), keys
    ).distinct()
    actual = applications.stream_model_predictions(
        spark, odd_dir, str(tmp_path), model="boosted"
    )
    assert_same_rows(
        actual,
        expected.selectExpr(*keys, "predicted_label", "score AS predicted_probability"),
    )


def test_missing_model_raises_and_svm_margins_convert_to_probabilities(
    spark, odd_dir, tmp_path
):
    with pytest.raises(MissingInputError):
        applications.stream_model_predictions(
            spark, odd_dir, str(tmp_path), model="linear_svm"
        )
    preprocessor, training_set = prepare_training(
        read_table(spark, odd_dir, "model_train"), FEATURES
    )
    svm = Predictor(
        preprocessor, MODEL_FAMILIES["linear_svm"].fit(training_set, {"c": 0.01})
    )
    svm.save(Store(spark, str(tmp_path)), "models/linear_svm")
    keys = ["application_id", "revision"]
    actual = to_pandas(
        applications.stream_model_predictions(
            spark, odd_dir, str(tmp_path), model="linear_svm"
        ),
        *keys,
    )
    margins = to_pandas(
        svm.predict(read_table(spark, odd_dir, "loan_applications"), keys).distinct(),
        *keys,
    ).score
    np.testing.assert_allclose(
        actual.predicted_probability, logistic(margins), atol=1e-12
    )
