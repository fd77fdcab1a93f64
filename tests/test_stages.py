"""Tests for the model development stages, run individually, in sequence and through the CLI."""

import json
import logging
import math
from dataclasses import replace

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from scoreloom import cli
from scoreloom.operators.preparation.resampling import Resampler
from scoreloom.plans import binning_sql, development
from scoreloom.sources.store import Store
from scoreloom.sources.tables import read_table
from tests.support import to_pandas, load, run_sql, save


def test_exploration_report_matches_stored_tables(spark, sample_dir, tmp_path):
    report = to_pandas(
        development.explore_transaction_features(spark, sample_dir, str(tmp_path)),
        "column_name",
    )
    store = Store(spark, str(tmp_path))
    numeric = to_pandas(store.read("features")).select_dtypes(float)
    pruned_df = store.read("pruned_features")
    retained = report[report.verdict == "kept"]
    assert set(pruned_df.columns) == {
        "row_id",
        "customer_id",
        "merchant_id",
        "target",
        *retained.index,
    }
    assert set(numeric.columns[numeric.var(ddof=0) <= 0.01]) == set(
        report.index[report.verdict == "quasi_constant"]
    )
    np.testing.assert_allclose(
        report.skewness[numeric.columns], numeric.skew(), rtol=1e-9
    )
    tested_columns = set(retained.index[retained.data_type == "double"])
    assert (
        set(report.p_value.dropna().index)
        == set(to_pandas(store.read("density_curves")).var_name)
        == tested_columns
    )


def test_exploration_raises_when_required_feature_is_missing(spark, odd_dir, tmp_path):
    with pytest.raises(AnalysisException, match="shoe_size"):
        development.explore_transaction_features(
            spark, odd_dir, str(tmp_path), ["txn_count_7d", "shoe_size"]
        )
    assert not Store(spark, str(tmp_path)).has("pruned_features")


def test_variable_selection_uses_only_stored_training_split(spark, data_dir, tmp_path):
    actual = to_pandas(
        development.bin_and_select_variables(spark, data_dir, str(tmp_path / "out")),
        "var_name",
    )
    store = Store(spark, str(tmp_path / "out"))
    source = load(data_dir, "borrower_features")
    train = to_pandas(store.read("train"), "row_id")
    test = to_pandas(store.read("test"), "row_id")
    assert sorted([*train.index, *test.index]) == sorted(source.row_id)
    assert set(actual.test_rows) == {len(test)} == {math.ceil(len(source) / 5)} and set(
        actual.train_rows
    ) == {len(train)}
    assert (
        set(train.columns)
        == set(test.columns)
        == {"customer_id", "target", *actual.index[actual.selected]}
    )
    source_train = (
        source.replace([np.inf, -np.inf], np.nan).set_index("row_id").loc[train.index]
    )
    assert train.equals(source_train[train.columns])
    constant_columns = {
        name
        for name in source_train.select_dtypes(float)
        if source_train[name].nunique() < 2
    }
    assert set(actual.index[actual.dropped]) == constant_columns

    rules = load(data_dir, "binning_rules")
    train_dir = save(
        tmp_path / "in",
        borrower_features=source_train.reset_index(),
        binning_rules=rules,
    )
    expected = (
        run_sql(binning_sql.IV_SELECTION_TABLE, train_dir)
        .to_pandas()
        .set_index("var_name")
        .sort_index()
    )
    for column in ("bins", "iv", "quality_score", "selected"):
        np.testing.assert_allclose(
            actual[column], expected[column] * ~actual.dropped, atol=1e-9
        )
    assert set(to_pandas(store.read("binning_tables")).var_name) == set(
        actual.index[actual.bins > 0]
    )


def test_resampling_failure_aborts_training(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(Resampler, "smote", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        development.train_and_select_models(spark, odd_dir, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_cli_runs_job_with_options(spark, odd_dir, tmp_path, capsys):
    argv = [
        "handle_missing_values",
        "--data-dir",
        odd_dir,
        "--output-dir",
        str(tmp_path),
        "--method",
        "median",
    ]
    assert cli.main(argv) == 0 and "column_name" in capsys.readouterr().out
    store = Store(spark, str(tmp_path))
    assert "bureau_score" in store.read("filled_features").columns and store.has(
        "results/handle_missing_values"
    )
    assert cli.main(["feature_psi", "--data-dir", str(tmp_path / "absent")]) == 1


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.discover_jobs()) <= set(capsys.readouterr().out.split())
