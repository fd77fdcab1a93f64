"""Tests for reading and writing CSV tables."""

import logging
from pathlib import Path

import pandas as pd
import pytest

from scoreloom import cli
from scoreloom.plans import binning, features
from scoreloom.sources.csv_tables import write_csv_table
from scoreloom.sources.tables import read_table
from tests.support import assert_same_rows, to_pandas, load


@pytest.mark.parametrize(
    "name", ["binning_rules", "merchant_txns", "model_scores", "model_test"]
)
def test_csv_round_trip_preserves_rows(spark, sample_dir, tmp_path, name):
    source_df = read_table(spark, sample_dir, name)
    write_csv_table(source_df, f"{tmp_path}/{name}.csv")
    restored_df = read_table(spark, str(tmp_path), name).selectExpr(
        *[
            f"CAST({column} AS {data_type}) AS {column}"
            for column, data_type in source_df.dtypes
        ]
    )
    assert (
        restored_df.count() == source_df.count()
        and restored_df.exceptAll(source_df).isEmpty()
    )


def test_binning_from_pandas_csv_matches_parquet(spark, sample_dir, tmp_path):
    pdf = load(sample_dir, "borrower_features").drop(columns=["row_id", "loan_type"])
    pdf.rename(columns={"target": "TARGET"}).to_csv(
        tmp_path / "borrower_features.csv", index=False
    )
    write_csv_table(
        read_table(spark, sample_dir, "binning_rules"), f"{tmp_path}/binning_rules.csv"
    )
    assert to_pandas(
        read_table(spark, str(tmp_path), "borrower_features")
    ).row_id.nunique() == len(pdf)
    expected_df = binning.iv_selection_table(spark, sample_dir).where(
        "var_name <> 'loan_type'"
    )
    assert_same_rows(binning.iv_selection_table(spark, str(tmp_path)), expected_df)


def test_ids_are_read_as_strings_and_malformed_or_missing_values_as_null(
    spark, tmp_path, caplog
):
    # Synthetic transactions, one of which has an invalid date.
    (tmp_path / "merchant_txns.csv").write_text(
        "customer_id,merchant_id,transaction_date,first_funded_date\n"
        '007,"Shop, ""A""",2024-01-01 12:00:00,2024-01-11\n'
        '007,"Shop, ""A""",2024-02-30,2024-01-11\n'
    )
    with caplog.at_level(logging.WARNING):
        assert features.recency_features(spark, str(tmp_path)).collect() == [
            ("007", 'Shop, "A"', 9, 9, 0)
        ]
    assert "face_amount" in caplog.text


def test_cli_exports_result_and_named_outputs(spark, odd_dir, tmp_path):
    arguments = [
        "scorecard_performance",
        "--data-dir",
        odd_dir,
        "--output-dir",
        str(tmp_path),
    ]
    assert cli.main([*arguments, "--export-csv", "test_scores"]) == 0

    def read_export(name: str) -> pd.DataFrame:
        return pd.concat(map(pd.read_csv, Path(tmp_path, "csv", name).glob("*/*.csv")))

    assert len(read_export("results/scorecard_performance")) == 11
    assert sorted(read_export("test_scores").row_id) == sorted(
        load(odd_dir, "model_test").row_id
    )
