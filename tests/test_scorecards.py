"""Tests for scorecard scoring against hand-computed results and a plain Python reference lookup."""

import math

import numpy as np
import pandas as pd

from scoreloom.operators.binning.encoding import backtest
from scoreloom.operators.binning.scorecard import BASE_ROW, cutoff_table
from scoreloom.plans import features, scorecards
from scoreloom.plans.settings import load_scorecard_points
from scoreloom.sources.store import Store
from scoreloom.sources.tables import declared_schema
from tests.support import assert_same_rows, auc, to_pandas, load, save


def points_by_variable(
    scorecard: pd.DataFrame, pdf: pd.DataFrame, tolerance: float = 0.0
) -> pd.DataFrame:
    """Return the points of the first matching bin for each row and variable, or NaN if no bin matches."""
    points = pd.DataFrame(np.nan, pdf.index, scorecard.var_name.unique())
    for bin_row in scorecard.sort_values("bin_id", ascending=False).itertuples():
        if bin_row.var_name == BASE_ROW:
            points[BASE_ROW] = bin_row.points
        elif bin_row.category is not None:
            points.loc[pdf[bin_row.var_name] == bin_row.category, bin_row.var_name] = (
                bin_row.points
            )
        elif pdf[bin_row.var_name].dtype == float:
            in_bin = pdf[bin_row.var_name].between(
                bin_row.lower_edge - tolerance, bin_row.upper_edge + tolerance
            )
            points.loc[in_bin, bin_row.var_name] = bin_row.points
    return points


def test_cutoff_table_computes_cumulative_metrics_per_score(spark):
    rows = [
        (500, 0, 100.0, 0.0),
        (500, 1, 300.0, 100.0),
        (600, 1, math.nan, 50.0),
        (600, 1, 100.0, None),
    ]
    scored = spark.createDataFrame(
        rows,
        "credit_score int, target int, loan_total_due double, loan_shortfall double",
    )
    expected = [
        (500, 2, 1, 0.5, 0.5, 400, 100, 0.25),
        (600, 4, 3, 1, 0.75, 500, 150, 0.3),
    ]
    assert sorted(cutoff_table(scored).collect()) == expected


def test_backtest_assigns_shared_edge_to_first_bin(spark):
    bins = [(1, "x", 0.0, 1.0, None, 0.5), (2, "x", 1.0, 2.0, None, -0.5)]
    values = [0.0, 1.0, 1.0, 1.5, 2.0, 2.0, 3.0, None]
    targets = [0, 0, 1, 0, 1, 1, 0, 0]
    df = spark.createDataFrame(zip(values, targets), ["x", "target"])
    actual = to_pandas(
        backtest(df, spark.createDataFrame(bins, declared_schema("scorecard_bins"))),
        "bin_id",
    )
    assert actual[["good", "bad", "unmatched_rows"]].to_numpy().tolist() == [
        [2, 1, 2],
        [1, 2, 2],
    ]
    np.testing.assert_allclose(
        actual.observed_woe, [math.log(2), -math.log(2)], atol=1e-5
    )
    np.testing.assert_allclose(actual.observed_iv, 2 / 3 * math.log(2), atol=1e-5)


def test_application_score_breakdown_matches_stored_scorecard(
    spark, data_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    keys = ["application_id", "revision"]
    result_df = scorecards.score_with_built_scorecard(spark, data_dir, output_dir)
    actual = to_pandas(result_df)
    store = Store(spark, output_dir)
    applications = load(data_dir, "loan_applications")
    revisions = applications.drop_duplicates(keys).set_index(keys).sort_index()
    expected = points_by_variable(
        to_pandas(store.read("scorecard")), revisions
    ).sort_index(axis=1)
    wide = actual.pivot(index=keys, columns="var_name")
    np.testing.assert_array_equal(wide.points, expected.fillna(0))
    assert (
        wide.woe.drop(columns=BASE_ROW)
        .isna()
        .equals(expected.drop(columns=BASE_ROW).isna())
    )
    assert (
        wide.credit_score.eq(expected.sum(axis=1), axis=0).all(axis=None)
        and expected.shape[1] > 1
    )
    assert list(to_pandas(store.read("card_scores"), *keys).credit_score) == list(
        expected.sum(axis=1)
    )
    np.testing.assert_array_equal(
        actual.standalone_points,
        np.rint(600 + 20 * (actual.woe - math.log(20)) / math.log(2)),
    )

    applications_dir = save(tmp_path / "in", loan_applications=applications)
    assert_same_rows(
        scorecards.score_with_built_scorecard(
            spark, applications_dir, output_dir, refit=False
        ),
        result_df,
    )


def test_portfolio_scores_match_feature_table_scores(spark, data_dir):
    keys = ["customer_id", "merchant_id", "loan_type"]
    accounts = (
        to_pandas(features.build_feature_table(spark, data_dir))
        .drop_duplicates(keys)
        .sort_values(keys)
    )
    expected = points_by_variable(
        to_pandas(load_scorecard_points(spark, data_dir)), accounts, tolerance=1e-9
    )
    actual = to_pandas(
        scorecards.score_portfolio_from_transactions(spark, data_dir), *keys
    )
    assert list(actual.index) == list(accounts.set_index(keys).index)
    assert list(actual.credit_score) == list(expected.sum(axis=1))
    assert list(actual.unmatched) == list(expected.isna().sum(axis=1))


def test_scorecard_discriminates_on_out_of_time_sample(spark, data_root, tmp_path):
    actual = to_pandas(
        scorecards.develop_scorecard_out_of_time(
            spark, str(data_root / "sf0.1"), str(tmp_path)
        )
    )
    dev = actual[actual.is_development]
    oot = actual[~actual.is_development]
    assert str(dev.vintage.max()) < "2024-07-01" <= str(oot.vintage.min())
    assert 0.68 <= auc(oot.target, oot.credit_score) <= 0.90
    row_counts = (
        to_pandas(Store(spark, str(tmp_path)).read("scorecard_binning"))
        .groupby("var_name")
        .total.sum()
    )
    assert (
        row_counts.max() == len(dev)
        and "loan_total_due" in row_counts
        and "loan_shortfall" not in row_counts
    )
    edges = np.unique(np.quantile(dev.credit_score, np.arange(11) / 10))
    for _, cohort in actual.groupby("vintage"):
        baseline, current = (
            (np.histogram(pdf.credit_score, edges)[0] / len(pdf)).clip(1e-4)
            for pdf in (dev, cohort)
        )
        np.testing.assert_allclose(
            cohort.psi, (current - baseline) @ np.log(current / baseline)
        )
        np.testing.assert_allclose(
            cohort.roc_auc, auc(cohort.target, cohort.credit_score)
        )


def test_empty_development_sample_yields_null_scores(spark, odd_dir):
    actual = to_pandas(
        scorecards.develop_scorecard_out_of_time(spark, odd_dir, cut_off="1990-01-01")
    )
    assert len(actual) and actual[
        ["credit_score", "roc_auc", "ks_statistic", "psi"]
    ].isna().all(axis=None)
