"""Tests for profiling results with no SQL equivalent, and for the tables written by the cleaning jobs."""

import math

import numpy as np
import pandas as pd
import pytest

from scoreloom.functions.probability import student_p_value
from scoreloom.operators.core import tallies
from scoreloom.operators.profiling import significance
from scoreloom.operators.profiling.cleaning import fill_missing, prune_columns
from scoreloom.plans import profiling
from scoreloom.sources.store import Store
from tests.support import assert_same_rows, to_pandas, load, logistic, save


def variables(data_dir: str):
    pdf = load(data_dir, "borrower_features")
    for name in pdf.select_dtypes(float):
        is_finite = np.isfinite(pdf[name])
        yield name, pdf[name][is_finite].to_numpy(), pdf.target[is_finite].to_numpy()


def test_t_tests(spark, data_dir):
    actual = to_pandas(profiling.feature_t_tests(spark, data_dir), "var_name")
    for name, values, target in variables(data_dir):
        good = values[target == 0]
        bad = values[target == 1]
        row = actual.loc[name]
        assert (row.n_good, row.n_bad) == (len(good), len(bad))
        if not (len(good) and len(bad) and np.ptp(good) + np.ptp(bad)):
            assert (
                row[["t_stat", "p_value"]].isna().all()
                and row.significance == "Insignificant"
            )
            continue
        pooled_variance = (good.var() * len(good) + bad.var() * len(bad)) / (
            len(values) - 2
        )
        t = (good.mean() - bad.mean()) / math.sqrt(
            pooled_variance * (1 / len(good) + 1 / len(bad))
        )
        assert (row.t_stat, row.p_value) == pytest.approx(
            (t, student_p_value(t, len(values) - 2)), abs=1e-9
        )
        assert (row.significance == "Significant") == (row.p_value < 0.05)


@pytest.mark.parametrize("new_cells", [1, tallies.NEW_CELLS_PER_SCAN])
def test_univariate_logits_converge_to_maximum_likelihood(
    spark, data_dir, monkeypatch, new_cells
):
    monkeypatch.setattr(tallies, "NEW_CELLS_PER_SCAN", new_cells)
    actual = to_pandas(profiling.univariate_logit_screen(spark, data_dir), "var_name")
    for name, values, target in variables(data_dir):
        good = values[target == 0]
        bad = values[target == 1]
        row = actual.loc[name]
        classes_overlap = bool(
            len(good) and len(bad) and good.max() > bad.min() and bad.max() > good.min()
        )
        assert (row.n_rows, row.fitted) == (len(values), classes_overlap), name
        if not classes_overlap:
            assert row[["intercept", "coefficient", "z_stat", "p_value"]].isna().all()
            continue
        design = np.column_stack([np.ones(len(values)), values - np.median(values)])
        log_odds = row.intercept + row.coefficient * values
        p_bad = np.exp(-np.logaddexp(0, -log_odds))
        p_good = np.exp(-np.logaddexp(0, log_odds))
        covariance = np.linalg.inv(design.T * (p_bad * p_good) @ design)
        newton_step = covariance @ design.T @ np.where(target, p_good, -p_bad)
        assert (np.abs(newton_step) < 1e-7 * np.sqrt(covariance.diagonal())).all(), name
        assert logistic(log_odds).mean() == pytest.approx(target.mean())
        assert row.z_stat == pytest.approx(
            row.coefficient / math.sqrt(covariance[1, 1]), rel=1e-6
        ), name
        assert row.p_value == pytest.approx(math.erfc(abs(row.z_stat) / math.sqrt(2)))


def test_density_curves_match_exact_kde(spark, data_dir):
    curves = dict(
        list(
            to_pandas(profiling.class_density_curves(spark, data_dir)).groupby(
                ["var_name", "target"]
            )
        )
    )
    for name, values, target in variables(data_dir):
        for label in (0, 1):
            sample = values[target == label]
            if len(set(sample)) < 2:
                continue
            curve = curves.pop((name, label)).sort_values("point_no")
            bw = sample.std(ddof=1) * len(sample) ** -0.2
            grid = np.linspace(sample.min() - 3 * bw, sample.max() + 3 * bw, 200)
            expected = (
                np.exp(-(((grid[:, None] - sample) / bw) ** 2) / 2).mean(axis=1)
                / bw
                / math.sqrt(2 * math.pi)
            )
            np.testing.assert_allclose(curve.bandwidth, bw)
            np.testing.assert_allclose(curve.grid_value, grid, atol=1e-9 * bw)
            np.testing.assert_allclose(
                curve.density, expected, atol=0.005 * expected.max()
            )
    assert not curves


def test_approx_summary_is_within_error_bounds(spark, data_dir):
    actual = to_pandas(profiling.approx_feature_summary(spark, data_dir), "var_name")
    for name, values, _ in variables(data_dir):
        row, n_rows = actual.loc[name], len(values)
        assert (row.n_rows, row.approx_distinct) == (
            n_rows,
            pytest.approx(len(set(values)), rel=0.03),
        )
        if n_rows:
            assert (row.min_value, row.max_value) == (values.min(), values.max())
        for column in ("p01", "p25", "p50", "p75", "p99"):
            quantile = int(column[1:]) / 100
            assert (values < row[column]).sum() <= (quantile + 0.001) * n_rows + 1
            assert (values <= row[column]).sum() >= (quantile - 0.001) * n_rows - 1


@pytest.fixture
def gappy(spark):
    rows = [
        (0, 4.0, math.inf, math.inf, "NaT", "NA"),
        (1, 6.0, math.nan, 1.0, None, ""),
    ]
    rows += [(row_id, None, 2.0, 1.0, "x", "y") for row_id in range(2, 25)]
    return spark.createDataFrame(
        rows, ["row_id", "sparse", "gaps", "whole", "kind", "note"]
    )


def test_fill_missing_only_changes_columns_with_missing_values(gappy):
    first, second, *_ = fill_missing(gappy).table.orderBy("row_id").collect()
    assert first.asDict() == {
        "row_id": 0,
        "gaps": 0.0,
        "whole": math.inf,
        "kind": "0",
        "note": "NA",
    }
    assert tuple(second) == (1, 0.0, 1.0, "0", "")


def test_median_imputation_fills_mostly_null_column(gappy):
    report_df, filled_df = fill_missing(gappy, method="median")
    assert list(to_pandas(filled_df, "row_id")["sparse"]) == [4.0, 6.0, *[5.0] * 23]
    assert tuple(to_pandas(report_df, "column_name").loc["sparse"]) == (
        "filled",
        23,
        23,
        5.0,
    )


def test_duplicate_columns_require_row_wise_equality(spark):
    df = spark.createDataFrame(
        [
            (1, 1, 1.0, 2.0, 2.0, 0.0, 0.0, "1", "1"),
            (2, 2, 2.0, 1.0, 1.0, 0.199, 0.201, "2", "2"),
        ],
        ["row_id", "a", "b", "swapped", "swapped.too", "calm", "lively", "s", "t"],
    )
    report_df, pruned_df = prune_columns(df)
    assert pruned_df.columns == ["row_id", "a", "swapped", "lively", "s"]
    duplicates = to_pandas(report_df, "column_name").duplicate_of.dropna()
    assert duplicates.to_dict() == {"b": "a", "swapped.too": "swapped", "t": "s"}


def test_stored_tables_match_cleaning_reports(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path)
    source = load(odd_dir, "borrower_features").set_index("row_id").sort_index()
    store = Store(spark, output_dir)
    dropped = to_pandas(
        profiling.prune_uninformative_columns(spark, odd_dir, output_dir)
    ).query("verdict != 'kept'")
    pruned = to_pandas(store.read("pruned_features"), "row_id")
    pd.testing.assert_frame_equal(pruned, source.drop(columns=dropped.column_name))

    profiling.handle_missing_values(spark, odd_dir, output_dir)
    filled = to_pandas(store.read("filled_features"))
    assert (
        len(filled) == len(source)
        and "bureau_score" not in filled
        and not filled.isna().any(axis=None)
    )

    caps = to_pandas(
        profiling.winsorize_features(spark, odd_dir, output_dir), "var_name"
    )
    raw = source[caps.index.tolist()]
    expected = raw.clip(caps.lower_cap, caps.upper_cap, axis=1).where(
        np.isfinite(raw), raw
    )
    np.testing.assert_array_equal(
        to_pandas(store.read("winsorized_features"), "row_id")[raw.columns], expected
    )


def test_logit_raises_on_non_convergence(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(significance, "_MAX_STEPS", 1)
    with pytest.raises(ArithmeticError, match="not converged"):
        profiling.univariate_logit_screen(spark, odd_dir)


@pytest.mark.parametrize(
    "job",
    [profiling.feature_t_tests, profiling.class_boxplot_stats, profiling.iqr_outliers],
)
def test_integer_and_double_features_produce_same_profile(spark, tmp_path, job):
    pdf = pd.DataFrame(
        {
            "row_id": range(40),
            "sales": [*range(39), 500],
            "target": np.int32([0, 0, 0, 1] * 10),
        }
    )
    int_dir, float_dir = (
        save(tmp_path / t, borrower_features=pdf.astype({"sales": t}))
        for t in ("int64", "float")
    )
    assert not job(spark, int_dir).isEmpty()
    assert_same_rows(job(spark, int_dir), job(spark, float_dir))
