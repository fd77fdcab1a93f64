"""Tests for evaluation metrics: hand-computed examples and approximation error bounds."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from scoreloom.operators.evaluation.bands import credit_score_bands, probability_bands
from scoreloom.operators.evaluation.comparison import paired_auc_tests
from scoreloom.operators.evaluation.discrimination import (
    compute_ks_statistic,
    ranking_metrics,
    sketched_ranking_metrics,
)
from scoreloom.operators.evaluation.governance import (
    evaluate_deployment_checks,
    grade_models,
)
from scoreloom.operators.evaluation.stability import compute_feature_psi
from scoreloom.plans import monitoring, monitoring_sql
from scoreloom.sources.store import Store
from scoreloom.sources.tables import declared_schema
from tests.support import to_pandas, load, run_sql


def outcomes(spark, scores, targets):
    return spark.createDataFrame(
        [(1, *row) for row in zip(scores, targets)], "key int, score double, target int"
    )


def test_tied_scores_receive_half_credit(spark):
    row = ranking_metrics(
        outcomes(spark, [0.5, 0.5, 0.5, 0.9], [0, 1, 0, 1]), ["key"]
    ).first()
    assert (row.roc_auc, row.gini, row.ks_statistic, row.pr_auc) == (
        0.75,
        0.5,
        0.5,
        0.75,
    )


def test_grid_ks_underestimates_maximum_between_grid_points(spark):
    row = compute_ks_statistic(
        outcomes(spark, [0.1, 0.496, 0.504, 0.9], [0, 0, 1, 1]), ["key"]
    ).first()
    assert (row.ks_exact, row.ks_threshold, row.ks_grid) == (1, 0.496, 0.5)


def test_grade_requires_auc_gini_and_ks_to_meet_thresholds(spark):
    rows = [
        ("a", 0.9, 0.8, 0.6, 1),
        ("b", 0.9, 0.8, 0.1, 2),
        ("c", None, None, None, 3),
    ]
    leaderboard_df = spark.createDataFrame(
        rows, ["model_name", "roc_auc", "gini", "ks_statistic", "auc_rank"]
    )
    assert grade_models(leaderboard_df).select(
        "grade", "auc_grade", "low_risk"
    ).collect() == [
        ("EXCELLENT", "EXCELLENT", True),
        ("NEEDS IMPROVEMENT", "EXCELLENT", False),
        ("NEEDS IMPROVEMENT", "NEEDS IMPROVEMENT", False),
    ]


def test_one_underperforming_fold_fails_deployment_checks(spark):
    rows = [
        (
            model,
            split,
            target,
            fold,
            target,
            target,
            abs(target - 0.2 - 0.6 * (model == "erratic" and fold == 2)),
        )
        for model in ("steady", "erratic")
        for split, fold in (("train", None), ("test", None), ("cv", 1), ("cv", 2))
        for target in (0, 1)
    ]
    checks_df = evaluate_deployment_checks(
        spark.createDataFrame(rows, declared_schema("model_scores"))
    )
    assert sorted(checks_df.collect()) == [
        ("erratic", 1, 1, 1, 0, 0, 0.5, 1, False),
        ("steady", 1, 1, 1, 0, 0, 0, 0, True),
    ]


def load_valid_predictions(data_dir: str):
    return (
        load(data_dir, "model_scores")
        .drop_duplicates()
        .query("0 <= predicted_probability <= 1")
    )


def test_calibration_matches_pool_adjacent_violators_reference(
    spark, data_dir, as_on_a_cluster
):
    predictions = load_valid_predictions(data_dir)
    actual = to_pandas(monitoring.calibrate_default_probabilities(spark, data_dir))
    assert (
        len(actual) == (predictions.data_split == "test").sum()
        and actual.calibrated_probability.notna().any()
    )
    for name, model_pdf in actual.groupby("model_name"):
        cv_pdf = predictions[predictions.model_name == name].query(
            "data_split == 'cv' and true_label in (0, 1)"
        )
        counts, pools = (
            cv_pdf.groupby("predicted_probability").true_label.agg(["sum", "count"]),
            [],
        )
        for n_bad, n_rows in counts.to_numpy():
            pools.append(np.array([n_bad, n_rows, 1]))
            while (
                len(pools) > 1
                and pools[-2][0] * pools[-1][1] > pools[-1][0] * pools[-2][1]
            ):
                pools.append(pools.pop() + pools.pop())
        fitted = [
            n_bad / n_rows
            for n_bad, n_rows, n_scores in pools
            for _ in range(int(n_scores))
        ]
        expected = (
            np.interp(model_pdf.predicted_probability, counts.index, fitted)
            if fitted
            else np.nan
        )
        np.testing.assert_allclose(
            model_pdf.calibrated_probability, expected, atol=1e-12
        )


def test_paired_auc_matches_brute_force_pairwise_comparison(
    spark, data_dir, as_on_a_cluster
):
    expected = {}
    for split, split_pdf in (
        load_valid_predictions(data_dir)
        .query("true_label in (0, 1)")
        .groupby("data_split")
    ):
        for (model_a, pdf_a), (model_b, pdf_b) in combinations(
            split_pdf.groupby("model_name"), 2
        ):
            paired = pdf_a.merge(pdf_b, on=["row_index", "true_label"])
            good, bad = (
                paired[paired.true_label == label].filter(like="probability").to_numpy()
                for label in (0, 1)
            )
            concordance = np.sign(bad[:, None] - good) / 2 + 0.5
            stats = np.full(5, np.nan)
            if concordance.size:
                stats[:2] = concordance.mean(axis=(0, 1))
            if min(concordance.shape) > 1:
                diffs = concordance[..., 0] - concordance[..., 1]
                stats[2] = math.sqrt(
                    diffs.mean(1).var(ddof=1) / len(bad)
                    + diffs.mean(0).var(ddof=1) / len(good)
                )
            if stats[2] > 1e-12:
                stats[3] = (stats[0] - stats[1]) / stats[2]
                stats[4] = math.erfc(abs(stats[3]) / math.sqrt(2))
            if len(paired):
                expected[split, model_a, model_b] = [len(good), len(bad), *stats]
    actual = to_pandas(
        monitoring.compare_models_paired(spark, data_dir),
        "data_split",
        "model_a",
        "model_b",
    )
    assert list(actual.index) == list(expected)
    np.testing.assert_allclose(actual, list(expected.values()), atol=1e-9)


def create_paired_scores(spark, target: np.ndarray, **scores: np.ndarray):
    wide_pdf = pd.DataFrame(
        {
            "data_split": "test",
            "row_index": range(len(target)),
            "target": target,
            **scores,
        }
    )
    keys = ["data_split", "row_index", "target"]
    return spark.createDataFrame(
        wide_pdf.melt(keys, var_name="model_name", value_name="score")
    )


def compute_placement_values(target: np.ndarray, score: np.ndarray) -> pd.Series:
    n_other_class_below = (
        pd.Series(score).rank() - pd.Series(score).groupby(target).rank()
    )
    return (n_other_class_below / (1 - target).sum()).where(
        target == 1, 1 - n_other_class_below / target.sum()
    )


@pytest.mark.parametrize(
    "shape",
    [
        pytest.param(lambda raw: raw, id="distinct"),
        pytest.param(lambda raw: 0.5 + raw * 1e-12, id="crowded_with_small_ties"),
        pytest.param(
            lambda raw: np.where(raw < 0.6, (raw - 0.3) * 0, raw),
            id="zeros_of_both_signs",
        ),
    ],
)
def test_paired_auc_is_exact_with_many_scores_per_band(spark, as_on_a_cluster, shape):
    rng = np.random.default_rng(0)
    target = rng.binomial(1, 0.3, 20_000)
    scores_a, scores_b = (
        shape(0.8 * rng.random(len(target)) + shift * target) for shift in (0.2, 0.1)
    )
    actual = paired_auc_tests(
        create_paired_scores(spark, target, a=scores_a, b=scores_b)
    ).first()
    placements_a = compute_placement_values(target, scores_a)
    placements_b = compute_placement_values(target, scores_b)
    diffs = (placements_a - placements_b).groupby(target)
    expected = (
        placements_a[target == 1].mean(),
        placements_b[target == 1].mean(),
        math.sqrt((diffs.var() / diffs.size()).sum()),
    )
    np.testing.assert_allclose(
        [actual.auc_a, actual.auc_b, actual.std_error], expected, rtol=1e-12
    )


@pytest.mark.parametrize(("decimals", "shuffles"), [(12, 3), (1, 1.1)])
def test_paired_auc_shuffles_distinct_scores_twice_and_heavily_tied_scores_once(
    spark, as_on_a_cluster, shuffled_rows, decimals, shuffles
):
    scores_a, scores_b, label_draws = (
        np.random.default_rng(0).random((3, 30_000)).round(decimals)
    )
    scores_df = create_paired_scores(
        spark, (label_draws < 0.3).astype(int), a=scores_a, b=scores_b
    ).coalesce(4)
    assert (
        shuffled_rows(paired_auc_tests(scores_df), "data_split")
        < shuffles * scores_df.count()
    )


def test_paired_auc_handles_empty_input_null_keys_and_duplicates(spark):
    rows = [
        *[("test", 1, 0, "a", 0.1), ("test", 1, 0, "b", 0.6)] * 2,
        *[
            ("test", None, 1, "a", 0.9),
            ("test", None, 1, "b", 0.5),
            ("test", None, 1, "b", 0.7),
        ],
        *[
            ("test", 1, 0, None, 0.3),
            ("test", 2, 1, "a", 0.0),
            ("test", 2, 0, "b", 0.0),
        ],
        *[(None, 1, 0, "a", 0.1), (None, 1, 0, "b", 0.6)],
    ]
    scores_df = spark.createDataFrame(
        rows,
        "data_split string, row_index long, target int, model_name string, score double",
    )
    assert paired_auc_tests(scores_df).collect() == [
        ("test", "a", "b", 1, 2, 1.0, 0.5, None, None, None)
    ]
    assert (
        paired_auc_tests(scores_df.where("model_name = 'a'")).isEmpty()
        and paired_auc_tests(scores_df.limit(0)).isEmpty()
    )


def test_probability_bands_include_upper_edge_and_retain_empty_bands(spark):
    bands = to_pandas(
        probability_bands(outcomes(spark, [0.0, 0.1, 0.2, 1.0], [0, 0, 0, 1]), ["key"]),
        "band",
    )
    assert list(bands.n_rows) == [2, 1, 0, 0, 0, 0, 0, 0, 0, 1] and bands.lift[10] == 4


def test_constant_credit_scores_fall_in_middle_band(spark):
    scores_df = spark.createDataFrame(
        [(500, 0), (500, 1)], "credit_score int, true_label int"
    )
    bands = to_pandas(credit_score_bands(scores_df), "band")
    assert (
        list(bands.n_rows) == [2, 0, 0, 0, 0, 2, 0, 0, 0, 0, 0]
        and bands.roc_auc[0] == 0.5
    )


def test_psi_counts_out_of_range_values_only_in_denominator(spark):
    baseline_df = spark.range(10).selectExpr("double(id) AS x")
    row = compute_feature_psi(
        baseline_df, spark.range(-1, 11).selectExpr("double(id) AS x"), ["x"]
    ).first()
    assert row.psi == pytest.approx(10 * (1 / 12 - 1 / 10) * np.log(10 / 12))


def test_approx_metrics_are_within_tolerance_on_logged_predictions(spark, data_dir):
    keys = ["model_name", "data_split"]
    approx = to_pandas(monitoring.approx_auc_ks(spark, data_dir), *keys)
    exact = (
        run_sql(monitoring_sql.MODEL_LEADERBOARD, data_dir)
        .to_pandas()
        .set_index(keys)
        .sort_index()
    )
    assert approx.n_rows.equals(exact.n_rows)
    np.testing.assert_allclose(
        approx[["roc_auc", "ks_statistic"]],
        exact[["roc_auc", "ks_statistic"]],
        atol=0.001,
    )


def test_approx_metrics_are_within_tolerance_for_clustered_or_tied_scores(spark):
    df = spark.range(600_000, numPartitions=24).selectExpr(
        "id % 3 AS key", "int(id % 7 = 0) AS target", "rand(1) + 0.3 * target AS raw"
    )
    df = df.selectExpr(
        "*",
        "array(0.5 + raw * 1e-12, round(raw / 2, 1), pow(raw / 2, 40))[key] AS score",
    )
    approx, exact = (
        to_pandas(metrics_fn(df, ["key"]), "key")
        for metrics_fn in (sketched_ranking_metrics, ranking_metrics)
    )
    np.testing.assert_allclose(
        approx[["roc_auc", "ks_statistic"]],
        exact[["roc_auc", "ks_statistic"]],
        atol=0.001,
    )


def test_stored_band_report_is_rounded_to_four_decimals(spark, sample_dir, tmp_path):
    keys = "model_name", "data_split", "band"
    exact = to_pandas(
        monitoring.probability_bands_lift(spark, sample_dir, str(tmp_path)), *keys
    ).avg_probability.dropna()
    stored = to_pandas(
        Store(spark, str(tmp_path)).read("probability_bands"), *keys
    ).avg_probability.dropna()
    assert stored.equals(stored.round(4))
    np.testing.assert_allclose(stored, exact, atol=5e-5)
