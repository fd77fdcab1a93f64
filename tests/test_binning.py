"""Tests for binning, weight of evidence (WoE), feature selection and scorecard development."""

import logging
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from scoreloom.operators.binning import cuts, edges
from scoreloom.operators.binning.encoding import BinLookup
from scoreloom.operators.binning.rules import BinningSettings, Rule
from scoreloom.operators.binning.scorecard import PointScale, Scorecard, points_table
from scoreloom.operators.binning.selection import rate_variables, selected_bins
from scoreloom.operators.binning.woe import bin_all_variables, fit_binning
from scoreloom.operators.core import tallies
from scoreloom.operators.core.long_form import double_columns
from scoreloom.plans import binning, binning_sql, scorecards
from scoreloom.sources.store import Store
from scoreloom.sources.tables import declared_schema, read_table
from tests.support import (
    assert_same_rows,
    auc,
    to_pandas,
    load,
    fit_reference_logistic,
    run_sql,
    save,
)


def assign_bins(values: np.ndarray, bin_edges) -> np.ndarray:
    return np.maximum(np.searchsorted(bin_edges, values), 1)


def gini_decrease(values: np.ndarray, target: np.ndarray, bin_edges) -> float:
    def impurity(labels) -> float:
        return 2 * labels.sum() * (1 - labels.mean())

    return (
        impurity(target)
        - pd.Series(target)
        .groupby(assign_bins(values, bin_edges))
        .apply(impurity)
        .sum()
    )


# (good, bad) counts per bin, with the expected information value (IV) and quality score.
@pytest.mark.parametrize(
    ("counts", "trend", "iv", "quality"),
    [
        (
            [
                (397, 96),
                (52, 20),
                (114, 24),
                (50, 3),
                (43, 7),
                (40, 10),
                (48, 4),
                (83, 18),
            ],
            None,
            0.128089187685,
            0.32,
        ),
        (
            [(118, 20), (390, 91), (36, 24), (118, 17), (86, 7), (79, 23)],
            "ascending",
            0.033446106490,
            0.5,
        ),
        ([(79, 19), (138, 89), (204, 44), (406, 30)], None, 0.703132924083, 0.5),
        ([(825, 104), (2, 78)], "ascending", 2.39e-9, 0.25),
    ],
)
def test_iv_and_quality_match_reference_values(spark, counts, trend, iv, quality):
    rows = [
        (i + 0.5, target)
        for i, sizes in enumerate(counts)
        for target in (0, 1)
        for _ in range(sizes[target])
    ]
    settings = BinningSettings(
        {"x": Rule(monotonic_trend=trend, user_splits=tuple(range(len(counts) + 1)))}
    )
    fitted = fit_binning(
        spark.createDataFrame(rows, "x double, target int"), ["x"], [], settings
    )
    assert list(to_pandas(fitted.bins, "bin_no").label[:2]) == [
        "(-0.001, 1.0]",
        "(1.0, 2.0]",
    ]
    iv_row = rate_variables(fitted).first()
    assert (iv_row.iv, iv_row.quality_score) == pytest.approx((iv, quality), abs=1e-11)
    assert iv_row.selected == (iv > 0.02)


def test_iv_table_matches_reference_binnings(spark):
    expected = pd.read_csv(
        Path(__file__).with_name("known_binnings.csv"), index_col="variable"
    ).replace({np.nan: None})
    columns, rules = {}, {}
    for name, row in expected.iterrows():
        good, bad = (
            np.array(counts.split(), int)
            for counts in (row.good_per_bin, row.bad_per_bin)
        )
        columns[name] = np.repeat(
            np.tile(np.arange(len(good)) + 0.5, 2), np.append(good, bad)
        )
        rules[name] = Rule(
            monotonic_trend=row.trend, user_splits=tuple(range(len(good) + 1))
        )
    pdf = pd.DataFrame(columns | {"target": np.repeat([0, 1], [good.sum(), bad.sum()])})
    iv_table = to_pandas(
        rate_variables(
            bin_all_variables(spark.createDataFrame(pdf), BinningSettings(rules))
        ),
        "var_name",
    )
    np.testing.assert_allclose(
        iv_table.loc[expected.index, ["iv", "quality_score"]],
        expected[["iv", "quality"]],
        atol=1e-9,
    )
    assert len(expected) == 90 and list(iv_table.selected[expected.index]) == list(
        expected.selected
    )


def test_quality_score_uses_configured_min_bin_share(spark):
    df = spark.range(100).selectExpr("double(id) AS x", "int(id % 3 = 0) AS target")
    settings = BinningSettings(
        {"x": Rule(user_splits=(0, 2.5, 50, 99))}, min_bin_share=0.02
    )
    assert rate_variables(bin_all_variables(df, settings)).select(
        "bins", "quality_score"
    ).first() == (3, 0.5)


def test_binning_uses_declared_dtype_over_column_type(spark):
    df = spark.range(200).selectExpr(
        "id % 4 AS whole", "int(id % 4 = 1 AND id < 60 OR id % 5 = 0) AS target"
    )
    df = df.selectExpr(
        "*",
        "double(whole) AS real",
        "whole AS code",
        "real AS real_code",
        "string(whole) AS word",
    )
    settings = BinningSettings({"word": Rule(dtype="numerical")}).with_categorical(
        ["code", "real_code"]
    )
    fitted = bin_all_variables(df, settings)
    iv_table = to_pandas(rate_variables(fitted), "var_name")
    bins = to_pandas(fitted.bins, "var_name", "bin_no")
    assert (
        iv_table.iv["whole"] == iv_table.iv["real"] > 0.02
        and "declared numerical" in iv_table.failure_reason["word"]
    )
    assert (
        list(bins.category["code"])
        == list(bins.category["real_code"])
        == ["0", "1", "2", "3"]
    )
    encoded = to_pandas(BinLookup(selected_bins(fitted)).with_woe_columns(df))
    assert (
        list(encoded.code_woe)
        == list(encoded.real_code_woe)
        == list(bins.woe["code"][encoded.whole + 1])
    )


@pytest.mark.parametrize("searched_cells", [0, 10**6])
def test_histogram_refinement_and_sorting_produce_same_bins(
    spark, odd_dir, monkeypatch, searched_cells
):
    borrowers_df = read_table(spark, odd_dir, "borrower_features")
    columns = double_columns(borrowers_df)
    settings = BinningSettings(
        {name: Rule(max_bins=2 + i % 7) for i, name in enumerate(columns)}
    )
    expected = edges.resolve_bins(borrowers_df, columns, settings)
    monkeypatch.setattr(tallies, "NEW_CELLS_PER_SCAN", 1)
    monkeypatch.setattr(cuts, "MAX_SEARCHED_CELLS", searched_cells)
    assert edges.resolve_bins(borrowers_df, columns, settings) == expected


def test_sort_based_edges_match_supervised_bins_on_edge_cases(
    spark, odd_dir, as_on_a_cluster
):
    borrowers_df = read_table(spark, odd_dir, "borrower_features")
    settings = BinningSettings()
    columns = double_columns(borrowers_df)
    expected = {
        name: bins.edges
        for name, bins in edges.supervised_bins(borrowers_df, columns, settings).items()
    }
    assert (
        cuts.edges_by_sorting(
            borrowers_df, columns, [8] * len(columns), settings.min_bin_share
        )
        == expected
    )


def test_tied_gains_select_lowest_split_point(spark):
    df = spark.createDataFrame(
        [(float(i // 10), int(i // 10 == 1)) for i in range(30)], "x double, target int"
    )
    actual = edges.supervised_bins(df, ["x"], BinningSettings({"x": Rule(max_bins=2)}))
    assert actual["x"].edges == [0.0, 0.5, 2.0]


def test_approx_edges_are_exact_for_low_cardinality_columns(
    spark, data_dir, many_scans
):
    actual = to_pandas(binning.approx_tree_bin_edges(spark, data_dir))
    pdf = load(data_dir, "borrower_features")
    exact = (
        run_sql(binning_sql.TREE_BIN_EDGES, data_dir)
        .to_pandas()
        .sort_values("edge_no")
        .groupby("var_name")
        .edge
    )
    assert set(actual.var_name) == set(exact.groups)
    for row in actual.itertuples():
        finite_pdf = pdf[np.isfinite(pdf[row.var_name])]
        np.testing.assert_allclose(row.edges, exact.get_group(row.var_name), rtol=1e-15)
        expected_gain = gini_decrease(
            finite_pdf[row.var_name].to_numpy(), finite_pdf.target.to_numpy(), row.edges
        )
        assert (row.n_rows, row.gini_decrease) == (
            len(finite_pdf),
            pytest.approx(expected_gain, abs=1e-9),
        )


def test_supervised_bins_are_exact_by_default_and_retain_most_gain_with_tolerance(
    spark, monkeypatch
):
    rng, n_rows = np.random.default_rng(3), 300_000
    target = (rng.random(n_rows) < 0.2).astype(np.int32)
    signal = rng.normal(0.4 * target)
    features = {
        "tails": np.exp(6 * signal),
        "crowded": 1e9 + signal,
        "zeros": signal.clip(0),
        "noise": rng.random(n_rows),
    }
    df = spark.createDataFrame(pd.DataFrame(features).assign(target=target))
    columns = list(features)
    exact = edges.supervised_bins(df, columns, BinningSettings())
    for name, values in features.items():
        distinct, inverse = np.unique(values, return_inverse=True)
        histogram = tallies.Tally(
            distinct,
            distinct,
            np.bincount(inverse),
            np.bincount(inverse, target).astype(int),
        )
        assert (
            exact[name].edges
            == cuts.best_edges(histogram, 8, BinningSettings().min_bin_share).answer
        )
    for name, bins in edges.supervised_bins(
        df, columns, BinningSettings(), edges.GAIN_TOLERANCE
    ).items():
        values = features[name]
        assert bins.gini_decrease >= 0.95 * exact[name].gini_decrease
        assert bins.gini_decrease == pytest.approx(
            gini_decrease(values, target, bins.edges)
        )
        assert np.bincount(assign_bins(values, bins.edges))[1:].min() >= n_rows // 20


def test_approx_quantile_woe_has_exact_counts_and_near_equal_frequency_bins(
    spark, data_dir, many_scans
):
    pdf = load(data_dir, "borrower_features")
    rules = load(data_dir, "binning_rules").set_index("var_name")
    bins_by_variable = (
        to_pandas(binning.approx_quantile_woe(spark, data_dir))
        .sort_values("bin_no")
        .groupby("var_name")
    )
    float_pdf = pdf.select_dtypes(float)
    assert set(bins_by_variable.groups) == set(
        float_pdf.columns[float_pdf.where(np.isfinite(float_pdf)).nunique() > 1]
    )
    for name, bins in bins_by_variable:
        finite_pdf, bin_edges = pdf[np.isfinite(pdf[name])], np.array(
            [bins.lower_edge.iloc[0], *bins.upper_edge]
        )
        values, max_bins = finite_pdf[name].to_numpy(), rules.max_bins.get(name, 8)
        for label, counts in ((0, bins.good), (1, bins.bad)):
            assert list(counts) == list(
                np.bincount(
                    assign_bins(values, bin_edges),
                    finite_pdf.target == label,
                    len(bin_edges),
                )[1:]
            )
        left_ranks, right_ranks = (
            np.searchsorted(np.sort(values), bin_edges, side)
            for side in ("left", "right")
        )
        rank_tolerance = 0.001 * len(values) + 1
        for rank in np.arange(1, max_bins) / max_bins * len(values):
            assert (
                (left_ranks <= rank + rank_tolerance)
                & (right_ranks >= rank - rank_tolerance)
            ).any()
        good, bad = (counts / (counts.sum() + 1e-6) for counts in (bins.good, bins.bad))
        np.testing.assert_allclose(
            bins.iv_component, (good - bad) * np.log((good + 1e-6) / (bad + 1e-6))
        )


def test_shortlist_selects_highest_iv_non_redundant_features(spark, data_dir):
    actual = to_pandas(binning.shortlist_features(spark, data_dir), "iv_rank")
    iv_table = (
        run_sql(binning_sql.IV_SELECTION_TABLE, data_dir)
        .to_pandas()
        .query("selected and dtype == 'numerical'")
    )
    iv_table = iv_table[~iv_table.var_name.str.match("loan_(repa|shortfall)")]
    assert list(actual.var_name) == list(
        iv_table.assign(iv=-iv_table.iv.round(9))
        .sort_values(["iv", "var_name"])
        .var_name
    )
    correlation = (
        load(data_dir, "borrower_features")[actual.var_name]
        .replace([np.inf, -np.inf], np.nan)
        .corr()
        .abs()
    )
    shortlist = []
    for row in actual.itertuples():
        correlated = [
            name for name in shortlist if correlation.at[name, row.var_name] >= 0.95
        ]
        expected = (
            ("redundant", correlated[0])
            if correlated
            else ("kept" if len(shortlist) < 20 else "over_limit", None)
        )
        assert (row.verdict, row.redundant_with) == expected
        shortlist += [row.var_name] * (row.verdict == "kept")


def test_failed_variables_are_stored_with_failure_reason(spark, odd_dir, tmp_path):
    binning.iv_selection_table(spark, odd_dir, str(tmp_path))
    stored = to_pandas(Store(spark, str(tmp_path)).read("iv_table"), "var_name")
    assert stored.failed.equals(stored.failure_reason.notna())
    assert stored.failure_reason["signed_zeros"] == "it has a single value or edge"


def test_saved_bins_reproduce_woe_encoding(spark, odd_dir, tmp_path):
    binning.woe_encode_train_test(spark, odd_dir, str(tmp_path))
    store = Store(spark, str(tmp_path))
    reencoded_df = BinLookup(store.read("fitted_bins")).with_woe_columns(
        read_table(spark, odd_dir, "model_test")
    )
    assert_same_rows(reencoded_df, store.read("encoded_test"))


@pytest.mark.parametrize(
    "settings",
    [{"min_iv": 0.9}, {"min_bin_share": 1}, {"rules": {"x": Rule(max_bins=1)}}],
)
def test_invalid_settings_raise_value_error(settings):
    with pytest.raises(ValueError):
        BinningSettings(**settings)


def test_unknown_monotonic_trend_logs_warning(caplog):
    with caplog.at_level(logging.WARNING):
        BinningSettings({"x": Rule(monotonic_trend="peak")})
    assert "peak" in caplog.text


def test_points_are_rounded_half_to_even(spark):
    rows = [(bin_id, "x", 0.0, 1.0, None, bin_id - 0.5) for bin_id in (1, 2, 3)]
    bins_df = spark.createDataFrame(rows, declared_schema("scorecard_bins"))
    weights_df = spark.createDataFrame(
        [("x", 1.0)], declared_schema("scorecard_weights")
    )
    points_df = points_table(
        bins_df, weights_df, PointScale(points_to_double=math.log(2))
    )
    assert list(to_pandas(points_df, "bin_id").points) == [0, 2, 2]


def test_scorecard_matches_reference_fit_and_reproduces_scores_after_reload(
    spark, data_dir, tmp_path
):
    scorecard = to_pandas(
        scorecards.build_woe_scorecard(spark, data_dir, str(tmp_path))
    )
    encoded = (
        run_sql(binning_sql.WOE_ENCODE_TRAIN_TEST, data_dir)
        .to_pandas()
        .query("data_split == 'train'")
    )
    design = encoded.pivot(index=["row_id", "target"], columns="var_name", values="woe")
    reference_coefs = fit_reference_logistic(
        design.to_numpy(), design.index.get_level_values("target"), l2=1
    )
    coef_by_variable = dict(zip(["Base Score", *design], reference_coefs))
    np.testing.assert_allclose(
        scorecard.coefficient, scorecard.var_name.map(coef_by_variable), atol=1e-6
    )
    factor = 20 / math.log(2)
    is_base = scorecard.var_name == "Base Score"
    expected = np.rint(
        factor * scorecard.coefficient * scorecard.woe.fillna(1)
        + is_base * (600 - factor * math.log(20))
    )
    assert list(scorecard.points) == list(expected) and list(
        scorecard.bin_label[is_base]
    ) == ["N/A"]

    store = Store(spark, str(tmp_path))
    scores = to_pandas(store.read("test_scores"), "row_id")
    rescored_df = Scorecard(store.read("scorecard")).score(
        read_table(spark, data_dir, "model_test")
    )
    assert scores.credit_score.equals(to_pandas(rescored_df, "row_id").credit_score)
    overall = to_pandas(store.read("score_bands"), "band").loc[0]
    assert overall.roc_auc == pytest.approx(auc(scores.true_label, scores.credit_score))


def test_single_class_training_data_yields_empty_scorecard(spark, odd_dir, tmp_path):
    tables = {name: load(odd_dir, name) for name in ("model_test", "binning_rules")}
    input_dir = save(
        tmp_path,
        model_train=load(odd_dir, "model_train").query("target == 0"),
        **tables,
    )
    assert scorecards.build_woe_scorecard(spark, input_dir).isEmpty()


def test_holdout_rows_are_counted_in_training_bins(spark, data_dir):
    actual = to_pandas(binning.validate_bins_on_holdout(spark, data_dir))
    test_pdf = load(data_dir, "model_test")
    train_pdf = load(data_dir, "model_train")
    assert set(actual.var_name) == set(train_pdf.columns) - {
        "row_id",
        "customer_id",
        "target",
    }
    assert set(actual.var_name[actual.dtype == "categorical"]) == {
        "currency_code",
        "loan_type",
    }
    unbinned = actual[actual.woe.isna()]
    assert set(unbinned.bin_label) <= {"N/A"} and unbinned.iloc[:, 3:].isna().all(
        axis=None
    )
    train_subquery = "(SELECT *, NULL AS merchant_id FROM model_train)"
    reference_sql = binning_sql.NUMERIC_WOE_TABLES.replace(
        "borrower_features", train_subquery
    )
    train_bins = (
        run_sql(reference_sql, data_dir).to_pandas().set_index(["var_name", "bin_no"])
    )
    for name, bins in actual[
        actual.woe.notna() & (actual.var_name != "review_flag")
    ].groupby("var_name"):
        for row in bins.itertuples():
            in_bin = test_pdf[name].convert_dtypes().astype(str) == row.bin_label
            if row.dtype == "numerical":
                train_bin = train_bins.loc[name, int(row.bin_label)]
                in_bin = test_pdf[name].between(
                    train_bin.lower_edge,
                    train_bin.upper_edge,
                    "both" if row.bin_label == "1" else "right",
                )
                assert (row.train_rows, row.woe) == pytest.approx(
                    (train_bin.total, train_bin.woe)
                )
            assert (row.test_rows, row.test_bad) == (
                in_bin.sum(),
                test_pdf.target[in_bin].sum(),
            )
        good, bad = (
            counts / (counts.sum() + 1e-6)
            for counts in (bins.test_rows - bins.test_bad, bins.test_bad)
        )
        np.testing.assert_allclose(bins.test_iv, (good - bad) @ bins.woe, atol=1e-12)
        assert set(bins.test_unmatched) == {len(test_pdf) - bins.test_rows.sum()}
