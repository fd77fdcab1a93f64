"""Tests for train/test splits, preprocessor persistence and resampling strategies."""

import logging
import math

import numpy as np
import pandas as pd
import pytest

from scoreloom.operators.preparation.resampling import STRATEGIES, Resampler
from scoreloom.operators.preparation.splits import (
    compute_split_sizes,
    undersample,
    with_split,
)
from scoreloom.operators.preparation.transforms import Preparation
from scoreloom.operators.profiling.cleaning import (
    quality_report,
    screen_feature_quality,
)
from scoreloom.plans import preparation
from scoreloom.sources.store import Store
from scoreloom.sources.tables import read_table
from tests.support import (
    FEATURES,
    assert_same_rows,
    to_pandas,
    load,
    brute_force_knn,
    load_preprocessed,
    save,
)


def create_collinear_points(spark, good_values: list[float], bad_values: list[float]):
    labelled = [(0, value) for value in good_values] + [
        (1, value) for value in bad_values
    ]
    rows = [
        (row_id, target, [float(value)])
        for row_id, (target, value) in enumerate(labelled)
    ]
    return spark.createDataFrame(
        rows, "row_id long, target int, features array<double>"
    )


@pytest.mark.parametrize(
    ("good", "bad", "test"),
    [(1034, 228, (207, 46)), (5, 5, (1, 1)), (1, 1, (0, 1)), (0, 0, (0, 0))],
)
def test_split_rounds_up_test_size_and_preserves_class_proportions(good, bad, test):
    assert tuple(compute_split_sizes({0: good, 1: bad})[1].values()) == test


def test_split_is_stratified_random_and_independent_of_partitioning(spark, data_dir):
    split_df = preparation.stratified_split(spark, data_dir)
    result = to_pandas(split_df)
    test = result[result.data_split == "test"]
    expected_size = math.ceil(len(result) / 5)
    assert (len(test), test.target.sum()) == (
        expected_size,
        math.floor(expected_size * result.target.mean() + 0.5),
    )
    assert (
        test.fold.isna().all()
        and 0.35 < result.row_id.rank(pct=True)[test.index].mean() < 0.65
    )
    fold_counts = pd.crosstab(result.target, result.fold)
    assert (
        list(fold_counts.columns) == [1, 2, 3, 4, 5]
        and (fold_counts.max(axis=1) - fold_counts.min(axis=1) <= 1).all()
    )
    assert_same_rows(
        with_split(split_df.select("row_id", "target").repartition(7)), split_df
    )


def test_unstratified_split_has_expected_sizes_and_avoids_shuffle(spark, capsys):
    split_df = with_split(
        spark.range(1003).selectExpr("id AS row_id"),
        test_share=0.3,
        folds=4,
        stratify=False,
    )
    assert dict(split_df.groupBy("fold").count().collect()) == {
        None: 301,
        1: 176,
        2: 176,
        3: 175,
        4: 175,
    }
    split_df.explain()
    assert "Exchange" not in capsys.readouterr().out


def test_undersampling_preserves_minority_class_and_row_values(spark, data_dir):
    source = load(data_dir, "model_train").set_index("row_id")
    sampled = to_pandas(preparation.random_undersample(spark, data_dir), "row_id")
    assert (
        sampled.index.is_unique
        and list(sampled.target.value_counts()) == [source.target.sum()] * 2
    )
    pd.testing.assert_frame_equal(sampled, source.loc[sampled.index, sampled.columns])


def test_undersampling_single_class_keeps_all_rows(spark):
    assert undersample(create_collinear_points(spark, [1, 2, 3], [])).count() == 3


def test_loaded_preprocessor_reproduces_scaled_features(spark, odd_dir, tmp_path):
    expected = to_pandas(
        preparation.robust_scaling(spark, odd_dir, str(tmp_path)).where(
            "data_split = 'test'"
        ),
        "row_id",
    )
    actual = Preparation.load(Store(spark, str(tmp_path))).points(
        read_table(spark, odd_dir, "model_test")
    )
    np.testing.assert_array_equal(
        np.stack(to_pandas(actual, "row_id").features), expected[FEATURES]
    )


def test_vif_matches_least_squares_regression_on_other_features(spark, data_dir):
    actual = to_pandas(
        preparation.variance_inflation_factors(spark, data_dir), "var_name"
    )
    train = load_preprocessed(data_dir, scaled=True)[FEATURES]
    non_constant = train.loc[:, train.nunique() > 1]
    assert set(actual.index) == set(FEATURES) and set(actual.vif.dropna().index) == set(
        non_constant
    )
    for name, values in non_constant.items():
        regressors = non_constant.drop(columns=name)
        residual_variance = (
            (values - regressors @ np.linalg.lstsq(regressors, values, 1e-9)[0]) ** 2
        ).mean()
        assert (1 - actual.r_squared[name], 1 / actual.vif[name]) == pytest.approx(
            (residual_variance,) * 2, abs=1e-7
        )
        assert actual.is_collinear[name] == (residual_variance < 0.1)


def test_missing_feature_column_is_logged_and_excluded(
    spark, odd_dir, tmp_path, caplog
):
    train = load(odd_dir, "model_train").drop(columns="txn_count_7d")
    source_dir = save(
        tmp_path, model_train=train, model_test=load(odd_dir, "model_test")
    )
    with caplog.at_level(logging.WARNING):
        assert (
            "txn_count_7d"
            not in preparation.median_imputation(spark, source_dir).columns
        )
    assert "txn_count_7d" in caplog.text


def test_unknown_scaling_method_falls_back_to_standard(spark, caplog):
    with caplog.at_level(logging.WARNING):
        preprocessor = Preparation(["x"]).with_scaling(
            create_collinear_points(spark, [1], [5]), "sideways"
        )
    assert (preprocessor.centres, preprocessor.scales) == (
        [3.0],
        [2.0],
    ) and "sideways" in caplog.text


def test_quality_check_writes_both_splits_without_constant_columns_or_infinities(
    spark, odd_dir, tmp_path
):
    preparation.train_test_quality_check(spark, odd_dir, str(tmp_path))
    for split in ("train", "test"):
        stored = to_pandas(Store(spark, str(tmp_path)).read(f"checked_{split}"))
        assert "currency_code" not in stored and "review_flag" in stored
        assert len(stored) == len(load(odd_dir, f"model_{split}"))
        assert not np.isinf(stored.select_dtypes(float)).any(axis=None)


def test_feature_screening_matches_full_quality_report(spark, data_dir, many_scans):
    datasets = [
        read_table(spark, data_dir, name) for name in ("model_train", "model_test")
    ]
    actual = screen_feature_quality(*datasets)
    assert_same_rows(actual, quality_report(*datasets).select(actual.columns))


def validate_synthetic_rows(resampled: pd.DataFrame, data_dir: str) -> pd.DataFrame:
    """Validate and return the synthetic rows.

    Synthetic rows must be interpolated between minority-class neighbours, and the original rows must be unchanged.
    """
    train = load_preprocessed(data_dir).set_index("row_id")
    originals = resampled[resampled.row_id.notna()].sort_values("row_id")
    synthetic = resampled[resampled.row_id.isna()]
    assert list(originals.row_id) == list(train.index) and originals.gap.isna().all()
    np.testing.assert_allclose(
        originals[[*FEATURES, "target"]], train[[*FEATURES, "target"]]
    )
    minority = train.loc[train.target == 1, FEATURES]
    neighbour_ids = dict(
        zip(
            minority.index,
            minority.index.to_numpy()[brute_force_knn(minority.to_numpy(), 5)[0]],
        )
    )
    ranks = [
        list(neighbour_ids[row.seed_row_id]).index(row.partner_row_id)
        for row in synthetic.itertuples()
    ]
    assert np.bincount(ranks, minlength=5).min() > 0.1 * len(ranks)
    assert (
        synthetic.gap.between(0, 1).all()
        and 0.4 < synthetic.gap.mean() < 0.6
        and (synthetic.target == 1).all()
    )
    seeds = minority.loc[synthetic.seed_row_id].to_numpy()
    neighbours = minority.loc[synthetic.partner_row_id].to_numpy()
    np.testing.assert_allclose(
        synthetic[FEATURES],
        seeds + synthetic[["gap"]].to_numpy() * (neighbours - seeds),
    )
    return synthetic


def count_majority_neighbours(data_dir: str, k: int) -> pd.Series:
    train = load_preprocessed(data_dir).set_index("row_id")
    counts = (
        train.target.to_numpy()[brute_force_knn(train[FEATURES].to_numpy(), k)[0]] == 0
    ).sum(axis=1)
    return pd.Series(counts, train.index)[train.target == 1]


def test_smote_balances_classes(spark, data_dir):
    resampled = to_pandas(preparation.smote_oversample(spark, data_dir))
    synthetic = validate_synthetic_rows(resampled, data_dir)
    assert resampled.target.mean() == 0.5
    assert synthetic.seed_row_id.nunique() > 0.7 * (
        resampled.target.sum() - len(synthetic)
    )


def test_adasyn_generates_samples_in_proportion_to_hardness(spark, data_dir):
    resampled = to_pandas(preparation.adasyn_oversample(spark, data_dir))
    hardness = count_majority_neighbours(data_dir, 5)
    samples_per_seed = validate_synthetic_rows(
        resampled, data_dir
    ).seed_row_id.value_counts()
    assert (
        resampled.set_index("row_id").hardness.dropna().to_dict() == hardness.to_dict()
    )
    expected_counts = np.rint(
        (resampled.row_id.count() - 2 * len(hardness)) * hardness / hardness.sum()
    )
    assert samples_per_seed.to_dict() == expected_counts[expected_counts > 0].to_dict()


def test_borderline_smote_oversamples_only_borderline_rows(spark, data_dir):
    resampled = to_pandas(preparation.borderline_smote_oversample(spark, data_dir))
    is_borderline = count_majority_neighbours(data_dir, 10).between(5, 9)
    assert (
        resampled.set_index("row_id").in_danger.dropna().to_dict()
        == is_borderline.to_dict()
    )
    assert (
        is_borderline[validate_synthetic_rows(resampled, data_dir).seed_row_id].all()
        and resampled.target.mean() == 0.5
    )


def links(df: pd.DataFrame) -> tuple:
    nearest_idx, distance = (
        values[:, 0] for values in brute_force_knn(df[FEATURES].to_numpy(), 1)
    )
    target = df.target.to_numpy()
    return (
        nearest_idx,
        distance,
        (nearest_idx[nearest_idx] == np.arange(len(df)))
        & (target[nearest_idx] != target),
    )


def test_tomek_cleaning_removes_majority_sample_of_each_link(spark, data_dir, tmp_path):
    train = load_preprocessed(data_dir)
    actual = to_pandas(
        preparation.tomek_link_cleaning(spark, data_dir, str(tmp_path)), "row_id"
    )
    nearest_idx, distance, in_link = links(train)
    assert list(actual.nearest_row_id) == list(train.row_id[nearest_idx]) and list(
        actual.in_link
    ) == list(in_link)
    assert list(actual.kept) == list(~in_link | (train.target == 1))
    np.testing.assert_allclose(actual.distance, distance)
    assert to_pandas(
        Store(spark, str(tmp_path)).read("resampled_train"), "row_id"
    ).index.equals(actual.index[actual.kept])


def test_smote_enn_keeps_rows_whose_label_matches_all_neighbours(spark, data_dir):
    resampled = to_pandas(preparation.smote_enn_resample(spark, data_dir), "sample_id")
    validate_synthetic_rows(resampled, data_dir)
    target = resampled.target.to_numpy()
    labels_match = (
        target[brute_force_knn(resampled[FEATURES].to_numpy(), 3)[0]] == target[:, None]
    ).all(axis=1)
    assert resampled.index.is_unique and list(resampled.kept) == list(labels_match)


def test_smote_tomek_removes_both_samples_of_each_link(spark, data_dir):
    resampled = to_pandas(
        preparation.smote_tomek_resample(spark, data_dir), "sample_id"
    )
    assert resampled.index.is_unique and list(resampled.kept) == list(
        ~links(resampled)[2]
    )


def test_resampling_does_not_depend_on_partitioning(spark):
    points = create_collinear_points(
        spark, list(range(0, 200, 2)), list(range(41, 70, 3))
    )
    first, second = (
        Resampler(df).training_points("smote")
        for df in (points.coalesce(1), points.repartition(5))
    )
    assert_same_rows(first, second, tolerance=0)


def test_sample_ids_are_unique_with_row_ids_near_int64_max(spark):
    points = create_collinear_points(spark, list(range(40)), list(range(8)))
    large_id_points = points.selectExpr(
        f"{2**63 - 1} - row_id AS row_id", "target", "features"
    )
    assert (
        to_pandas(Resampler(large_id_points).training_points("smote")).row_id.nunique()
        == 80
    )


def test_smote_handles_extreme_class_imbalance(spark):
    points = spark.range(30_006).selectExpr(
        "id AS row_id", "int(id >= 6) AS target", "array(double(id)) AS features"
    )
    synthetic = to_pandas(Resampler(points).smote().where("row_id IS NULL"))
    assert (
        len(synthetic) == 29_994
        and not synthetic.target.any()
        and synthetic.gap.is_unique
    )


@pytest.mark.parametrize(
    ("good", "bad"),
    [(range(20), range(5)), (range(7), range(7)), (range(9), []), ([1], [])],
)
def test_resampling_adds_no_rows_for_balanced_classes_or_too_few_minority_rows(
    spark, good, bad
):
    resampler = Resampler(create_collinear_points(spark, good, bad))
    for resampled in (
        resampler.smote(),
        resampler.adasyn(),
        resampler.borderline(),
        resampler.tomek(),
    ):
        assert resampled.count() == len(good) + len(bad)


def test_adasyn_and_borderline_smote_add_no_rows_for_well_separated_classes(spark):
    resampler = Resampler(
        create_collinear_points(spark, list(range(30)), list(range(500, 512)))
    )
    assert resampler.adasyn().count() == resampler.borderline().count() == 42


def test_resampler_skips_unknown_strategy_and_propagates_errors(
    spark, caplog, monkeypatch
):
    resampler = Resampler(create_collinear_points(spark, [1, 2, 3], [4]))
    monkeypatch.setattr(resampler, "tomek", lambda: 1 / 0)
    with caplog.at_level(logging.WARNING):
        assert (
            "guesswork" not in STRATEGIES
            and resampler.training_points("guesswork") is resampler.points
        )
    assert "guesswork" in caplog.text
    with pytest.raises(ZeroDivisionError):
        resampler.training_points("tomek")
