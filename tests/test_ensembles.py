"""Tests for random forests and gradient-boosted trees on large training sets. All data is synthetic."""

from dataclasses import replace

import numpy as np
import pytest

from scoreloom.operators.models import ensembles, trees
from scoreloom.operators.models.families import MODEL_FAMILIES
from scoreloom.operators.models.training_set import TrainingSet
from scoreloom.sources.store import Store
from tests.support import to_pandas, load


@pytest.fixture(scope="module")
def large(spark):
    """Build a large training set with low-cardinality features, so Spark ML's sampling finds the same thresholds."""
    feature_exprs = [
        f"double(pmod(xxhash64(id, '{name}'), 12)) AS {name}" for name in "xyz"
    ]
    raw_df = spark.range(110_000).selectExpr(
        "id AS row_id", *feature_exprs, "pmod(xxhash64(id), 150) AS noise"
    )
    train_df = raw_df.selectExpr(
        "row_id",
        "int(x * y + 3 * z + noise > 140) AS target",
        "array(x, y, z) AS features",
    )
    return TrainingSet.of(train_df, width=3, folds=2)


@pytest.mark.parametrize("name", ["random_forest", "gradient_boosting"])
def test_large_folds_are_binned_in_one_scan_and_match_separate_fits(
    large, monkeypatch, name
):
    family = MODEL_FAMILIES[name]
    scans = []
    original_blocks = ensembles._blocks
    monkeypatch.setattr(
        ensembles,
        "_blocks",
        lambda training, by_fold: scans.append([*by_fold])
        or original_blocks(training, by_fold),
    )
    param_grid = [
        family.complete({"trees": n_trees, "max_depth": 2}) for n_trees in (2, 3)
    ]
    actual = to_pandas(
        family.held_out_scores(large, param_grid).where("setting_no = 0 AND fold = 2"),
        "row_id",
    )
    assert scans == [[1, 2]]
    expected = to_pandas(
        family.fit(large.without(2), param_grid[0]).score(large.fold(2)), "row_id"
    )
    np.testing.assert_allclose(actual.score, expected.score, atol=1e-12)


def test_large_boosting_matches_spark_ml_without_subsampling(large, monkeypatch):
    params = {"trees": 4, "max_depth": 3, "subsample": 1.0}
    monkeypatch.setattr(ensembles, "_TREES_PER_CHECKPOINT", 2)
    actual = MODEL_FAMILIES["gradient_boosting"].fit(large, params)
    monkeypatch.setattr(trees, "MIN_ROWS_FOR_BLOCKS", 10**9)
    expected = MODEL_FAMILIES["gradient_boosting"].fit(large, params)
    assert (type(actual), type(expected)) == (trees.NodeModel, trees.TreeModel)
    scores = [
        to_pandas(model.score(large.rows), "row_id").score
        for model in (actual, expected)
    ]
    np.testing.assert_allclose(*scores, atol=1e-7)
    np.testing.assert_allclose(actual.importances(), expected.importances(), atol=1e-7)


def test_large_forest_selects_optimal_splits_on_weighted_bootstrap(large):
    nodes = (
        MODEL_FAMILIES["random_forest"]
        .fit(large, {"trees": 2, "max_depth": 4, "min_leaf_rows": 6000})
        .nodes
    )
    pdf = to_pandas(large.rows.selectExpr("*", "xxhash64(42, 'bag', row_id) AS key"))
    features = np.stack(pdf.features)
    target = pdf.target.to_numpy()
    weights = len(target) / 2 / np.bincount(target)[target]

    def impurity(counts: np.ndarray) -> float:
        return (
            counts
            * weights
            @ (target - np.average(target, weights=counts * weights)) ** 2
        )

    def check_subtree(
        tree_no: int, node: int, heap_index: int, counts: np.ndarray
    ) -> None:
        assert nodes.rows[node] == counts.sum()
        assert nodes.value[node] == pytest.approx(
            np.average(target, weights=counts * weights)
        )
        level_start = 2 ** (heap_index.bit_length() - 1)
        candidate_features = (
            ensembles._sample_candidate_features(42, tree_no, level_start, 3)[
                heap_index - level_start
            ]
            if level_start < 16
            else []
        )
        left_candidates = [
            counts * (features[:, feature] <= threshold)
            for feature in candidate_features
            for threshold in range(11)
        ]
        split_impurities = [
            impurity(left) + impurity(counts - left)
            for left in left_candidates
            if 6000 <= left.sum() <= counts.sum() - 6000
        ]
        assert (nodes.children[node, 0] != node) == bool(split_impurities)
        if split_impurities:
            left = counts * (features[:, nodes.feature[node]] <= nodes.threshold[node])
            assert impurity(left) + impurity(counts - left) == pytest.approx(
                min(split_impurities), rel=1e-9
            )
            for side, child_counts in enumerate([left, counts - left]):
                check_subtree(
                    tree_no,
                    nodes.children[node, side],
                    2 * heap_index + side,
                    child_counts,
                )

    bootstrap_counts = [
        ensembles.draw_bootstrap_counts(pdf.key.to_numpy().astype(np.uint32), tree_no)
        for tree_no in range(2)
    ]
    np.testing.assert_allclose(np.cov(bootstrap_counts), np.eye(2), atol=0.02)
    for tree_no, counts in enumerate(bootstrap_counts):
        check_subtree(tree_no, nodes.roots[tree_no], 1, counts)


@pytest.mark.parametrize("name", ["random_forest", "gradient_boosting"])
def test_saved_ensemble_matches_refit_with_different_partitions_and_block_size(
    spark, large, tmp_path, monkeypatch, name
):
    store = Store(spark, str(tmp_path))
    params = {"trees": 2, "max_depth": 2}
    MODEL_FAMILIES[name].fit(large, params).save(store)
    monkeypatch.setattr(ensembles, "_BLOCK_ROWS", 2**12)
    refitted_model = MODEL_FAMILIES[name].fit(
        replace(large, rows=large.rows.repartition(3)), params
    )
    np.testing.assert_equal(vars(trees.NodeModel.load(store)), vars(refitted_model))


def test_ensembles_reuse_binned_rows_unless_thresholds_differ(
    spark, large, monkeypatch
):
    row_counter = spark.sparkContext.accumulator(0)
    original_binned = ensembles.binned
    training = replace(large)
    monkeypatch.setattr(
        ensembles,
        "binned",
        lambda rows, thresholds: row_counter.add(len(rows))
        or original_binned(rows, thresholds),
    )
    for name in ("random_forest", "gradient_boosting"):
        MODEL_FAMILIES[name].fit(training, {"trees": 1, "max_depth": 1})
    assert row_counter.value == 110_000
    blocks = (
        ensembles._blocks(training, {-1: np.full((3, 31), 99.0)}).values().collect()
    )
    assert row_counter.value == 220_000 and not any(
        block["bins"].any() for block in blocks
    )


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the large-dataset training path on small tables, with ten trees per ensemble."""
    monkeypatch.setattr(trees, "MIN_ROWS_FOR_BLOCKS", 0)
    monkeypatch.delattr(TrainingSet, "labelled_vectors")
    for name in ("random_forest", "gradient_boosting"):
        monkeypatch.setitem(MODEL_FAMILIES[name].defaults, "trees", 10)
