"""Tests for classifier training, persistence and tuning."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from scoreloom.operators.core import blocks
from scoreloom.operators.models.families import MODEL_FAMILIES
from scoreloom.operators.models.nodes import Extent
from scoreloom.operators.models.predictor import Predictor, prepare_training
from scoreloom.operators.models.svm import fit_kernel_map
from scoreloom.operators.models.training_set import TrainingSet
from scoreloom.sources.store import Store
from scoreloom.sources.tables import read_table
from tests.support import (
    FEATURES,
    assert_same_rows,
    auc,
    to_pandas,
    load,
    logistic,
    save,
)

SMALL_MODELS = [
    ("logistic_regression", {"penalty": "elasticnet"}),
    ("random_forest", {"trees": 5, "max_depth": 4}),
    ("random_forest", {"trees": 5, "max_depth": 4, "min_split_rows": 30}),
    ("gradient_boosting", {"trees": 4, "max_depth": 2}),
    ("decision_tree", {"max_depth": 3}),
    ("decision_tree", {"max_depth": 3, "criterion": "entropy", "class_weight": "none"}),
    ("linear_svm", {"c": 0.01}),
    ("kernel_svm", {"waves": 16}),
    ("naive_bayes", {}),
    ("knn", {"neighbours": 3, "weights": "distance", "metric": "manhattan"}),
]


@pytest.fixture(scope="module")
def folded(spark, odd_dir):
    return prepare_training(
        read_table(spark, odd_dir, "model_train"), FEATURES, folds=3
    )


def balanced(target: pd.Series) -> np.ndarray:
    return (len(target) / 2 / target.map(target.value_counts())).to_numpy()


def test_linear_svm_minimises_regularised_hinge_loss(folded):
    model = MODEL_FAMILIES["linear_svm"].fit(folded[1])
    train = to_pandas(folded[1].rows)
    signed_features = np.column_stack(
        [np.ones(len(train)), np.stack(train.features)]
    ) * (2 * train[["target"]].to_numpy() - 1)

    def objective(coefs: np.ndarray) -> float:
        return (
            balanced(train.target) @ np.maximum(1 - signed_features @ coefs, 0)
            + coefs[1:] @ coefs[1:] / 2
        )

    solution = np.array([model.intercept, *model.coefficients])
    directions = [
        *np.eye(len(solution)),
        solution,
        *np.random.default_rng(0).normal(size=(50, len(solution))),
    ]
    perturbed_losses = [
        objective(solution + step * direction)
        for direction in directions
        for step in (-0.1, -0.01, -0.001, 0.001, 0.01, 0.1)
    ]
    assert objective(solution) <= min(perturbed_losses) * (1 + 2e-4)


def test_kernel_svm_learns_circular_boundary_with_calibrated_probabilities(spark):
    df = spark.range(3000).selectExpr("id AS row_id", "randn(1) AS x", "randn(99) AS y")
    df = df.selectExpr("*", "int(x * x + y * y > 2 + rand(555)) AS target")
    preprocessor, training_set = prepare_training(df.where("row_id < 2000"), ["x", "y"])
    predictor = Predictor(
        preprocessor, MODEL_FAMILIES["kernel_svm"].fit(training_set, {"waves": 32})
    )
    scored = to_pandas(predictor.predict(df.where("row_id >= 2000"), ["target"]))
    assert auc(
        scored.target, scored.score
    ) > 0.98 and scored.score.mean() == pytest.approx(scored.target.mean(), abs=0.02)


@pytest.mark.parametrize(("name", "params"), SMALL_MODELS)
def test_save_and_load_preserves_predictions(
    spark, odd_dir, folded, tmp_path, name, params
):
    store = Store(spark, str(tmp_path))
    test = read_table(spark, odd_dir, "model_test")
    predictor = Predictor(folded[0], MODEL_FAMILIES[name].fit(folded[1], params))
    predictor.save(store, "model")
    loaded = Predictor.load(store, "model")
    assert_same_rows(
        loaded.predict(test, ["row_id"]),
        predictor.predict(test, ["row_id"]),
        tolerance=1e-15,
    )
    assert to_pandas(loaded.predict(test, ["row_id"])).score.nunique() > 2
    if "max_depth" in params:
        assert sum(loaded.model.importances()) == pytest.approx(1)


@pytest.mark.parametrize("target", [0, 1])
def test_single_class_training_set_gives_constant_predictions(spark, odd_dir, target):
    train = read_table(spark, odd_dir, "model_train").where(f"target = {target}")
    preprocessor, training_set = prepare_training(train, FEATURES)
    for name, family in MODEL_FAMILIES.items():
        predictions = Predictor(preprocessor, family.fit(training_set)).predict(
            train, ["row_id"]
        )
        expected_score = 2 * target - 1 if name == "linear_svm" else target
        assert predictions.select("score", "predicted_label").distinct().collect() == [
            (expected_score, target)
        ]


def test_random_forest_is_independent_of_partitioning(spark, odd_dir):
    train = read_table(spark, odd_dir, "model_train")
    predictions = []
    for df in (train, train.repartition(5)):
        preprocessor, training_set = prepare_training(df, FEATURES, scaling=None)
        forest = MODEL_FAMILIES["random_forest"].fit(training_set, {"trees": 5})
        predictions.append(Predictor(preprocessor, forest).predict(train, ["row_id"]))
    assert_same_rows(*predictions)


def test_parallel_fits_use_all_rows_in_fewer_partitions(spark):
    points = spark.range(90_000).selectExpr(
        "id AS row_id", "int(id % 2) AS target", "array(double(id)) AS features"
    )
    training_set = TrainingSet.of(points, width=1)
    partition_sizes = dict(
        training_set.for_one_of(3)
        .rows.selectExpr("spark_partition_id() AS no")
        .groupBy("no")
        .count()
        .collect()
    )
    assert (
        training_set.partitions,
        len(partition_sizes),
        sum(partition_sizes.values()),
    ) == (6, 2, 90_000)


def test_random_forest_node_scores_match_model_scores(folded):
    forest = MODEL_FAMILIES["random_forest"].fit(
        folded[1], {"trees": 6, "max_depth": 6}
    )
    scored = to_pandas(forest.score(folded[1].rows))
    node_scores = forest.nodes.scores(np.stack(scored.features), [Extent(6, 6, 2)])
    np.testing.assert_allclose(node_scores[:, 0], scored.score, atol=1e-12)


def reference_tree_probabilities(
    features, target, weights, thresholds, params: dict, depth: int = 0
) -> np.ndarray:
    """Return the weighted bad rate of each row's leaf in a tree built by exhaustive split search."""

    def impurity(mask: np.ndarray) -> float:
        class_probs = np.trim_zeros(
            np.bincount(target[mask], weights[mask]) / weights[mask].sum()
        )
        return (
            weights[mask].sum()
            * class_probs
            @ (
                1 - class_probs
                if params["criterion"] == "gini"
                else -np.log2(class_probs)
            )
        )

    best_split = None
    best_impurity = impurity(np.ones(len(target), bool)) - 1e-9
    if depth < params["max_depth"]:
        for left_mask in (
            (features[:, :, None] <= thresholds).reshape(len(target), -1).T
        ):
            is_valid_split = (
                min(left_mask.sum(), (~left_mask).sum()) >= params["min_leaf_rows"]
            )
            if (
                is_valid_split
                and (split_impurity := impurity(left_mask) + impurity(~left_mask))
                < best_impurity
            ):
                best_split = left_mask
                best_impurity = split_impurity - 1e-9
    probs = np.full(len(target), np.average(target, weights=weights))
    for child_mask in () if best_split is None else (best_split, ~best_split):
        probs[child_mask] = reference_tree_probabilities(
            features[child_mask],
            target[child_mask],
            weights[child_mask],
            thresholds,
            params,
            depth + 1,
        )
    return probs


@pytest.mark.parametrize(
    ("criterion", "class_weight"), [("entropy", "none"), ("gini", "balanced")]
)
def test_decision_tree_matches_exhaustive_split_search(
    spark, as_on_a_cluster, criterion, class_weight
):
    rng = np.random.default_rng(0)
    features = np.column_stack([rng.normal(size=(3000, 2)), rng.integers(0, 3, 3000)])
    train = pd.DataFrame(
        {
            "row_id": range(3000),
            "target": np.int32(rng.random(3000) < logistic(features.sum(1) - 3)),
        }
    )
    training_set = TrainingSet.of(
        spark.createDataFrame(train.assign(features=features.tolist())), width=3
    )
    params = {
        "criterion": criterion,
        "class_weight": class_weight,
        "max_depth": 6,
        "min_leaf_rows": 10,
    }
    tree = MODEL_FAMILIES["decision_tree"].fit(training_set, params)
    weights = balanced(train.target) if class_weight == "balanced" else np.ones(3000)
    expected = reference_tree_probabilities(
        features, train.target.to_numpy(), weights, tree.thresholds, params
    )
    np.testing.assert_allclose(
        to_pandas(tree.score(training_set.rows), "row_id").score, expected
    )
    assert tree.depth == 6 and len(set(expected)) > 25


@pytest.mark.parametrize("gamma", [0.031, 0.31, 1.0])
def test_kernel_map_approximates_rbf_kernel(folded, gamma):
    training_set = folded[1]
    sample = training_set.sample(300)
    coordinates = fit_kernel_map(
        training_set, MODEL_FAMILIES["kernel_svm"].complete({"gamma": gamma})
    ).coordinates(sample)
    exact_kernel = np.exp(-gamma * ((sample[:, None] - sample) ** 2).mean(axis=2))
    assert np.abs(coordinates @ coordinates.T - exact_kernel).mean() < 0.05


@pytest.fixture(scope="module")
def rare_flags(spark):
    """Build a large training set with a continuous feature, a feature with ties and eight sparse flags.

    Each flag is set in exactly one positive-class row.
    """
    flag_exprs = ", ".join(f"double(id = {i})" for i in range(8))
    features_expr = (
        f"array(sin(id), greatest(floor(100 * cos(id)), 0), {flag_exprs}) AS features"
    )
    return TrainingSet.of(
        spark.range(40_000).selectExpr(
            "id AS row_id", "int(id < 8) AS target", features_expr
        ),
        width=10,
    )


def test_split_thresholds_are_computed_from_all_rows(rare_flags):
    thresholds = (
        MODEL_FAMILIES["decision_tree"].fit(rare_flags, {"max_depth": 1}).thresholds
    )
    assert (thresholds[2:] == 0.5).all()
    for actual, column in zip(
        thresholds[:2], np.sort(np.stack(to_pandas(rare_flags.rows).features), axis=0).T
    ):
        quantiles = column[np.arange(1, 32) * len(column) // 32]
        np.testing.assert_array_equal(
            actual,
            quantiles / 2 + column[np.searchsorted(column, quantiles, "right")] / 2,
        )


def test_kernel_principal_axes_are_computed_from_all_rows(rare_flags):
    kernel_map = fit_kernel_map(
        rare_flags, MODEL_FAMILIES["kernel_svm"].complete({"gamma": 1.0, "waves": 64})
    )
    phases = np.stack(to_pandas(rare_flags.rows).features) @ kernel_map.frequencies
    fourier_features = np.hstack([np.cos(phases), np.sin(phases)])
    top_eigenvalues = np.linalg.eigvalsh(fourier_features.T @ fourier_features)[
        -kernel_map.axes.shape[1] :
    ]
    np.testing.assert_allclose(
        ((fourier_features @ kernel_map.axes) ** 2).sum(axis=0),
        top_eigenvalues,
        rtol=1e-6,
    )
