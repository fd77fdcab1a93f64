"""Tests for the k-nearest-neighbour join, checked against brute-force search."""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from scoreloom.operators.neighbours.cells import build_kd_tree
from scoreloom.operators.neighbours.search import (
    METRIC_POWERS,
    NUM_PROBES,
    nearest_neighbours,
)
from scoreloom.plans.preparation import approx_nearest_neighbours
from scoreloom.sources.workspace import checkpoint
from tests.support import (
    FEATURES,
    to_pandas,
    load,
    brute_force_knn,
    load_preprocessed,
    save,
)

rng = np.random.default_rng(5)
POINT_CLOUDS = {
    "smooth": rng.normal(size=(900, 6)) @ rng.normal(size=(6, 6)),
    "lattice_with_ties": rng.integers(0, 5, (900, 4)).astype(float),
    "a_third_are_copies": rng.permutation(
        np.vstack([np.ones((400, 3)), rng.lognormal(0, 3, (800, 3))])
    ),
    "far_apart_and_tight": rng.normal(size=(600, 3)) * 1e-4
    + rng.integers(0, 2, (600, 1)) * 1e8,
    "all_equal": np.zeros((300, 2)),
    "fewer_than_k": rng.normal(size=(3, 2)),
}


def create_points_df(spark, vectors: np.ndarray):
    ids = np.arange(len(vectors))
    pdf = pd.DataFrame({"row_id": ids, "target": ids % 2, "features": vectors.tolist()})
    return spark.createDataFrame(
        pdf, "row_id long, target int, features array<double>"
    ).repartition(3)


def assert_exact_neighbours(
    actual, expected_ids: np.ndarray, expected_distances: np.ndarray
) -> None:
    actual = to_pandas(actual, "row_id", "neighbour_rank")
    assert list(actual.neighbour_id) == list(expected_ids.ravel())
    assert list(actual.neighbour_target) == list(expected_ids.ravel() % 2)
    np.testing.assert_allclose(actual.distance, expected_distances.ravel(), rtol=1e-12)


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_self_join_across_many_cells_matches_brute_force(spark, as_on_a_cluster, cloud):
    actual = nearest_neighbours(
        create_points_df(spark, POINT_CLOUDS[cloud]), 5, rows_per_cell=40
    )
    assert_exact_neighbours(actual, *brute_force_knn(POINT_CLOUDS[cloud], 5))


@pytest.mark.parametrize("metric", METRIC_POWERS)
def test_distant_queries_match_brute_force(spark, metric):
    points = POINT_CLOUDS["smooth"]
    queries = np.vstack([POINT_CLOUDS["smooth"][:50], rng.normal(40, 3, (300, 6))])
    actual = nearest_neighbours(
        create_points_df(spark, points),
        7,
        create_points_df(spark, queries),
        metric=metric,
        rows_per_cell=30,
    )
    assert_exact_neighbours(
        actual, *brute_force_knn(points, 7, queries, METRIC_POWERS[metric])
    )


def test_search_with_oversized_or_undersized_cells_matches_brute_force(spark):
    points = POINT_CLOUDS["smooth"][:150]
    assert_exact_neighbours(
        nearest_neighbours(create_points_df(spark, points), 6, rows_per_cell=1),
        *brute_force_knn(points, 6),
    )


@pytest.mark.parametrize("size", [0, 1])
def test_empty_or_single_row_input_returns_no_neighbours(spark, size):
    assert nearest_neighbours(
        create_points_df(spark, np.ones((2, 2))).where(f"row_id < {size}"), 3
    ).isEmpty()


def test_multi_pass_kd_tree_is_balanced_and_prunes_cells(spark):
    vectors = rng.lognormal(size=(20_000, 3))
    tree = build_kd_tree(
        create_points_df(spark, vectors), 2, rows_per_cell=200, levels_per_pass=3
    )
    cell_sizes = np.unique_counts(tree.locate(vectors)).counts
    assert len(cell_sizes) == 128 and cell_sizes.max() < 400
    probe_query_indices, _ = tree.within(
        vectors[:200], brute_force_knn(vectors, 6, vectors[:200])[1][:, -1]
    )
    assert len(probe_query_indices) < 200 * 4


def test_slack_bounds_relative_distance_error(spark):
    actual = nearest_neighbours(
        create_points_df(spark, POINT_CLOUDS["smooth"]), 5, slack=0.5, rows_per_cell=40
    )
    distances = to_pandas(actual, "row_id", "neighbour_rank").distance
    exact_distances = brute_force_knn(POINT_CLOUDS["smooth"], 5)[1].ravel()
    assert (distances <= 1.5 * exact_distances).all() and np.isclose(
        distances, exact_distances
    ).mean() > 0.9


def test_fixed_probe_count_achieves_high_recall_on_large_dataset(spark):
    local_rng = np.random.default_rng(0)
    vectors = local_rng.normal(size=(100_000, 31)) * 0.85 ** np.arange(31)
    points = spark.createDataFrame(
        pa.table({"row_id": range(len(vectors)), "features": list(vectors)})
    )
    points = checkpoint(points.selectExpr("*", "0 AS target"))
    exact_distances = brute_force_knn(vectors, 6, vectors[:200])[1]
    queries = points.where("row_id < 200")
    actual = to_pandas(
        nearest_neighbours(points, 6, queries, probes=NUM_PROBES),
        "row_id",
        "neighbour_rank",
    )
    assert (
        actual.distance.to_numpy().reshape(exact_distances.shape)[:, 1:]
        <= exact_distances[:, -1:] + 1e-9
    ).mean() >= 0.95
    tree = build_kd_tree(points, 2)
    uncapped_probes, capped_probes = (
        np.bincount(tree.within(vectors[:200], exact_distances[:, -1], max_probes)[0])
        for max_probes in (None, NUM_PROBES)
    )
    assert capped_probes.max() == NUM_PROBES < uncapped_probes.mean()


def test_approx_nearest_neighbours_achieves_high_recall(spark, data_dir):
    train = load_preprocessed(data_dir, scaled=True).set_index("row_id")[FEATURES]
    actual = to_pandas(approx_nearest_neighbours(spark, data_dir)).sort_values(
        ["row_id", "neighbour_rank"]
    )
    assert list(actual.neighbour_rank) == [1, 2, 3, 4, 5] * len(train)
    assert (actual.row_id != actual.neighbour_row_id).all() and not actual.duplicated(
        ["row_id", "neighbour_row_id"]
    ).any()
    offsets = (
        train.loc[actual.row_id].to_numpy()
        - train.loc[actual.neighbour_row_id].to_numpy()
    )
    np.testing.assert_allclose(
        actual.distance, np.linalg.norm(offsets, axis=1), atol=1e-9
    )
    assert (
        actual.distance
        <= brute_force_knn(train.to_numpy(), 5)[1][:, -1].repeat(5) + 1e-9
    ).mean() >= 0.95


def test_approx_nearest_neighbours_maintains_recall_with_many_candidate_cells(
    spark, sample_dir, tmp_path, monkeypatch
):
    train = load(sample_dir, "model_train")
    train[FEATURES] = np.random.default_rng(0).normal(size=(len(train), len(FEATURES)))
    source_dir = save(tmp_path, model_train=train)
    monkeypatch.setattr(
        "scoreloom.plans.preparation.nearest_neighbours",
        partial(nearest_neighbours, rows_per_cell=20),
    )
    actual = to_pandas(
        approx_nearest_neighbours(spark, source_dir), "row_id", "neighbour_rank"
    )
    exact_distances = brute_force_knn(
        load_preprocessed(source_dir, scaled=True)[FEATURES].to_numpy(), 5
    )[1]
    assert (
        actual.distance.to_numpy().reshape(exact_distances.shape)
        <= exact_distances[:, -1:] + 1e-9
    ).mean() >= 0.95
