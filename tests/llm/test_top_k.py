"""Tests for dual-tree top-k inner product search, checked against brute-force scoring."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from scoreloom.llm import jobs, jobs_sql
from scoreloom.llm.cover_tree import BASE, CoverTree, DualTreeSearch
from scoreloom.llm.top_k import quantize_vector, top_inner_products
from tests.llm.support import create_df, with_clashing_columns
from tests.support import assert_same_rows, run_sql

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries: list, data: list, k: int) -> list[tuple]:
    matches = []
    for query_id, query in sorted(queries):
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in data
            if vec_id != query_id
        ]
        matches += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return matches


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(
        np.random.default_rng(0).integers(-50, 50, (600, 3)), leaf_points=4
    )
    assert sorted(tree.order) == list(range(600))
    for node, centre in enumerate(tree.centre):
        members = tree.members(np.array([node]))
        children = tree.children_of(np.array([node]))
        assert (
            np.linalg.norm(tree.points[members] - tree.points[centre], axis=1).max()
            == tree.radius[node]
        )
        if len(children):
            cover_radius, centres = (
                tree.radius[node] / BASE,
                tree.points[tree.centre[children]],
            )
            assert (
                tree.centre[children[0]] == centre
                and tree.radius[children].max() <= cover_radius
            )
            assert min(
                math.dist(*pair) for pair in combinations(centres, 2)
            ) > cover_radius * (1 - 1e-12)


@pytest.mark.parametrize(
    ("width", "extent", "share"),
    [(3, 1000, 0.3), (2, 3, 1), (40, 100, 4), (2, 10**9, 0.3)],
)
def test_search_is_exact_and_prunes_where_possible(width, extent, share):
    points = np.random.default_rng(0).integers(-extent, extent, (3000, width))
    ids = np.arange(3000)[::-1]
    search = DualTreeSearch(
        ids[:60], CoverTree(points[:60], 4), ids, CoverTree(points, 16), k=5
    )
    actual = sorted(map(tuple, np.concatenate(list(search.matches())).tolist()))
    rows = list(zip(ids.tolist(), points.tolist()))
    assert actual == sorted(
        (query, vec_id, score)
        for query, _, vec_id, score in brute_force_top_k(rows[:60], rows, 5)
    )
    assert search.scored_pairs < share * 60 * 3000


def test_search_embeddings_matches_sql(spark, sample_dir):
    assert_same_rows(
        jobs.search_embeddings(spark, sample_dir),
        run_sql(jobs_sql.TOP_INNER_PRODUCTS, sample_dir),
    )


@pytest.mark.parametrize("k", [3, 100])
def test_search_handles_edge_case_rows_across_blocks(spark, k):
    valid = list(enumerate(np.random.default_rng(0).integers(-2, 3, (40, 3)).tolist()))
    valid += [
        (40, []),
        (41, [5]),
        (42, [1, 1, 1, 9]),
        (43, [2**30 + 1, 1]),
        (44, [2**30 + 3, 1]),
    ]
    valid += [(52, [0, 2**40])]
    invalid = [(None, [9, 9, 9]), (50, None), (51, [9, None, 9])]
    df = with_clashing_columns(
        create_df(spark, [*valid, valid[0], *invalid], VECTORS_SCHEMA)
    )
    assert sorted(top_inner_products(df, df, k, 12).collect()) == brute_force_top_k(
        valid, [*valid, valid[0]], k
    )


def test_search_is_exact_for_large_norm_queries_and_candidates(spark):
    rows = list(enumerate(np.random.default_rng(0).integers(-3, 4, (900, 3)).tolist()))
    rows += [
        (900, [2**60 + 1, 0, 1]),
        (901, [-(2**60) - 3, 1, 0]),
        (902, [0, 2**31, 0]),
    ]
    result = top_inner_products(
        create_df(spark, rows[-20:], VECTORS_SCHEMA),
        create_df(spark, rows, VECTORS_SCHEMA),
        5,
    )
    assert sorted(result.collect()) == brute_force_top_k(rows[-20:], rows, 5)


@pytest.mark.parametrize("sign", [1, -1])
def test_search_raises_on_top_score_overflow(spark, sign):
    vectors = create_df(
        spark, [(1, [2**40]), (2, [sign * (2**30 + 1), 1])], VECTORS_SCHEMA
    )
    with pytest.raises(PySparkException, match="does not fit 64 bits"):
        top_inner_products(vectors, vectors, 1).collect()


def test_quantize_raises_on_finite_vector_overflow(spark):
    df = create_df(spark, [([1.0, 3e38],)], "embedding array<float>")
    with pytest.raises(PySparkException, match="does not fit 64 bits"):
        df.select(quantize_vector(F.col("embedding"), 256)).collect()


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = create_df(
        spark,
        [([0.999, -0.001, None, math.nan, -math.inf, 3e38],)],
        "embedding array<float>",
    )
    assert df.select(quantize_vector(F.col("embedding"), 256)).first()[0] == [
        255,
        -1,
        None,
        None,
        None,
        None,
    ]


@pytest.mark.parametrize("rows", [[], [(1, [1])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    vectors = create_df(spark, rows, VECTORS_SCHEMA)
    assert top_inner_products(vectors, vectors, 5).collect() == []
