"""Tests for near-duplicate clustering, checked against brute-force pairwise edit distance."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm import order_minhash
from scoreloom.llm.components import connected_components
from scoreloom.llm.near_dedup import drop_near_duplicates, near_duplicate_classes
from scoreloom.llm.order_minhash import OrderMinHash, banded_distance, hash_words
from tests.llm.support import (
    CLASHING_COLUMNS,
    edit_distance,
    apply_random_edits,
    create_df,
    generate_text,
    generate_words,
    with_clashing_columns,
)


def brute_force_clusters(texts: list[list[str]]) -> list[int]:
    kmers = [list(zip(*(words[offset:] for offset in range(5)))) for words in texts]
    labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        max_len = max(len(kmers[a]), len(kmers[b]))
        if (
            2 * len(set(kmers[a]) & set(kmers[b])) > max_len
            and 5 * edit_distance(kmers[a], kmers[b]) <= max_len
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def test_banded_distance_is_exact_within_limit(monkeypatch):
    monkeypatch.setattr(order_minhash, "_COLUMNS_AT_ONCE", 7)
    rng = random.Random(0)
    for _ in range(1500):
        first = rng.choices(range(3), k=rng.randrange(40))
        second = apply_random_edits(first, rng.randrange(15), range(3), rng)
        limit = rng.randrange(14)
        exact = edit_distance(first, second)
        assert banded_distance(np.array(first), np.array(second), limit) == (
            exact if exact <= limit else None
        )


def test_sketches_are_sensitive_to_order_and_repetition_but_not_case_or_whitespace():
    parts = [generate_text(seed, 200) for seed in range(6)]
    texts = [
        " ".join(parts),
        "\n ".join(parts).upper(),
        " ".join(parts[::-1]),
        " ".join(parts * 2),
    ]
    sketches = OrderMinHash(entries=600).sketches(hash_words(pa.array(texts)))
    reformatted, reordered, doubled = (sketches[1:] == sketches[0]).mean(axis=1)
    assert (
        reformatted == 1
        and reordered < 0.06
        and doubled == pytest.approx(1 / 8, abs=0.04)
    )


def test_clusters_match_brute_force_for_variants_edit_chains_and_shared_prefixes(spark):
    rng = random.Random(0)
    vocabulary = generate_words(999, 500)
    texts = [
        apply_random_edits(generate_words(1, 120), rng.randrange(9), vocabulary, rng)
        for _ in range(25)
    ]
    texts.append(generate_words(2, 100))
    for _ in range(12):
        texts.append(apply_random_edits(texts[-1], 3, vocabulary, rng))
    same_prefix = [
        generate_words(3, 75) + generate_words(100 + seed, 25) for seed in range(20)
    ]
    texts += (
        same_prefix
        + [words[:-2] for words in same_prefix[5:10]]
        + [
            generate_words(4, 50) + generate_words(5, 50),
            generate_words(5, 50) + generate_words(4, 50),
        ]
    )
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    actual = sorted(
        near_duplicate_classes(
            create_df(spark, enumerate(map(" ".join, texts)))
        ).collect()
    )
    assert actual == [
        (doc_id, label, expected.count(label)) for doc_id, label in enumerate(expected)
    ]
    assert 24 < len(set(expected)) < 45


def test_connected_components_on_chain_and_star_graphs(spark):
    edges = [(node, node + 1) for node in range(12)] + [
        (150, leaf) for leaf in range(100, 200)
    ]
    labels = dict(
        connected_components(create_df(spark, edges, "node long, other long")).collect()
    )
    assert (
        labels
        == dict.fromkeys(range(13), labels[0]) | dict.fromkeys(range(100, 200), 150)
        and labels[0] < 13
    )


@pytest.fixture(scope="module")
def odd_documents(spark):
    long_text = generate_text(1, 60_000)
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "a b"),
        (4, "a b"),
        (5, "A  b"),
        (5, "a c"),
        (None, "alone"),
    ]
    return with_clashing_columns(
        create_df(spark, [*rows, (6, long_text), (7, f"new {long_text} end")])
    )


def test_clustering_handles_edge_case_rows(odd_documents):
    expected = [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        (4, 4, 3),
        (4, 4, 3),
        (5, 4, 3),
        (5, 5, 1),
        (6, 6, 2),
        (7, 6, 2),
    ]
    assert sorted(near_duplicate_classes(odd_documents).collect(), key=str) == [
        *expected,
        (None, None, 1),
    ]


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(odd_documents):
    deduped = drop_near_duplicates(odd_documents)
    assert deduped.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    assert sorted((row.doc_id for row in deduped.collect()), key=str) == [
        1,
        4,
        5,
        6,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_classes(create_df(spark, [])).collect() == []
