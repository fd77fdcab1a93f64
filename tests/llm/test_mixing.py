"""Tests for source mixing, checked against sequential seat allocation and iterative redistribution of excess."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from scoreloom.llm import jobs
from scoreloom.llm.frames import document_key
from scoreloom.llm.mixing import Mixture, mix_documents, plan_mix, sainte_lague
from tests.llm.support import (
    create_df,
    generate_text,
    uses_python_udf,
    with_clashing_columns,
    words_of,
)
from tests.support import to_pandas, load

DOCS_SCHEMA = "doc_id long, source string, text string"


def compute_expected_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights, targets = {
        source: index % 3 + 1 for index, source in enumerate(sources)
    }, {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(weights.values())
        capped = [
            source
            for source, weight in weights.items()
            if weight * scale > 3 * sizes[source]
        ]
        if not capped:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        targets |= {source: 3 * sizes[source] for source in capped}
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_sainte_lague_allocates_seats_by_highest_quotient(spark):
    rng, parties, expected = random.Random(0), [], []
    for election in range(150):
        votes = [
            1,
            *(
                rng.choice((0, 1, 3, 3, 10, rng.randrange(1000)))
                for _ in range(rng.randrange(12))
            ),
        ]
        total_seats, seats = rng.choice((0, 1, 5, rng.randrange(300))), Counter()
        for _ in range(total_seats):
            seats[
                max(
                    range(len(votes)),
                    key=lambda party: Fraction(votes[party], 2 * seats[party] + 1),
                )
            ] += 1
        parties += [
            (election, party, count, total_seats) for party, count in enumerate(votes)
        ]
        expected += [seats[party] for party in range(len(votes))]
    votes_df = create_df(
        spark, parties, "election int, party int, votes long, house long"
    )
    result = sainte_lague(votes_df, ["election"], "party")
    assert [row.seats for row in sorted(result.collect())] == expected


def test_mix_sources_meets_targets_on_sample_data(spark, sample_dir):
    result = jobs.mix_sources(spark, sample_dir)
    docs = load(sample_dir, "documents").set_index("doc_id").sort_index()
    actual = to_pandas(result, "doc_id")
    assert not uses_python_udf(result) and list(actual["size"]) == [
        len(words_of(text)) for text in docs.text
    ]
    sources = actual.groupby("source").agg(
        {"size": "sum", "source_size": "max", "target": "max", "taken": "sum"}
    )
    assert (
        sources["size"].equals(sources.source_size)
        and (actual.taken <= 3 * actual["size"]).all()
    )
    assert sources.target.to_dict() == pytest.approx(
        compute_expected_targets(sources["size"].to_dict())
    )
    assert (sources.taken - sources.target).abs().max() <= Mixture.block_words


def test_plan_mix_shards_skewed_source_and_handles_edge_cases(spark):
    rows = [
        (doc_id, "hot", generate_text(doc_id, 60 + doc_id)) for doc_id in range(100)
    ]
    rows += [
        (100, None, generate_text(1, 50)),
        (101, "", None),
        (102, "Z", " "),
        (None, "é", generate_text(2, 20_000)),
    ]
    rows += [(103, "Z", generate_text(3, 900))] * 2
    docs = with_clashing_columns(create_df(spark, rows, DOCS_SCHEMA))
    mixture = Mixture(block_words=8, shard_words=500)
    plan = plan_mix(docs, mixture).collect()
    assert Counter(plan) == Counter(
        plan_mix(docs.repartition(5), mixture).collect()
    ) and len(plan) == len(rows)
    assert len({row.shard for row in plan if row.source == "hot"}) > 10
    for source, target in compute_expected_targets(
        {row.source: row.source_size for row in plan}
    ).items():
        group = [row for row in plan if row.source == source]
        assert group[0].target == pytest.approx(target) and sum(
            row.taken for row in group
        ) == pytest.approx(target, abs=16)
        assert all(0 <= row.taken <= 3 * row.size for row in group)


def test_mixed_documents_match_plan(spark):
    rows = [
        (doc_id, "abc"[doc_id % 3], f" {generate_text(doc_id, 30 + doc_id)}\n")
        for doc_id in range(60)
    ]
    docs = with_clashing_columns(create_df(spark, rows, DOCS_SCHEMA))
    mixture = Mixture({"a": 7, "b": 2}, block_words=5)
    word_counts = Counter()
    for row in mix_documents(docs, mixture).collect():
        assert (
            row.text == rows[row.doc_id][2]
            and row.source != "c"
            and row.size == "extra"
        )
        word_counts[row.doc_id] += len(words_of(row.text))
    plan = plan_mix(docs, mixture).collect()
    hashes = dict(
        docs.select("doc_id", F.xxhash64(F.lit(mixture.seed), document_key())).collect()
    )
    expected = Counter({row.doc_id: row.taken - row.taken % row.size for row in plan})
    boundaries = [row for row in plan if row.taken % row.size]
    for boundary in boundaries:
        later_rows = [
            row
            for row in plan
            if row.source == boundary.source
            and hashes[row.doc_id] > hashes[boundary.doc_id]
        ]
        later_rows.sort(key=lambda row: hashes[row.doc_id])
        choices = [
            [boundary],
            *(later_rows[:count] for count in range(len(later_rows) + 1)),
        ]
        best = min(
            choices,
            key=lambda choice: abs(
                sum(row.size for row in choice) - boundary.taken % boundary.size
            ),
        )
        expected.update({row.doc_id: row.size for row in best})
    assert boundaries and word_counts == expected


def test_duplicate_rows_are_sampled_as_whole_documents(spark):
    text = generate_text(1, 100)
    mixed = mix_documents(
        create_df(spark, [(1, "a", text)] * 10, DOCS_SCHEMA),
        Mixture(share=0.43, block_words=1),
    )
    assert [row.text for row in mixed.collect()] == [text] * 4


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]])
def test_plan_mix_handles_empty_input_and_null_text(spark, rows):
    assert [
        (row.target, row.taken)
        for row in plan_mix(create_df(spark, rows, DOCS_SCHEMA)).collect()
    ] == [(0, 0)] * len(rows)
