"""Test line deduplication against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from scoreloom.llm.edit_join import EditJoin, banded_edit_distance, bigram_parity
from scoreloom.llm.line_dedup import dedup_lines, similar_lines
from scoreloom.llm.word_variants import differing_parts, affix_keys, word_links
from tests.llm.support import (
    CLASHING_COLUMNS,
    edit_distance,
    apply_random_edits,
    create_df,
    generate_text,
    uses_python_udf,
    with_clashing_columns,
)


def generate_near_duplicate_docs() -> list[tuple[int, str]]:
    """Generate documents whose lines span the length class boundaries, each with variants up to four edits away."""
    rng = random.Random(1)
    base_lines = [generate_text(length, 30)[:length] for length in range(11, 51, 2)] + [
        "ab" * 16
    ]
    lines = [
        "".join(apply_random_edits(base, rng.randrange(5), "ab é😀", rng))
        for base in base_lines
        for _ in range(12)
    ]
    rng.shuffle(lines)
    return [(doc_id, "\n".join(lines[doc_id::32])) for doc_id in range(32)]


def brute_force_links(docs: list[tuple[int, str]], join: EditJoin) -> tuple[dict, set]:
    first_seen = {}
    for doc_id, text in docs:
        for line_index, line in enumerate(text.split("\n")):
            first_seen.setdefault(line, (doc_id, line_index))
    eligible_lines = [line for line in first_seen if len(line) >= 12]
    edit_limits = {
        line: join.max_edits if len(line) >= join.min_chars else 1
        for line in eligible_lines
    }
    candidate_pairs = [
        (a, b)
        for a, b in combinations(eligible_lines, 2)
        if abs(len(a) - len(b)) <= join.max_edits
    ]
    pair_distances = [(a, b, edit_distance(a, b)) for a, b in candidate_pairs]
    return first_seen, {
        (*first_seen[a], *first_seen[b], distance)
        for a, b, distance in pair_distances
        if distance <= min(edit_limits[a], edit_limits[b])
    }


@pytest.mark.parametrize("max_edits", [0, 2, 5])
def test_banded_distance_is_exact_within_limit_and_parity_gives_lower_bound(
    spark, max_edits
):
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("ab😀", k=rng.randrange(1, 90))) for _ in range(400)
    ]
    pairs = [
        (base, "".join(apply_random_edits(base, rng.randrange(9), "ab😀", rng)))
        for base in base_lines
    ]
    pairs = [(a, b) for a, b in pairs if b and abs(len(a) - len(b)) <= max_edits]
    a, b = F.col("a"), F.col("b")
    hamming_distance = F.bit_count(bigram_parity(a).bitwiseXOR(bigram_parity(b)))
    result = create_df(spark, pairs, "a string, b string").select(
        a, b, banded_edit_distance(a, b, max_edits), hamming_distance
    )
    for left, right, distance, differing_bits in result.collect():
        expected = edit_distance(left, right)
        assert (
            min(distance, max_edits + 1) == min(expected, max_edits + 1)
            and differing_bits <= 4 * expected
        )


@pytest.mark.parametrize(
    "join", [EditJoin(tile_lines=3), EditJoin(max_edits=3, min_chars=12)]
)
def test_similarity_join_matches_brute_force(spark, join):
    docs = generate_near_duplicate_docs()
    expected = brute_force_links(docs, join)[1]
    assert len(expected) > 100 and sorted(
        similar_lines(create_df(spark, docs), join).collect()
    ) == sorted(expected)


def test_keeps_first_occurrence_of_exact_and_near_duplicates(spark):
    docs = generate_near_duplicate_docs()
    first_seen, links = brute_force_links(docs, EditJoin())
    retained_positions = set(first_seen.values()) - {link[2:4] for link in links}
    result = dedup_lines(create_df(spark, docs))
    assert not uses_python_udf(result)
    for (doc_id, text), row in zip(docs, sorted(result.collect()), strict=True):
        expected_lines = [
            line
            for line_index, line in enumerate(text.split("\n"))
            if (doc_id, line_index) in retained_positions
        ]
        assert row.text == "\n".join(
            expected_lines
        ) and row.n_lines - row.n_equal_lines - row.n_similar_lines == len(
            expected_lines
        )
        assert row.n_links == sum(link[2] == doc_id for link in links)


def test_edit_threshold_depends_on_shorter_line(spark):
    similar_pairs = [
        ("a" * 12, "a" * 11 + "."),
        ("b" * 23, "b" * 24),
        ("c" * 24, "c" * 26),
        ("d" * 16, "d" * 15),
    ]
    dissimilar_pairs = [
        ("e" * 11, "e" * 12),
        ("f" * 23, "f" * 25),
        ("g" * 20, "g" * 18 + ".."),
    ]
    docs = create_df(spark, enumerate(map("\n".join, similar_pairs + dissimilar_pairs)))
    assert sorted(row.doc_id for row in similar_lines(docs).collect()) == list(
        range(len(similar_pairs))
    )


def test_removes_long_lines_differing_by_one_word_of_any_length(spark):
    """Replace each word, alone and with the preceding word, in synthetic lines around the minimum word count."""
    lines, expected_lines = [], []
    for length in (11, 12, 13, 40):
        words = generate_text(length, length).split()
        lines.append(" ".join(words))
        expected_lines.append(lines[-1])
        for position in range(length):
            for replaced_positions in ([position], [position - 1, position]):
                variant = list(words)
                for word_index in replaced_positions:
                    variant[word_index] = chr(0x4E00 + len(lines)) * (3 + position)
                lines.append(" ".join(variant))
                if length < 12 or len(replaced_positions) > 1:
                    expected_lines.append(lines[-1])
    result = sorted(dedup_lines(create_df(spark, enumerate(lines))).collect())
    assert [row.text for row in result if row.text] == expected_lines


def test_large_word_variant_group_produces_one_link_per_duplicate(spark):
    lines = [
        f"{generate_text(1, 8)}\t{chr(0x4E00 + i) * 9} {generate_text(2, 8)}"
        for i in range(500)
    ]
    links = word_links(create_df(spark, enumerate(lines), "place long, line string"))
    assert sorted(links.collect()) == [(0, i) for i in range(1, 500)]
    result = dedup_lines(create_df(spark, [(1, "\n".join(lines[:20]))])).first()
    assert (result.text, result.n_similar_lines, result.n_links) == (lines[0], 19, 19)


def test_word_comparison_is_limited_to_differing_parts(spark):
    words = [f"word{i}" for i in range(80)]
    variants = [
        words,
        [*words[:35], "other", *words[36:]],
        [*words[:20], *reversed(words[20:])],
    ]
    lines = create_df(
        spark, enumerate(map(" ".join, variants)), "place long, line string"
    )
    result = differing_parts(lines).select("place", "part").collect()
    assert sorted(result) == [
        (position, " ".join(variants[position][30:40])) for position in (0, 1)
    ]


def test_word_variants_share_affix_key_and_are_linked_for_any_spacing(spark):
    """Use synthetic lines with a small vocabulary and runs of spaces and tabs around the words."""
    rng, lines = random.Random(3), {}
    for separators in ([" "], ["\t"], [" ", "   "], [" "] * 9 + ["\t", " \r", " " * 9]):
        for length in (11, 12, 13, 17, 40):
            spacing = (
                *rng.choices(separators, k=length - 1),
                rng.choice(["", *separators]),
                rng.choice(["", "\t ", *separators]),
            )
            for _ in range(20):
                words = ["a"] * length
                for position in rng.sample(range(length), rng.randrange(3)):
                    words[position] = rng.choice(["bé", "c😀c"])
                lines[spacing[-1] + "".join(map(str.__add__, words, spacing))] = (
                    spacing,
                    words,
                )
    first_seen, expected = {}, []
    for position, (spacing, words) in enumerate(lines.values()):
        for word_index in range(len(words)):
            first_position = first_seen.setdefault(
                (spacing, word_index, *words[:word_index], *words[word_index + 1 :]),
                position,
            )
            expected += [(first_position, position)] * (first_position < position)
    lines_df = create_df(spark, enumerate(lines), "place long, line string")
    assert len(expected) > 100 and sorted(word_links(lines_df).collect()) == sorted(
        expected
    )
    affixes = dict(lines_df.select("place", affix_keys(F.col("line"), 12)).collect())
    assert [affixes[position] is None for position in sorted(affixes)] == [
        len(words) < 12 for _, words in lines.values()
    ]
    assert all(
        set(affixes[earlier]) & set(affixes[later])
        for earlier, later in expected
        if affixes[later]
    )


def test_edge_case_rows(spark):
    long_line = generate_text(1, 30_000)
    many_lines = "\n".join(map(str, range(20_000)))
    cases = [
        (None, "shared", "shared"),
        (1, None, None),
        (2, "", ""),
        (3, "a\n\n \na\nshared\n", "a\n\n \n"),
        (4, long_line, long_line),
        (4, long_line, long_line),
        (5, f"x{long_line}\nown", "own"),
        (5, many_lines, many_lines),
    ]
    docs = with_clashing_columns(
        create_df(spark, cases, "doc_id long, text string, expected string")
    )
    result = dedup_lines(docs).collect()
    assert len(result) == len(cases)
    assert all(
        row.text == row.expected
        and {row[name] for name in CLASHING_COLUMNS} == {"extra"}
        for row in result
    )


def test_empty_input(spark):
    assert dedup_lines(create_df(spark, [])).collect() == []
