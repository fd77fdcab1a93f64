"""Tests for tokenization and sequence packing: lossless round trips, and plans checked against exhaustive search."""

import json
import os
import random
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from scoreloom.llm import jobs
from scoreloom.llm.packing import (
    Pattern,
    assemble_sequences,
    best_fit_decreasing,
    fix_dominant_sets,
    pack_pieces,
    packing_layout,
)
from scoreloom.llm.tokenizing import (
    default_tokenizer_file,
    fast_encoding,
    token_ids,
    token_pieces,
)
from tests.llm.support import create_df, generate_text, with_clashing_columns
from tests.support import to_pandas, load


def expand_patterns(patterns: list[Pattern]) -> list[list[int]]:
    piece_lengths = [
        [length for length, count in pattern.runs for _ in range(count)]
        for pattern in patterns
    ]
    return [
        lengths
        for lengths, pattern in zip(piece_lengths, patterns)
        for _ in range(pattern.sequences)
    ]


@cache
def fewest_sequences(lengths: tuple[int, ...], capacity: int, free: int = 0) -> int:
    sequence_counts = []
    for index, length in enumerate(lengths):
        remaining = lengths[:index] + lengths[index + 1 :]
        available = capacity if length > free else free
        sequence_counts.append(
            (length > free) + fewest_sequences(remaining, capacity, available - length)
        )
    return min(sequence_counts, default=0)


def test_fix_dominant_sets_preserves_optimal_sequence_count():
    rng, size_counts = random.Random(0), Counter()
    for _ in range(400):
        lengths = sorted(
            rng.choices(
                range(rng.choice((1, 5, 7)), rng.choice((14, 20, 31))),
                k=rng.randrange(10),
            )
        )
        patterns, rest = fix_dominant_sets(Counter(lengths), 30)
        bins = expand_patterns(patterns)
        assert sorted([*sum(bins, []), *rest.elements()]) == lengths and all(
            sum(items) <= 30 for items in bins
        )
        assert len(bins) + fewest_sequences(
            tuple(sorted(rest.elements())), 30
        ) == fewest_sequences(tuple(lengths), 30)
        size_counts.update(map(len, bins))
    assert min(size_counts[size] for size in (1, 2, 3)) > 10


def test_histogram_best_fit_matches_per_item_best_fit():
    rng = random.Random(0)
    for _ in range(100):
        lengths, bin_loads = rng.choices(range(1, rng.randrange(2, 41)), k=200), []
        for length in sorted(lengths, reverse=True):
            best_load = max(
                (bin_load for bin_load in bin_loads if bin_load + length <= 40),
                default=0,
            )
            if best_load:
                bin_loads.remove(best_load)
            bin_loads.append(best_load + length)
        assert sorted(
            map(sum, expand_patterns(best_fit_decreasing(Counter(lengths), 40)))
        ) == sorted(bin_loads)


@pytest.mark.parametrize(
    ("name", "is_fast"), [("byte_bpe_50k.json", True), ("word_bpe_49k.json", False)]
)
def test_token_ids_match_reference_tokenizer(name, is_fast):
    definition = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    rng = random.Random(0)
    parts = [
        *" \n\t\x0b\x1c\x85\xa0　\0aé1²!'中😀́",
        "'ll",
        "'S",
        "  ",
        "the",
        "<|endoftext|>",
        "...",
        "aaa",
    ]
    encoding = fast_encoding(json.loads(definition))
    tokenizer = Tokenizer.from_str(definition)
    assert bool(encoding) == is_fast
    for texts in (
        ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(2000)],
        [" " * 1_100_000 + "x"],
    ):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids.tolist() for ids in token_ids(texts, definition, encoding)
        ] == expected


def test_packing_is_contiguous_and_near_optimal_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    layout = to_pandas(jobs.pack_documents(spark, data_dir)).sort_values(
        ["sequence_id", "offset"]
    )
    ends = layout.groupby("sequence_id").length.cumsum()
    assert (ends - layout.length == layout.offset).all() and ends.max() <= 2048
    assert layout.sequence_id.nunique() <= 1.02 * layout.length.sum() / 2048 + 1
    for doc in load(data_dir, "documents").itertuples():
        ids = np.array(
            [*tokenizer.encode(doc.text, add_special_tokens=False).ids, 0], "<u4"
        )
        pieces = layout[layout.doc_id == doc.doc_id].sort_values("piece")
        assert (pieces.length[1:] == 2048).all() and pieces.length.sum() == len(ids)
        assert list(pieces.ids_crc32) == [
            zlib.crc32(part) for part in np.split(ids, pieces.start[1:])
        ]


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, generate_text(1, 20_000)),
        (5, " a" * 63),
    ]
    pieces = token_pieces(with_clashing_columns(create_df(spark, rows)), 64)
    actual = Counter()
    for sequence in assemble_sequences(
        pack_pieces(with_clashing_columns(pieces), 64)
    ).collect():
        parts = np.split(np.frombuffer(sequence.ids, "<u4"), sequence.offsets[1:])
        actual.update(zip(sequence.doc_ids, map(tuple, parts)))
    tokenizer = Tokenizer.from_file(default_tokenizer_file())
    expected = Counter()
    for doc_id, text in rows:
        ids = (*tokenizer.encode(text or "", add_special_tokens=False).ids, 0)
        expected.update(
            (doc_id, ids[max(end - 64, 0) : end]) for end in range(len(ids), 0, -64)
        )
    assert actual == expected


def test_pack_pieces_rejects_invalid_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_df(spark, [(0,), (None,), (9,), (8,)], "length long"), 8)


def test_empty_input_returns_no_rows(spark):
    assert packing_layout(create_df(spark, [])).collect() == []
