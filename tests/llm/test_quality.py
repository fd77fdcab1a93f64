"""Tests for quality scoring: metrics are checked against SQL and plain Python, predictions against held-out labels."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm import jobs, jobs_sql
from scoreloom.llm.quality import (
    fit_log_ratios,
    score_quality_with_labels,
    score_quality,
    word_shapes,
)
from scoreloom.sources.tables import read_table
from tests.llm.support import create_df, generate_text, with_clashing_columns
from tests.support import assert_same_rows, to_pandas, load, run_sql

METRIC_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def test_word_shapes():
    words = pa.array(["Hello,", "", "grüße", "word", "LOUD!!", "a1b22", "x###"])
    assert word_shapes(words).to_pylist() == [
        b"Aa,",
        b"",
        b"a",
        b"a",
        b"A!!",
        b"a0a0",
        b"a###",
    ]


def test_quality_metrics_match_sql(spark, sample_dir):
    assert_same_rows(
        jobs.rate_quality(spark, sample_dir).select(METRIC_COLUMNS),
        run_sql(jobs_sql.TEXT_MEASURES, sample_dir),
    )


def test_score_is_mean_ngram_log_ratio(spark):
    def extract_ngrams(text: str) -> list[tuple]:
        token_lists = [text.split(), word_shapes(pa.array(text.split())).to_pylist()]
        return [
            ngram
            for tokens in token_lists
            for ngram in (*zip(tokens), *zip(tokens, tokens[1:]))
        ]

    texts = ["the cat sat", "The cat ran off", "BUY!! BUY!! cat"]
    target, raw = (
        Counter(ngram for text in corpus for ngram in extract_ngrams(text))
        for corpus in (texts[:2], texts)
    )
    scale = target.total() / raw.total()
    expected = [
        np.mean(
            [
                math.log((target[n] + 1) / (scale * raw[n] + 1))
                for n in extract_ngrams(text)
            ]
        )
        for text in texts
    ]
    docs = create_df(spark, enumerate(texts))
    scored = to_pandas(
        score_quality(docs, fit_log_ratios(docs.where("doc_id < 2"), docs)), "doc_id"
    )
    assert list(scored.log_ratio) == pytest.approx(expected)


def test_quality_filter_matches_held_out_labels(spark, sample_dir):
    docs = read_table(spark, sample_dir, "documents")
    labels = read_table(spark, sample_dir, "labels")
    scored = to_pandas(score_quality_with_labels(docs, labels.where("doc_id % 2 = 0")))
    held_out = scored.merge(load(sample_dir, "labels")).query(
        "doc_id % 2 == 1 and not base_failed"
    )
    assert (held_out.quality == 0).sum() >= 10 and (
        held_out.kept == held_out.quality
    ).mean() >= 0.99


def test_scoring_handles_edge_case_rows_and_empty_target_corpus(spark, tmp_path):
    texts = [
        None,
        "",
        " \n \n",
        "a b a b a\na b a b a\r\n<é 😀>\x0b|",
        "x\nx\nx",
        generate_text(1, 200_000),
        "b a b",
    ]
    docs = create_df(spark, enumerate(texts))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    edge_case_docs = with_clashing_columns(
        docs.union(create_df(spark, [(None, "twice"), (None, "twice")]))
    )
    scored = score_quality(edge_case_docs, fit_log_ratios(docs.limit(0), docs))
    assert_same_rows(
        scored.dropna(subset="doc_id").select(METRIC_COLUMNS),
        run_sql(jobs_sql.TEXT_MEASURES, str(tmp_path)),
    )
    rows = to_pandas(scored)
    assert len(rows) == 9 and list(rows.doc_id[rows.kept]) == [5]
    assert (
        set(rows.log_ratio) == {0} and set(rows.row) == {"extra"} and "Kept" not in rows
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_scoring_handles_empty_input_and_null_text(spark, rows):
    docs = create_df(spark, rows)
    assert [
        row.kept for row in score_quality(docs, fit_log_ratios(docs, docs)).collect()
    ] == [False] * len(rows)
