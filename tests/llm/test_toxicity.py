"""Tests for toxicity scoring, checked against the textbook Kneser-Ney recursion and held-out labels."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from scoreloom.llm import jobs
from scoreloom.llm.kneser_ney import DISCOUNT, ORDER, class_log_ratios, byte_ngrams
from scoreloom.llm.toxicity import (
    ToxicitySettings,
    fit_toxicity,
    fit_platt_scaling,
    score_toxicity,
)
from tests.llm.support import create_df, generate_text, with_clashing_columns
from tests.support import auc, to_pandas, load, save

LABELS_SCHEMA = "doc_id long, toxic int"


def count_ngrams(*words: str) -> Counter:
    padded = [bytes(ORDER - 2) + b"\xfe" + word.encode() + b"\xff" for word in words]
    return Counter(
        encoded[start : start + ORDER]
        for encoded in padded
        for start in range(len(encoded) - ORDER + 1)
    )


def discounted_probability(
    ngram: bytes, counts: Counter, backoff_prob: float, strength: float = 0
) -> float:
    context_counts = [
        count for other, count in counts.items() if other[:-1] == ngram[:-1]
    ]
    if not context_counts:
        return backoff_prob
    backoff_mass = DISCOUNT * len(context_counts) + strength
    return (max(counts[ngram] - DISCOUNT, 0) + backoff_mass * backoff_prob) / (
        sum(context_counts) + strength
    )


def kneser_ney(ngram: bytes, counts: Counter) -> float:
    return (
        discounted_probability(
            ngram, counts, kneser_ney(ngram[1:], Counter(key[1:] for key in counts))
        )
        if ngram
        else 1 / 256
    )


def test_log_ratios_match_reference_recursion():
    class_counts = [
        count_ngrams("grumpy", "grumbling", "grumpy", "tea"),
        count_ngrams("tea", "team", "grün", "gruel"),
    ]
    pooled = class_counts[0] + class_counts[1]
    assert sum(
        kneser_ney(bytes(4) + b"\xfegr" + bytes([byte]), pooled) for byte in range(256)
    ) == pytest.approx(1)

    def log_ratio(ngram: bytes) -> float:
        positive, negative = (
            discounted_probability(ngram, counts, kneser_ney(ngram, pooled), 2)
            for counts in class_counts
        )
        return math.log(positive / negative)

    keys = sorted(pooled)
    words = ["grumpy", "grumblings", "teams", "grün", "xylophone", ""]
    counts = [np.array([counter[key] for key in keys]) for counter in class_counts]
    model = class_log_ratios(
        np.uint64([int.from_bytes(key, "big") for key in keys]), *counts, strength=2
    )
    expected = [sum(map(log_ratio, count_ngrams(word).elements())) for word in words]
    assert model.of_words(pa.array(words)) == pytest.approx(expected, abs=1e-5)
    assert Counter(
        int(key).to_bytes(8, "big") for key in byte_ngrams(pa.array(words))[0]
    ) == count_ngrams(*words)


def test_platt_scaling_recovers_threshold_and_keeps_slope_positive():
    raw_scores = np.linspace(0, 1, 50)
    intercept, slope = fit_platt_scaling(raw_scores, raw_scores > 0.6, typical=1)
    assert -intercept / slope == pytest.approx(0.6, abs=0.03)
    assert fit_platt_scaling(raw_scores, raw_scores < 0.6, typical=1)[1] > 0


def test_held_out_accuracy(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = to_pandas(jobs.rate_toxicity(spark, data_dir))
    assert (
        sorted(scored.doc_id) == sorted(load(data_dir, "documents").doc_id)
        and scored.score.between(0, 1).all()
    )
    held_out = scored[scored.held_out].merge(load(data_dir, "labels"))
    rates = held_out.groupby("toxic").predicted.mean()
    assert (
        auc(held_out.toxic, held_out.score) > 0.95
        and rates[1] > 0.85
        and rates[0] < 0.01
    )


def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.001")
    labels = load(data_dir, "labels")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    flipped = labels.assign(toxic=labels.toxic.mask(held_out, 1 - labels.toxic))
    altered_dir = save(
        tmp_path,
        labels=flipped,
        documents=load(data_dir, "documents").assign(lang="xx", source="other"),
    )
    baseline, altered = (
        to_pandas(jobs.rate_toxicity(spark, path), "doc_id")
        for path in (data_dir, altered_dir)
    )
    assert list(baseline.held_out[labels.doc_id]) == list(held_out)
    np.testing.assert_allclose(baseline.score, altered.score)


def test_training_and_scoring_handle_edge_case_rows(spark):
    # "zorgle" and "blargh" are insults made up for the test.
    rows = [
        (doc_id, generate_text(doc_id, 60) + " Zorgle, blargh!" * (doc_id % 3 == 0))
        for doc_id in range(120)
    ]
    labels = [(doc_id, int(doc_id % 3 == 0)) for doc_id in range(120)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (200, 1),
    ]
    docs = with_clashing_columns(create_df(spark, [*rows, rows[0], (200, None)]))
    model = fit_toxicity(docs, create_df(spark, labels, LABELS_SCHEMA))
    toxic_text = generate_text(500, 40) + " ZORGLES blargh"
    test_rows = [
        (1, None),
        (2, ""),
        (3, generate_text(501, 200_000)),
        (None, toxic_text),
        (None, toxic_text),
    ]
    scored = to_pandas(
        score_toxicity(with_clashing_columns(create_df(spark, test_rows)), model)
    )
    assert list(scored.predicted) == [0, 0, 0, 1, 1] and list(scored.log_ratio[:2]) == [
        0,
        0,
    ]
    assert scored.score[3] == scored.score[4] and set(scored.row) == {"extra"}
    assert score_toxicity(create_df(spark, []), model).collect() == []


def test_model_without_training_data_scores_text_as_non_toxic(spark):
    docs = create_df(spark, [(1, "some words")])
    model = fit_toxicity(
        docs,
        create_df(spark, [(1, 1)], LABELS_SCHEMA),
        ToxicitySettings(max_training_docs=0),
    )
    assert score_toxicity(docs, model).first().score == pytest.approx(1 / 3)
