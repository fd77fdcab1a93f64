"""Score document quality by the n-gram likelihood ratio between trusted text and the raw corpus.

Unigrams and bigrams of words, and of word shapes such as ``Aa,`` or ``a###``, are hashed into buckets.
A multinomial over the buckets is fitted to the trusted target, and another to the whole raw corpus. A document's
score is the mean log-ratio of its n-grams. Filtering uses a fixed threshold, with no sampling.

Word shapes are low-cardinality and frequent, so they distinguish symbols, all-caps text and lists from prose
even when the target is small.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.frames import (
    frugally,
    broadcast_if_small,
    text_or_empty,
    pack_row,
    unpack_with_results,
)
from scoreloom.llm.words import (
    Words,
    as_struct,
    chained,
    dense_ids,
    map_texts,
    prefix_sums,
    splitmix64,
    split_words,
    string_hashes,
    array_from_buffers,
    text_blocks,
    utf8_bytes,
)

SYMBOLS = b"#*$%&|<>"
MAX_BUCKETS = 2**24

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the base rules (word count and repetition) and the mean log-ratio.

    The default ``min_log_ratio`` corresponds to n-grams half as likely in the target as in the raw corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = math.log(0.5)


def _build_byte_shape_table() -> np.ndarray:
    """Map UTF-8 letters and digits to ``A``, ``a`` or ``0``, continuation bytes to NUL, and the rest to themselves."""
    shapes = np.arange(256, dtype=np.uint8)
    for first, last, shape in (
        "AZA",
        "aza",
        "090",
        "\x80\xbf\0",
        "\xc3\xe1a",
        "\xe3\xeda",
    ):
        shapes[ord(first) : ord(last) + 1] = ord(shape)
    return shapes


def word_shapes(words: pa.Array) -> pa.Array:
    """Collapse each word's runs of uppercase letters, other letters and digits to ``A``, ``a`` and ``0``."""
    data, offsets = utf8_bytes(words)
    shapes = _build_byte_shape_table()[data]
    shapes, offsets = shapes[shapes > 0], prefix_sums(shapes > 0)[offsets]
    is_run_start = np.append(
        (shapes != np.roll(shapes, 1)) | ~np.isin(shapes, list(b"Aa0")), True
    )
    is_run_start[offsets] = True
    return array_from_buffers(
        shapes[is_run_start[:-1]], prefix_sums(is_run_start)[offsets], pa.large_binary()
    )


def _ngrams(words: Words, num_buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (bucket ids, text indices) for the unigrams and bigrams of words and of word shapes."""
    is_same_text = words.owner[1:] == words.owner[:-1]
    for vocab_hashes in (
        string_hashes(words.vocabulary),
        splitmix64(string_hashes(word_shapes(words.vocabulary))),
    ):
        unigrams = vocab_hashes[words.ids]
        bigrams = chained(unigrams[:-1], unigrams[1:])[is_same_text]
        yield (unigrams % np.uint64(num_buckets)).view(np.int64), words.owner
        yield (bigrams % np.uint64(num_buckets)).view(np.int64), words.owner[1:][
            is_same_text
        ]


def ngram_counts(docs: DataFrame, num_buckets: int) -> np.ndarray:
    """Count n-grams per hash bucket across all texts, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_buckets, np.int64)
        for batch in batches:
            for _, texts in text_blocks(batch["text"]):
                for bucket_ids, _ in _ngrams(split_words(texts), num_buckets):
                    totals += np.bincount(bucket_ids, minlength=num_buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "ngrams": totals[totals > 0]}
        )

    partial_counts = docs.select(text_or_empty().alias("text")).mapInArrow(
        count_partition, "bucket long, ngrams long"
    )
    with frugally(docs.sparkSession):
        total_counts = (
            partial_counts.groupBy("bucket")
            .agg(F.sum("ngrams").alias("ngrams"))
            .toArrow()
        )
    return np.bincount(
        total_counts["bucket"].to_numpy(),
        total_counts["ngrams"].to_numpy(),
        num_buckets,
    )


def fit_log_ratios(
    target: DataFrame, raw: DataFrame, num_buckets: int = 2**18, smoothing: float = 1.0
) -> np.ndarray:
    """Return each bucket's log probability ratio between the ``text`` of ``target`` and that of ``raw``.

    Raw counts are scaled to the target's total before ``smoothing`` is added to both, so buckets unseen only
    because the target is small carry little weight. If the target or corpus is empty, all log-ratios are 0.
    """
    if not 0 < num_buckets <= MAX_BUCKETS or smoothing <= 0:
        raise ValueError(
            f"There must be from 1 to {MAX_BUCKETS} buckets, and some smoothing"
        )
    target_counts = ngram_counts(target, num_buckets)
    raw_counts = ngram_counts(raw, num_buckets)
    if not raw_counts.any():
        return np.zeros(num_buckets)
    return np.log(
        (target_counts + smoothing)
        / (raw_counts * (target_counts.sum() / raw_counts.sum()) + smoothing)
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten().dictionary_encode()
    line_ids = lines.indices.to_numpy()
    has_word = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.dictionary)).to_numpy() > 0
    )[line_ids]
    keys = np.sort(
        (
            pc.list_parent_indices(lines_by_text).to_numpy().astype(np.int64)
            * len(line_ids)
            + line_ids
        )[has_word]
    )
    return np.bincount(
        keys[1:][keys[1:] == keys[:-1]] // len(line_ids), minlength=len(texts)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a repeated trigram.

    A trigram with a unique hash cannot repeat, so only the few that collide are compared word by word.
    """
    starts = np.flatnonzero(words.owner[2:] == words.owner[:-2])
    trigram_keys = [
        words.owner[starts],
        words.ids[starts],
        words.ids[starts + 1],
        words.ids[starts + 2],
    ]
    hashes = reduce(chained, (part.astype(np.uint64) for part in trigram_keys))
    bucket_ids = (hashes % np.uint64(8 * len(starts) + 1)).view(np.int64)
    collisions = np.flatnonzero(np.bincount(bucket_ids)[bucket_ids] > 1)
    trigram_ids = trigram_keys[0][collisions]
    for word_ids in trigram_keys[1:]:
        trigram_ids = dense_ids(
            trigram_ids * len(words.vocabulary) + word_ids[collisions]
        )
    starts = starts[collisions[np.bincount(trigram_ids)[trigram_ids] > 1]]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return words.per_text(is_repeated)


def _compute_text_metrics(texts: pa.Array, log_ratios: np.ndarray) -> pa.Array:
    words = split_words(texts)
    data, offsets = utf8_bytes(words.vocabulary)
    symbol_counts = np.diff(prefix_sums(np.isin(data, list(SYMBOLS)))[offsets])
    log_ratio_sums = np.zeros(len(texts))
    num_ngrams = np.zeros(len(texts))
    for bucket_ids, text_indices in _ngrams(words, len(log_ratios)):
        log_ratio_sums += np.bincount(text_indices, log_ratios[bucket_ids], len(texts))
        num_ngrams += np.bincount(text_indices, minlength=len(texts))
    return as_struct(
        n_words=words.counts,
        word_chars=words.per_text(
            pc.utf8_length(words.vocabulary).to_numpy()[words.ids]
        ).astype(np.int64),
        n_symbols=words.per_text(symbol_counts[words.ids]).astype(np.int64),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=_count_repeated_words(words).astype(np.int64),
        log_ratio=log_ratio_sums / np.maximum(num_ngrams, 1),
    )


def score_quality(
    docs: DataFrame, log_ratios: np.ndarray, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``text`` quality metrics and pass/fail flags to each row of ``docs``, in one pass without a shuffle.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier
    line), ``n_repeat_words`` (words in a trigram repeated within the text), ``base_failed``, ``kept`` and
    the mean ``log_ratio``. Input columns with these names are replaced and others pass through.

    A null or empty text has no words, has a log-ratio of 0 and fails the base rules. The log-ratio threshold is
    inclusive, duplicate rows get identical results, and empty input produces empty output.
    """
    broadcast_ratios = docs.sparkSession.sparkContext.broadcast(log_ratios)
    metrics_schema = ", ".join(
        [*(f"{name} long" for name in _COUNTS), "log_ratio double"]
    )
    metrics_col = map_texts(
        lambda texts: _compute_text_metrics(texts, broadcast_ratios.value),
        metrics_schema,
        F.col("text"),
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    scored = (
        docs.select(pack_row(docs), metrics_col.alias("measures"))
        .select("row", "measures.*")
        .withColumn(
            "base_failed", (F.col("n_words") < rules.min_words) | too_repetitive
        )
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("log_ratio") >= rules.min_log_ratio)
        )
    )
    return unpack_with_results(scored, *_COUNTS, "base_failed", "kept", "log_ratio")


def score_quality_with_labels(
    docs: DataFrame, labels: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Run ``score_quality``, using the ``docs`` whose ``doc_id`` has ``quality`` 1 in ``labels`` as the target."""
    trusted_ids = broadcast_if_small(labels.filter("quality = 1").select("doc_id"))
    target = docs.select("doc_id", "text").join(trusted_ids, "doc_id", "left_semi")
    return score_quality(docs, fit_log_ratios(target, docs), rules)
