"""Toxicity scoring based on per-word log-likelihood under toxic and non-toxic Kneser-Ney language models.

The models use byte-level n-grams, so they generalise to inflections and new words derived from the training data.
Even toxic text consists mostly of non-toxic words, so each class is modelled as a mixture that gives the toxic model
a small weight, higher for the toxic class. This prevents small language or topic differences from accumulating and
bounds the contribution of any single word. Platt scaling converts the log-likelihood ratio into a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoreloom.llm.frames import text_or_empty, pack_row, unpack_with_results
from scoreloom.llm.kneser_ney import LogRatios, class_log_ratios, byte_ngrams
from scoreloom.llm.words import Words, map_texts, split_words, text_blocks
from scoreloom.operators.core.blocks import Shared

_FOLDS = 4
_GROUPS = ("ordinary", "toxic", "ordinary_spare", "toxic_spare")
_NEWTON_STEPS = 100
_TYPICAL_EVIDENCE = 3.0


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for training and scoring the toxicity model.

    ``max_training_docs`` caps the number of labelled documents, sampled by ID hash, and therefore the model size.
    ``toxic_rate`` and ``stray_rate`` are the toxic model's mixture weights for toxic and non-toxic texts.
    ``neutral_words`` is added to each text's word count so that a single word cannot dominate a very short text.
    """

    max_training_docs: int = 100_000
    backoff_strength: float = 2.0
    toxic_rate: float = 0.01
    stray_rate: float = 0.001
    neutral_words: int = 20
    seed: int = 42

    def __post_init__(self):
        if (
            not 0 < self.stray_rate < self.toxic_rate < 1
            or min(self.backoff_strength, self.neutral_words) <= 0
        ):
            raise ValueError(
                "Need 0 < stray_rate < toxic_rate < 1, and positive backoff_strength and neutral_words"
            )


@dataclass(frozen=True)
class ToxicityModel:
    log_ratios: LogRatios
    intercept: float
    slope: float
    settings: ToxicitySettings


def _normalize_words(texts: pa.Array) -> Words:
    """Tokenize texts into lowercase words, stripping leading and trailing punctuation."""
    words = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"^[^\pL\pN]+|[^\pL\pN\pM]+$", ""
    )
    encoded = normalized.dictionary_encode()
    return words._replace(
        vocabulary=encoded.dictionary, ids=encoded.indices.to_numpy()[words.ids]
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count each word once per document, by group, so that one repetitive text cannot skew its class."""
    for batch in batches:
        for rows, texts in text_blocks(batch["text"]):
            words = _normalize_words(texts)
            vocab_size = len(words.vocabulary)
            doc_idx, word_ids = np.divmod(
                pc.unique(words.owner * vocab_size + words.ids).to_numpy(),
                max(vocab_size, 1),
            )
            groups = batch["group"][rows].to_numpy()[doc_idx]
            counts = {
                name: np.bincount(word_ids[groups == i], minlength=vocab_size)
                for i, name in enumerate(_GROUPS)
            }
            yield pa.record_batch(
                {"word": words.vocabulary.cast(pa.string()), **counts}
            )


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ngrams, word_idx = byte_ngrams(batch["word"])
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        counts = {
            name: np.bincount(inverse, batch[name].to_numpy()[word_idx]).astype(
                np.int64
            )
            for name in _GROUPS
        }
        yield pa.record_batch({"ngram": unique_ngrams.view(np.int64), **counts})


def _ngram_counts(examples: DataFrame) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the sorted n-grams in ``examples`` and their counts per group."""
    counts_ddl = ", ".join(f"{name} long" for name in _GROUPS)
    sums = [F.sum(name).alias(name) for name in _GROUPS]
    word_counts = (
        examples.mapInArrow(_count_words, f"word string, {counts_ddl}")
        .groupBy("word")
        .agg(*sums)
    )
    ngram_counts = (
        word_counts.mapInArrow(_count_ngrams, f"ngram long, {counts_ddl}")
        .groupBy("ngram")
        .agg(*sums)
    )
    table = ngram_counts.select(
        "ngram", *[F.col(name).cast("float") for name in _GROUPS]
    ).toArrow()
    ngrams = table["ngram"].to_numpy().view(np.uint64)
    order = np.argsort(ngrams)
    return ngrams[order], {name: table[name].to_numpy()[order] for name in _GROUPS}


def _log_ratio_per_word(
    spark: SparkSession, log_ratios: LogRatios, settings: ToxicitySettings
) -> Column:
    broadcast_ratios = Shared(spark, log_ratios)

    def compute_log_ratios(texts: pa.Array) -> pa.Array:
        words = _normalize_words(texts)
        word_llr = broadcast_ratios.value.of_words(words.vocabulary)
        toxic, ordinary = (
            np.logaddexp(np.log1p(-rate), np.log(rate) + word_llr)
            for rate in (settings.toxic_rate, settings.stray_rate)
        )
        return pa.array(
            words.per_text((toxic - ordinary)[words.ids])
            / (words.counts + settings.neutral_words)
        )

    return map_texts(compute_log_ratios, "double", F.col("text"))


def _evidence(log_ratio: Column, settings: ToxicitySettings) -> Column:
    """Compress log ratios beyond the ``stray_rate`` baseline with asinh so that outliers cannot skew calibration."""
    return F.asinh(
        log_ratio
        / (settings.stray_rate * math.log(settings.toxic_rate / settings.stray_rate))
    )


def fit_platt_scaling(
    evidence: np.ndarray, is_toxic: np.ndarray, typical: float
) -> tuple[float, float]:
    """Fit a logistic curve's intercept and positive slope using Newton's method with backtracking line search.

    Platt's label smoothing keeps the coefficients finite. Two pseudo-observations are added: a non-toxic one at 0
    and a toxic one at ``typical`` evidence. If the slope is not positive, the curve is refitted on those two alone.
    """
    design = np.column_stack(
        [np.ones(len(evidence) + 2), np.append(evidence / typical, [0, 1])]
    )
    labels = np.append(is_toxic, [False, True])
    targets = np.where(
        labels, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((~labels).sum() + 2)
    )

    def loss(weights: np.ndarray) -> float:
        return (np.logaddexp(0, design @ weights) - targets * (design @ weights)).sum()

    weights = np.zeros(2)
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        step = np.linalg.lstsq(
            (design.T * probs * (1 - probs)) @ design, design.T @ (targets - probs)
        )[0]
        while np.abs(step).max() > 1e-7 and loss(weights + step) >= loss(weights):
            step /= 2
        if np.abs(step).max() <= 1e-7:
            increasing = weights[1] > 0
            return (
                (weights[0], weights[1] / typical)
                if increasing
                else fit_platt_scaling(evidence[:0], is_toxic[:0], typical)
            )
        weights += step
    raise ArithmeticError("The calibration curve did not converge")


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train a toxicity model on the ``text`` of the ``docs`` that have ``labels`` (``doc_id``, ``toxic``).

    A quarter of the examples is held out for calibration; the final language models are then fitted on all examples.
    Null IDs and labels are ignored, and a document with conflicting labels is treated as toxic. If there are no
    labels, every text scores 1/3.
    """
    id_hash = F.xxhash64(F.lit(settings.seed), "doc_id")
    sample = (
        labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .orderBy(id_hash, "doc_id")
        .limit(settings.max_training_docs)
        .withColumn("spare", F.pmod(id_hash, F.lit(_FOLDS)) == 0)
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    ngrams, counts = _ngram_counts(
        examples.selectExpr("text", "int(toxic) + 2 * int(spare) AS group")
    )

    train_ratios = class_log_ratios(
        ngrams, counts["toxic"], counts["ordinary"], settings.backoff_strength
    )
    evidence = _evidence(
        _log_ratio_per_word(docs.sparkSession, train_ratios, settings), settings
    ).alias("evidence")
    holdout = (
        examples.filter("spare").select(evidence, "toxic").toArrow().sort_by("evidence")
    )
    intercept, slope = fit_platt_scaling(
        holdout["evidence"].to_numpy(), holdout["toxic"].to_numpy(), _TYPICAL_EVIDENCE
    )

    toxic_counts, ordinary_counts = (
        counts[name] + counts[f"{name}_spare"] for name in ("toxic", "ordinary")
    )
    log_ratios = class_log_ratios(
        ngrams, toxic_counts, ordinary_counts, settings.backoff_strength
    )
    return ToxicityModel(log_ratios, float(intercept), float(slope), settings)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if ``score`` >= 0.5) and per-word ``log_ratio`` columns to ``docs``.

    Scoring reads only ``text``, in a single pass with no shuffle. Null or empty text gets a log ratio of 0 and the
    corresponding baseline score. Duplicate rows get identical scores, and empty input gives empty output. Input
    columns are preserved unless their names collide with the output columns.
    """
    log_odds = model.intercept + model.slope * _evidence(
        F.col("log_ratio"), model.settings
    )
    log_ratio = _log_ratio_per_word(docs.sparkSession, model.log_ratios, model.settings)
    scored = (
        docs.select(pack_row(docs), log_ratio.alias("log_ratio"))
        .withColumn("score", 1 / (1 + F.exp(-log_odds)))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )
    return unpack_with_results(scored, "score", "predicted", "log_ratio")
