"""Two byte-level Kneser-Ney models of words, one per class, that back off to a shared model.

Each n-gram is one byte of a word plus the seven preceding bytes, packed into 64 bits with the most recent byte
in the lowest bits. A mask then drops the oldest byte, and a right shift extracts the context.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from scoreloom.llm.words import concat_ranges, utf8_bytes

ORDER = 8
DISCOUNT = 0.75

# Sentinel bytes that never occur in valid UTF-8.
_WORD_START, _WORD_END = 0xFE, 0xFF
_BYTE = np.uint64(8)


def byte_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte and end-of-word marker, along with the word index of each n-gram."""
    data, offsets = utf8_bytes(words)
    lengths = np.diff(offsets) + 1
    symbols = np.insert(data, offsets[1:], _WORD_END).astype(np.uint64)
    positions = concat_ranges(np.zeros_like(lengths), lengths)
    ngrams = symbols.copy()
    for lag in range(1, ORDER):
        lagged = np.where(
            positions >= lag,
            np.roll(symbols, lag),
            (positions == lag - 1) * np.uint64(_WORD_START),
        )
        ngrams |= lagged << np.uint64(8 * lag)
    return ngrams, np.repeat(np.arange(len(words)), lengths)


def _discount_counts(
    ngrams: np.ndarray, counts: np.ndarray, strength: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the discounted conditional probabilities and backoff weights for sorted, distinct n-grams."""
    contexts = ngrams >> _BYTE
    context_idx = np.cumsum(contexts != np.roll(contexts, 1))
    context_totals = np.bincount(context_idx, counts)[context_idx] + strength
    backoff_mass = (
        DISCOUNT * np.bincount(context_idx, counts > 0)[context_idx] + strength
    )
    return (
        np.maximum(counts - DISCOUNT, 0) / context_totals,
        backoff_mass / context_totals,
    )


def interpolated_probabilities(
    ngrams: np.ndarray, counts: np.ndarray, order: int = ORDER
) -> np.ndarray:
    """Compute Kneser-Ney probabilities for sorted, distinct n-grams. Lower orders use continuation counts."""
    if order == 0:
        return np.full(len(ngrams), 1 / 256)
    lower_order_ngrams = ngrams & np.uint64(256 ** (order - 1) - 1)
    suffixes, suffix_idx, continuation_counts = np.unique(
        lower_order_ngrams, return_inverse=True, return_counts=True
    )
    lower_order_probs = interpolated_probabilities(
        suffixes, continuation_counts, order - 1
    )[suffix_idx]
    discounted_probs, backoff = _discount_counts(ngrams, counts)
    return discounted_probs + backoff * lower_order_probs


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, defaults: np.ndarray
) -> np.ndarray:
    if not len(keys):
        return defaults
    idx = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[idx] == query_keys, values[idx], defaults)


class LogRatios(NamedTuple):
    """Log-likelihood ratios between two classes, for seen n-grams and for unseen n-grams with a seen context.

    For unseen n-grams the shared model cancels out, leaving the ratio of the two backoff weights.
    """

    ngrams: np.ndarray
    of_ngram: np.ndarray
    contexts: np.ndarray
    of_context: np.ndarray

    def of_words(self, words: pa.Array) -> np.ndarray:
        ngrams, word_idx = byte_ngrams(words)
        unique_ngrams, inverse = np.unique(ngrams, return_inverse=True)
        fallback = _look_up(
            self.contexts,
            self.of_context,
            unique_ngrams >> _BYTE,
            np.zeros(len(unique_ngrams)),
        )
        return np.bincount(
            word_idx,
            _look_up(self.ngrams, self.of_ngram, unique_ngrams, fallback)[inverse],
            len(words),
        )


def class_log_ratios(
    ngrams: np.ndarray, pos_counts: np.ndarray, neg_counts: np.ndarray, strength: float
) -> LogRatios:
    """Compute log-likelihood ratios from the positive and negative class counts of sorted, distinct n-grams.

    Each class discounts its counts and assigns the freed mass, plus ``strength`` pseudocounts per context, to
    the pooled model. As a result, an expression that is rare in both classes favors neither.
    """
    is_seen = pos_counts + neg_counts > 0
    ngrams = ngrams[is_seen]
    pos_counts = pos_counts[is_seen]
    neg_counts = neg_counts[is_seen]
    pooled_probs = interpolated_probabilities(ngrams, pos_counts + neg_counts)
    contexts, first_idx = np.unique(ngrams >> _BYTE, return_index=True)
    ngram_ratios = np.zeros(len(ngrams), np.float32)
    context_ratios = np.zeros(len(contexts), np.float32)
    for sign, counts in ((1, pos_counts), (-1, neg_counts)):
        discounted_probs, backoff = _discount_counts(ngrams, counts, strength)
        ngram_ratios += sign * np.log(discounted_probs + backoff * pooled_probs)
        context_ratios += sign * np.log(backoff[first_idx])
    return LogRatios(ngrams, ngram_ratios, contexts, context_ratios)
