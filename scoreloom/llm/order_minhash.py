"""Order MinHash text sketches, and banded alignment to verify candidate matches.

A text is represented as a sequence of k-mers: runs of k lowercase words. Each k-mer is labelled with its
occurrence index to account for repetition. A sketch entry selects the few labelled k-mers that rank lowest under
one random permutation and hashes them in text order. Two texts match on an entry only if they contain those
k-mers in the same order, which relates the collision probability to their edit similarity.
"""

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from scoreloom.llm.words import chained, splitmix64, split_words, string_hashes

_MAX_CELLS_PER_BATCH = 2**20
_COLUMNS_AT_ONCE = 512


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return the 32-bit hashes of the lowercased words in each text."""
    words = split_words(texts)
    word_hashes = string_hashes(pc.utf8_lower(words.vocabulary)).astype("<u4")[
        words.ids
    ]
    return np.split(word_hashes, np.cumsum(words.counts)[:-1])


def fingerprint(codes: np.ndarray) -> int:
    return int.from_bytes(
        hashlib.blake2b(codes, digest_size=8).digest(), "little", signed=True
    )


def hash_kmer_occurrences(kmers: np.ndarray) -> np.ndarray:
    """Hash each k-mer with its occurrence index so that repeats are distinct. First occurrences are unchanged."""
    sorted_kmers = np.sort(kmers)
    if (sorted_kmers[1:] != sorted_kmers[:-1]).all():
        return kmers
    occurrence_idx = np.empty(len(kmers), np.uint64)
    occurrence_idx[np.argsort(kmers, kind="stable")] = np.arange(
        len(kmers)
    ) - np.searchsorted(sorted_kmers, sorted_kmers)
    return np.where(occurrence_idx > 0, chained(kmers, occurrence_idx), kmers)


def banded_distance(left: np.ndarray, right: np.ndarray, max_edits: int) -> int | None:
    """Return the edit distance between two sequences, or None if it exceeds ``max_edits``.

    Computes only the diagonals reachable within ``max_edits``, one column at a time, using integer bit vectors.
    """
    shorter, longer = sorted((left, right), key=len)
    edits = length_diff = len(longer) - len(shorter)
    if length_diff > max_edits:
        return None
    margin = (max_edits - length_diff) // 2
    band_width = length_diff + 2 * margin + 1
    # Myers' notation: vp/vn mark +1/-1 vertical deltas, hp +1 horizontal deltas, and d0 zero diagonal deltas.
    band_mask = (1 << band_width) - 1
    target_bit = 1 << (margin + length_diff)
    vn = (1 << margin) - 1
    vp = band_mask ^ vn
    for start in range(0, len(shorter), _COLUMNS_AT_ONCE):
        symbols = shorter[start : start + _COLUMNS_AT_ONCE].tolist()
        top_row = start - margin
        match_masks = dict.fromkeys(symbols, 0)
        for row, symbol in enumerate(
            longer[max(top_row, 0) : top_row + len(symbols) + band_width].tolist(),
            max(-top_row, 0),
        ):
            if symbol in match_masks:
                match_masks[symbol] |= 1 << row
        for column, symbol in enumerate(symbols):
            matches = match_masks[symbol] >> column
            d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
            hp = vn | (band_mask ^ (d0 | vp))
            d0_shifted = d0 >> 1
            vp = (d0 & vp) | (band_mask ^ (d0_shifted | hp))
            vn = d0_shifted & hp
            edits += not d0 & target_bit
        if edits > max_edits:
            return None
    return edits


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash sketching and similarity checks for near-duplicate detection.

    Texts are near duplicates if ``1 - edits / length >= threshold``, using the longer k-mer sequence's length.

    A sketch has ``entries`` entries of ``kmers_per_entry`` k-mers each. With the defaults, the false negative rate
    (no matching entry) is about 1 in 4,000 at the threshold and 1 in 200 million at a similarity of 0.9.
    """

    kmer_words: int = 5
    threshold: float = 0.8
    entries: int = 24
    kmers_per_entry: int = 3
    seed: int = 42

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.kmer_words, self.entries, self.kmers_per_entry) < 1
        ):
            raise ValueError("Need a threshold above 0 and up to 1, and positive sizes")

    def kmers(self, codes: np.ndarray) -> np.ndarray:
        """Return a text's k-mer hashes in order. A text with fewer than ``kmer_words`` words yields one k-mer."""
        num_kmers = max(len(codes) - self.kmer_words + 1, 1)
        hashes = np.ones(num_kmers, np.uint64)
        for offset in range(min(self.kmer_words, len(codes))):
            hashes = (
                hashes * np.uint64(0x9E3779B97F4A7C15)
                + codes[offset : offset + num_kmers]
            )
        return splitmix64(hashes)

    def permutations(self) -> np.ndarray:
        """Return one odd multiplier per sketch entry, each defining a permutation of the 64-bit integers."""
        return (
            chained(
                np.full(self.entries, self.seed, np.uint64),
                np.arange(self.entries, dtype=np.uint64),
            )
            | 1
        )

    def sketches(self, texts: list[np.ndarray]) -> np.ndarray:
        """Return a matrix with one row of sketch entries per text."""
        permutations = self.permutations()
        samples = np.zeros((len(texts), self.entries, self.kmers_per_entry), np.uint64)
        for sample, word_hashes in zip(samples, texts):
            kmers = self.kmers(word_hashes)
            labelled_kmers = hash_kmer_occurrences(kmers)
            batch_size = max(_MAX_CELLS_PER_BATCH // len(kmers), 1)
            for start in range(0, self.entries, batch_size):
                ranks = np.outer(
                    permutations[start : start + batch_size], labelled_kmers
                )
                min_indices = _pop_smallest_indices(
                    ranks, min(self.kmers_per_entry, len(kmers))
                )
                sample[start : start + batch_size, : min_indices.shape[1]] = kmers[
                    np.sort(min_indices)
                ]
        entries = permutations
        for position in range(self.kmers_per_entry):
            entries = chained(entries, samples[:, :, position])
        return entries.view(np.int64)

    def allowed_edits(self, kmers: int) -> int:
        return int((1 - self.threshold) * kmers + 1e-9)

    def similarity(self, left: np.ndarray, right: np.ndarray) -> float | None:
        """Return the k-mer edit similarity of two word hash arrays, or None if it is below the threshold.

        Each k-mer missing from the other text costs an edit. That lower bound seeds the band width, which then
        doubles up to the edit limit.
        """
        left, right = self.kmers(left), self.kmers(right)
        max_length = max(len(left), len(right))
        max_edits = self.allowed_edits(max_length)
        band_width = max_length - len(
            np.intersect1d(
                hash_kmer_occurrences(left),
                hash_kmer_occurrences(right),
                assume_unique=True,
            )
        )
        while band_width <= max_edits:
            band_width = 2 * band_width + 16
            if (
                edits := banded_distance(left, right, min(band_width, max_edits))
            ) is not None:
                return 1 - edits / max_length
        return None


def _pop_smallest_indices(ranks: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of each row's ``count`` smallest values, overwriting those values in place."""
    indices = np.empty((len(ranks), count), int)
    rows = np.arange(len(ranks))
    for column in range(count):
        indices[:, column] = min_indices = ranks.argmin(axis=1)
        ranks[rows, min_indices] = 2**64 - 1
    return indices
