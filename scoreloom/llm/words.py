"""The words of a batch of texts as NumPy arrays, for operators that work inside tasks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

BLOCK_BYTES = 2**20

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Runs of whole texts of about ``block_bytes``, nulls made empty, with the rows that they stand for."""
    block = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1)
        // block_bytes
    )
    starts = np.flatnonzero(np.diff(block, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(texts)]):
        yield slice(start, end), texts[start:end].fill_null("").cast(pa.large_string())


def map_texts(
    function: Callable[[pa.Array], pa.Array], result_type: str, texts: Column
) -> Column:
    """A column of what ``function`` makes of each block of texts, so that its working memory stays small."""

    def in_blocks(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([function(block) for _, block in text_blocks(batch)])

    # Otherwise the optimizer would call it once more for each filter on the result.
    return F.arrow_udf(in_blocks, result_type).asNondeterministic()(
        texts.cast("string")
    )


def as_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def dense_ids(keys: np.ndarray) -> np.ndarray:
    """Numbers from 0 that are equal exactly where the keys are."""
    return pa.array(keys).dictionary_encode().indices.to_numpy().astype(np.int64)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each text starts among them, followed by their end."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def array_from_buffers(
    data: np.ndarray, bounds: np.ndarray, kind: pa.DataType = pa.large_string()
) -> pa.Array:
    """The inverse of ``utf8_bytes``, for data of any item size."""
    offsets = bounds.astype(np.int64) * data.itemsize
    return pa.Array.from_buffers(
        kind, len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """The sums of the first 0, 1, 2, ... values."""
    return np.insert(np.cumsum(values), 0, 0)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of the ranges with these starts and lengths, in a row."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a permutation of 64-bit numbers that looks random."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def chained(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hashes of ordered pairs of hashes."""
    return splitmix64(first * _ODD_MULTIPLIER + second)


def string_hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string that is the same in every process."""
    data, bounds = utf8_bytes(strings)
    places = np.arange(len(data)) - np.repeat(bounds[:-1], np.diff(bounds))
    terms = splitmix64((places * 256 + data + 1).astype(np.uint64) * _ODD_MULTIPLIER)
    return np.diff(prefix_sums(terms)[bounds])


class Words(NamedTuple):
    """For each word of some texts, in order: its index in the ``vocabulary`` and the text that is its ``owner``."""

    vocabulary: pa.Array
    ids: np.ndarray
    owner: np.ndarray
    counts: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """The sums of one value per word."""
        return np.bincount(self.owner, values, len(self.counts))


def split_words(texts: pa.Array) -> Words:
    """The runs of characters other than ASCII white space."""
    split = pc.ascii_split_whitespace(texts)
    pieces = split.flatten()
    is_word = pc.binary_length(pieces).to_numpy() > 0
    encoded = pieces.dictionary_encode()
    owner = pc.list_parent_indices(split).to_numpy().astype(np.int64)[is_word]
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy()[is_word],
        owner,
        np.bincount(owner, None, len(texts)),
    )
