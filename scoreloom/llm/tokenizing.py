"""Tokenize documents and split the token ids into pieces that fit a model's context window."""

import json
import os
from collections.abc import Iterator
from contextlib import suppress
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tiktoken import Encoding
from tokenizers import Tokenizer

from scoreloom.llm.frames import text_or_empty
from scoreloom.llm.words import (
    concat_ranges,
    prefix_sums,
    array_from_buffers,
    text_blocks,
)

# Pre-tokenization regex that byte-level BPE applies before merging bytes.
_BYTE_LEVEL_SPLIT = r"""(?>'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _is_plain_byte_bpe(config: dict) -> bool:
    """Check whether the tokenizer uses only standard byte-level pre-tokenization and merges in token id order."""
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if pre_tokenizer.get("type") != "ByteLevel" or "merges" not in model:
        return False
    unsupported_options = [
        config.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        ),
    ]
    if any(unsupported_options):
        return False
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return merged_ids == sorted(merged_ids)


def fast_encoding(config: dict) -> Encoding | None:
    """Convert a plain byte-level BPE to a tiktoken encoding, which is several times faster; otherwise return None."""
    if not _is_plain_byte_bpe(config):
        return None
    # The vocabulary stores printable non-space bytes as themselves, and the n-th remaining byte as code point 256 + n.
    escaped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(escaped_bytes, 256))
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    vocabulary = config["model"]["vocab"].items()
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): rank
        for token, rank in vocabulary
        if token not in special_tokens
    }
    return Encoding(
        "byte_bpe",
        pat_str=_BYTE_LEVEL_SPLIT,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def token_ids(
    texts: list[str], tokenizer_json: str, tiktoken_encoding: Encoding | None
) -> list[np.ndarray]:
    """Encode each text as token ids without adding special tokens, using tiktoken when possible."""
    if tiktoken_encoding:
        # tiktoken's regex engine fails on a million consecutive spaces, so fall back to the Hugging Face tokenizer.
        with suppress(ValueError):
            return [
                tiktoken_encoding.encode_to_numpy(text, allowed_special="all")
                for text in texts
            ]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return [
        np.uint32(tokenizer.encode(text, add_special_tokens=False).ids)
        for text in texts
    ]


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, capacity: int
) -> pa.RecordBatch:
    piece_counts = -(-token_counts // capacity)
    doc_indices = np.repeat(np.arange(len(token_counts)), piece_counts)
    piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
    end = (
        token_counts[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": array_from_buffers(
                ids, prefix_sums(end - start), pa.large_binary()
            ).cast(pa.binary()),
        }
    )


def token_pieces(
    docs: DataFrame,
    capacity: int,
    tokenizer_file: str | None = None,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize each row of ``docs`` (``doc_id``, ``text``), append ``eos_token_id`` and split to fit ``capacity``.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the rest are full.
    Returns ``doc_id``, the 0-based ``piece`` index, its ``start`` offset in the document, its ``length``, and its
    ``ids`` as little-endian uint32 values.

    A null or empty text yields only ``eos_token_id``. Every row is treated as a document, including duplicates
    and rows with a null id. Other columns are ignored, and empty input produces empty output. The tokenizer is
    broadcast, so executors do not need the tokenizer file.
    """
    tokenizer_json = Path(tokenizer_file or default_tokenizer_file()).read_text(
        encoding="utf-8"
    )
    broadcast_tokenizer = docs.sparkSession.sparkContext.broadcast(
        (tokenizer_json, fast_encoding(json.loads(tokenizer_json)))
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in text_blocks(batch["text"]):
                encoded = token_ids(texts.to_pylist(), *broadcast_tokenizer.value)
                token_counts = np.int64([*map(len, encoded)])
                ids = np.insert(
                    np.concatenate(encoded), np.cumsum(token_counts), eos_token_id
                ).astype("<u4", copy=False)
                yield _split_into_pieces(
                    batch["doc_id"][rows], ids, token_counts + 1, capacity
                )

    texts = docs.select(
        docs["doc_id"].cast("long").alias("doc_id"), text_or_empty().alias("text")
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )
