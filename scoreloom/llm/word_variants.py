"""Link long near-duplicate lines that differ by a single word, regardless of character edit distance.

Substituting one word leaves either the prefix or the suffix unchanged, so only lines that share one are candidates.
Candidates are split into a few parts, and variants match on all but one. Leave-one-out hashes are computed only for
the words in that part, and variants share one such hash. Each line is linked to the first line in its group rather
than to every member, so the cost scales with the number of words instead of the number of pairs.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.frames import NOT_SPACE, SPACE, let, broadcast_if_small, materialize

_PARTS = 8


def affix_keys(line: Column, min_words: int) -> Column:
    """Hash the first and last ``min_words // 2`` words of a line. Return null if it has under ``min_words`` words.

    Variants have identical spacing, so either all of them need whitespace normalization or none do.
    """

    def hash_affixes(text: Column) -> Column:
        affixes = [
            F.substring_index(F.trim(text), " ", direction * (min_words // 2))
            for direction in (1, -1)
        ]
        return F.array(
            *[F.xxhash64(F.lit(i), affix) for i, affix in enumerate(affixes)]
        )

    def has_min_words(separator: str) -> Column:
        return line.rlike(
            f"^{SPACE}*+(?:{NOT_SPACE}++{separator}){{{min_words - 1}}}{NOT_SPACE}"
        )

    normalized = F.regexp_replace(line, f"{SPACE}+", " ")
    return F.when(has_min_words(" "), hash_affixes(line)).when(
        has_min_words(f"{SPACE}++"), hash_affixes(normalized)
    )


def _split_line_parts(lines: DataFrame) -> DataFrame:
    """Split lines at spaces into one row per ``part``, with two hashes (``hash``, ``check``) of the other parts."""
    part_names = [f"part_{i}" for i in range(_PARTS)]
    bounds = [(F.col("size") / _PARTS * i).cast("int") for i in range(_PARTS + 1)]
    part_texts = [
        F.array_join(F.slice("pieces", start + 1, end - start), " ")
        for start, end in pairwise(bounds)
    ]

    def build_part_struct(name: str) -> Column:
        context = [
            F.lit(name),
            "size",
            *[other for other in part_names if other != name],
        ]
        return F.struct(
            F.col(name).alias("part"),
            F.xxhash64(*context).alias("hash"),
            F.hash(*context).alias("check"),
        )

    return (
        lines.select("place", F.split("line", " ").alias("pieces"))
        .withColumn("size", F.size("pieces"))
        .withColumns(dict(zip(part_names, part_texts)))
        .select("place", F.inline_outer(F.array(*map(build_part_struct, part_names))))
    )


def differing_parts(lines: DataFrame) -> DataFrame:
    """Return the parts from ``_split_line_parts`` for which the rest of the line matches another line.

    Only these parts can contain a substituted word.
    """
    parts = materialize(_split_line_parts(lines), "line-parts")
    duplicate_hashes = materialize(
        parts.groupBy("hash").count().filter("count > 1").select("hash"), "line-rests"
    )
    return materialize(
        parts.join(broadcast_if_small(duplicate_hashes), "hash"), "differing-parts"
    )


def _leave_one_out_hashes(hash_func: Callable[..., Column], hash_col: str) -> Column:
    """For each word in ``words``, hash ``hash_col``, ``spacing`` and all other words with their positions."""

    def leave_one_out(hashes: Column) -> Column:
        combined_hash = F.aggregate(
            hashes, hash_func(hash_col, "spacing"), lambda acc, x: acc.bitwiseXOR(x)
        )
        return let(
            combined_hash,
            lambda combined: F.transform(hashes, lambda x: combined.bitwiseXOR(x)),
        )

    return let(
        F.transform("words", lambda word, position: hash_func(position, word)),
        leave_one_out,
    ).alias(hash_col)


def word_links(lines: DataFrame) -> DataFrame:
    """Return (``earlier``, ``later``) positions linking each single-word variant to the first line in its group.

    ``lines`` contains each distinct ``line`` and its position (``place``). A line has at most one link per word,
    and the rest of the line is compared using a 96-bit hash.
    """
    group_keys = ["hash", "check"]
    tokenized = differing_parts(lines).select(
        "place",
        *group_keys,
        F.regexp_extract_all("part", F.lit(f"{NOT_SPACE}+"), 0).alias("words"),
        F.regexp_replace("part", f"{NOT_SPACE}+", "w").alias("spacing"),
    )
    hash_pairs = F.arrays_zip(
        _leave_one_out_hashes(F.xxhash64, "hash"),
        _leave_one_out_hashes(F.hash, "check"),
    )
    signatures = tokenized.select("place", F.inline(hash_pairs))
    groups = signatures.groupBy(*group_keys).agg(
        F.min("place").alias("earlier"), F.count("*").alias("members")
    )
    linked = signatures.join(
        materialize(groups.filter("members > 1"), "line-families").hint("shuffle_hash"),
        group_keys,
    )
    return linked.filter("place > earlier").select(
        "earlier", F.col("place").alias("later")
    )
