"""Edit-distance similarity self-join on lines, implemented entirely with Spark SQL expressions.

By the pigeonhole principle, if a line is split into ``max_edits + 1`` segments, any line within ``max_edits``
edits contains one of them unchanged. Each line indexes its segments by length class, then probes its own class
and the one below with the substrings where an unchanged segment could occur. Only lines that share a bucket
become candidate pairs.

Templated lines cause skew in the bucket of their common segment. Skewed buckets are split by applying the
pigeonhole principle again: character bigrams are hashed into more classes than the edits can affect, so similar
lines match exactly on at least one class. Buckets that remain skewed (variants a few edits apart) are salted
into tiles.
"""

from dataclasses import dataclass, replace
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.frames import let, materialize

_MAX_EDITS = 30


@dataclass(frozen=True)
class EditJoin:
    """Similarity thresholds and blocking keys for the edit-distance join.

    Lines with at least ``min_chars`` characters match if they are within ``max_edits`` code point edits. That many
    edits would change the meaning of a shorter line, so a pair is allowed one edit if its shorter line is below
    ``min_chars`` but has at least ``one_edit_chars`` characters, and none below that.

    A bucket with more than ``tile_lines`` indexed lines is treated as skewed. This threshold bounds the work per
    join key and does not affect the result.

    Lines with at least ``min_words`` words also match if they differ by one word substitution; see ``word_variants``.
    """

    max_edits: int = 2
    min_chars: int = 24
    tile_lines: int = 256
    min_words: int = 12
    one_edit_chars: int = 12

    def __post_init__(self):
        if (
            not 0 <= self.max_edits <= _MAX_EDITS
            or self.min_chars < self.class_width
            or self.tile_lines < 1
        ):
            raise ValueError(
                f"Need up to {_MAX_EDITS} edits, a positive tile and min_chars of {self.class_width}+"
            )
        if self.min_words < 2 or self.one_edit_chars < 4:
            raise ValueError(
                "min_words must be at least 2, and one_edit_chars at least 4"
            )

    @property
    def short(self) -> "EditJoin":
        """The join configuration for pairs whose shorter line has fewer than ``min_chars`` characters."""
        return replace(
            self, max_edits=min(self.max_edits, 1), min_chars=self.one_edit_chars
        )

    def allowed_edits(self, shorter_length: Column) -> Column:
        edits = F.when(shorter_length >= self.min_chars, self.max_edits)
        return edits.when(
            shorter_length >= self.one_edit_chars, self.short.max_edits
        ).otherwise(0)

    @property
    def class_width(self) -> int:
        return max(4 * self.max_edits, 1)

    @property
    def probes(self) -> list[tuple[int, int]]:
        """The ``(segment, shift)`` pairs to probe, with zero shifts first.

        At least one unchanged segment has no more edits than segments on each side of it. This bounds its shift,
        measured from the nearer end of the line.
        """
        max_shifts = [
            min(segment, self.max_edits - segment)
            for segment in range(self.max_edits + 1)
        ]
        pairs = [
            (segment, shift)
            for segment, limit in enumerate(max_shifts)
            for shift in range(-limit, limit + 1)
        ]
        return sorted(pairs, key=lambda pair: pair[1] != 0)

    def _keys_in_class(
        self, line: Column, length: Column, length_class: Column
    ) -> list[Column]:
        num_segments = self.max_edits + 1
        width = (length_class * self.class_width / num_segments).cast("int")
        keys = []
        for segment, shift in self.probes:
            start = (
                segment * width
                if 2 * segment < num_segments
                else length - (num_segments - segment) * width
            )
            substring = F.substring(line, start + shift + 1, width)
            keys.append(
                F.xxhash64(F.lit(num_segments), length_class, F.lit(segment), substring)
            )
        return keys

    def keys(self, line: Column, length: Column) -> Column:
        """Return the bucket keys a line probes, or null if it is shorter than ``min_chars``.

        The line is indexed under the first ``max_edits + 1`` keys.
        """
        upper, lower = (
            (chars / self.class_width).cast("int")
            for chars in (length, length - self.max_edits)
        )
        upper_keys, lower_keys = (
            self._keys_in_class(line, length, length_class)
            for length_class in (upper, lower)
        )
        probe_keys = F.when(upper == lower, F.array(*upper_keys)).otherwise(
            F.array(*upper_keys, *lower_keys)
        )
        return F.when(length >= self.min_chars, probe_keys)

    def short_keys(self, line: Column, length: Column) -> Column:
        """Return the bucket keys for the ``short`` join.

        Lines of exactly ``min_chars`` characters are included so that they can match shorter lines.
        """
        return F.when(length <= self.min_chars, self.short.keys(line, length))


def _bigram_hashes(line: Column) -> Column:
    """Hash each character bigram. A single edit adds or removes at most four hashes in total."""
    return let(
        F.split(line, ""),
        lambda chars: F.zip_with(chars, F.slice(chars, 2, F.size(chars)), _pair_hash),
    )


def _pair_hash(first: Column, second: Column) -> Column:
    return F.hash(first, second)


def bigram_parity(line: Column) -> Column:
    """Compute a 64-bit parity signature in which each bigram toggles one bit."""
    one = F.expr("1L")
    return F.aggregate(
        _bigram_hashes(line),
        F.expr("0L"),
        lambda acc, x: acc.bitwiseXOR(F.call_function("shiftleft", one, x)),
    )


def _class_sums(line: Column, num_classes: int) -> Column:
    def sum_class(hashes: Column, class_id: int) -> Column:
        class_hashes = F.filter(
            hashes, lambda x: F.pmod(x, F.lit(num_classes)) == class_id
        )
        return F.aggregate(
            class_hashes, F.lit(class_id).cast("long"), lambda acc, x: acc + x
        )

    return let(
        _bigram_hashes(line),
        lambda hashes: F.array(*[sum_class(hashes, i) for i in range(num_classes)]),
    )


def banded_edit_distance(first: Column, second: Column, max_edits: int) -> Column:
    """Compute the edit distance between non-empty strings whose lengths differ by at most ``max_edits``.

    The result is exact up to ``max_edits``; larger distances yield some value above ``max_edits``.

    Uses Myers' bit-parallel algorithm with Hyyrö's diagonal band. Bit vectors with one bit per diagonal encode the
    positive and negative vertical deltas in the current column of the dynamic programming matrix, so each
    character of ``second`` takes only a few machine-word operations.
    """
    diagonals = range(2 * max_edits + 1)
    band_mask = 2 ** len(diagonals) - 1
    padding_mask = 2**max_edits - 1

    def build_state(
        col_index: Column, pos_deltas: Column, neg_deltas: Column, edits: Column
    ) -> Column:
        fields = {
            "number": col_index,
            "rises": pos_deltas.cast("long"),
            "falls": neg_deltas.cast("long"),
            "edits": edits,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    def align(first_chars: Column, second_chars: Column) -> Column:
        length_diff = F.size(first_chars) - F.size(second_chars)

        def advance(state: Column, diag_zero: Column) -> Column:
            horiz_pos = state["falls"].bitwiseOR(
                F.bitwise_not(diag_zero.bitwiseOR(state["rises"]))
            )
            shifted = F.shiftright(diag_zero, 1)
            vert_pos = diag_zero.bitwiseAND(state["rises"]).bitwiseOR(
                F.bitwise_not(shifted.bitwiseOR(horiz_pos))
            )
            dist = state["edits"] + 1 - F.getbit(diag_zero, length_diff + max_edits)
            return build_state(
                state["number"] + 1,
                vert_pos.bitwiseAND(band_mask),
                shifted.bitwiseAND(horiz_pos),
                dist,
            )

        def step(state: Column, char: Column) -> Column:
            def compute_diag_zero(matches: Column) -> Column:
                carry_bits = (
                    matches.bitwiseAND(state["rises"]) + state["rises"]
                ).bitwiseXOR(state["rises"])
                return (
                    carry_bits.bitwiseOR(matches)
                    .bitwiseOR(state["falls"])
                    .bitwiseAND(band_mask)
                )

            band_chars = [
                F.get(first_chars, state["number"] + (diagonal - max_edits))
                for diagonal in diagonals
            ]
            matches = reduce(
                add,
                [
                    F.when(other == char, 2**bit).otherwise(0)
                    for bit, other in enumerate(band_chars)
                ],
            )
            return let(
                let(matches, compute_diag_zero),
                lambda diag_zero: advance(state, diag_zero),
            )

        initial_state = build_state(
            F.lit(0),
            F.lit(band_mask - padding_mask),
            F.lit(padding_mask),
            F.abs(length_diff),
        )
        return F.aggregate(second_chars, initial_state, step)["edits"]

    return let(
        F.array(F.split(first, ""), F.split(second, "")),
        lambda pair: align(pair[0], pair[1]),
    )


def bucket_entries(keyed_lines: DataFrame, config: EditJoin) -> DataFrame:
    """Explode each line's bucket keys into rows of ``place``, ``key`` and the ``indexed`` and ``short`` flags."""

    def explode_keys(keys_col: str, max_edits: int, is_short: bool) -> DataFrame:
        df = keyed_lines.select(
            "place",
            F.posexplode(keys_col).alias("probe", "key"),
            F.lit(is_short).alias("short"),
        )
        return df.select(
            "place", "key", (F.col("probe") <= max_edits).alias("indexed"), "short"
        )

    return explode_keys("keys", config.max_edits, False).union(
        explode_keys("short_keys", config.short.max_edits, True)
    )


def shared_buckets(entries: DataFrame, config: EditJoin) -> DataFrame:
    """Return each ``key`` that has an indexed entry and at least one other entry, with its number of ``tiles``."""
    counts = entries.groupBy("key").agg(
        F.count_if("indexed").alias("indexed"), F.count("*").alias("entries")
    )
    num_tiles = F.ceil(F.col("indexed") / config.tile_lines).cast("int")
    return counts.filter("indexed > 0 AND entries > 1").select(
        "key", num_tiles.alias("tiles")
    )


def _split_bucket_entries(lines: DataFrame, config: EditJoin) -> DataFrame:
    """Return bucket entries with ``length`` and ``parity``. In skewed buckets, emit one entry per bigram class."""
    line = F.col("line")

    def compute_sums_if_skewed(max_edits: int, is_short: bool) -> Column:
        is_skewed = F.exists(
            "buckets",
            lambda bucket: (bucket["tiles"] > 1) & (bucket["short"] == is_short),
        )
        return F.when(is_skewed, _class_sums(line, 4 * max_edits + 1))

    signatures = lines.select(
        "place",
        "buckets",
        F.length(line).alias("length"),
        bigram_parity(line).alias("parity"),
        compute_sums_if_skewed(config.max_edits, False).alias("sums"),
        compute_sums_if_skewed(config.short.max_edits, True).alias("short_sums"),
    )
    class_sums = F.when(F.col("short"), F.col("short_sums")).otherwise(F.col("sums"))
    subkeys = F.when(
        F.col("tiles") > 1,
        F.transform(class_sums, lambda class_sum: F.xxhash64("key", class_sum)),
    )
    return signatures.select(
        "place", "length", "parity", "sums", "short_sums", F.inline("buckets")
    ).select(
        "place",
        "length",
        "parity",
        "indexed",
        F.explode(F.coalesce(subkeys, F.array("key"))).alias("key"),
    )


def aligned_candidates(lines: DataFrame, config: EditJoin) -> DataFrame:
    """Compute the edit distance of each distinct candidate pair.

    Returns the ``earlier`` and ``later`` positions, their distance in ``edits`` and the ``allowed`` maximum.

    ``lines`` must contain ``place``, ``line`` and each line's shared ``buckets``. The probe-index join carries
    no text and emits only pairs that pass the length and parity filters.
    """
    split_entries = materialize(_split_bucket_entries(lines, config), "line-entries")
    entries = split_entries.join(
        materialize(shared_buckets(split_entries, config), "line-buckets"), "key"
    )
    index = (
        entries.filter("indexed")
        .withColumn("tile", F.pmod(F.hash("place"), "tiles"))
        .alias("index")
    )
    probes = entries.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    ).alias("probe")
    allowed_edits = config.allowed_edits(F.col("index.length"))
    candidates = (
        probes.join(index, ["key", "tile"])
        .filter(F.expr("probe.length - index.length").between(0, allowed_edits))
        .filter(F.expr("bit_count(probe.parity ^ index.parity)") <= 4 * allowed_edits)
        .filter("probe.length > index.length OR probe.place > index.place")
        .selectExpr(
            "least(probe.place, index.place) AS earlier",
            "greatest(probe.place, index.place) AS later",
        )
        .distinct()
    )
    for side in ("earlier", "later"):
        candidates = candidates.join(
            lines.selectExpr(f"place AS {side}", f"line AS {side}_line"), side
        )
    edits = banded_edit_distance(
        F.col("earlier_line"), F.col("later_line"), config.max_edits
    )
    min_len = F.least(F.length("earlier_line"), F.length("later_line"))
    return candidates.select(
        "earlier",
        "later",
        edits.alias("edits"),
        config.allowed_edits(min_len).alias("allowed"),
    )
