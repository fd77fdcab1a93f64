"""Bin-pack document pieces into sequences using Martello-Toth reduction followed by best-fit decreasing.

Pieces of equal length are interchangeable, so the whole corpus is one bin-packing instance with at most
``capacity`` distinct lengths. Spark counts the pieces by length. Reduction and best fit turn those counts into
patterns, each shared by any number of sequences, and Spark assigns the pieces of each length to the patterns'
slots. The size of the packing plan depends only on the capacity, and no space is wasted at partition boundaries.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from itertools import chain, islice, repeat
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoreloom.llm.frames import materialize, pack_row, unpack_with_results
from scoreloom.llm.tokenizing import token_pieces
from scoreloom.operators.core.frames import small_frame
from scoreloom.operators.core.ordered import shuffled_rank

CONTEXT_TOKENS = 2048

_SLOTS_SCHEMA = "length long, first long, last long, each long, first_sequence long, first_offset long, dominant boolean"


class Pattern(NamedTuple):
    """A layout repeated ``sequences`` times, with ``runs`` of (length, piece count) and ``free`` unused tokens."""

    free: int
    sequences: int
    runs: tuple[tuple[int, int], ...]


class _PieceInventory:
    """Counts of unassigned pieces, keyed by length."""

    def __init__(self, counts: Mapping[int, int]):
        self.counts = +Counter(counts)
        self.lengths = sorted(self.counts)

    def _spare(self, lengths: Iterator[int], reserved: Sequence[int]) -> Iterator[int]:
        return chain.from_iterable(
            repeat(length, self.counts[length] - reserved.count(length))
            for length in lengths
        )

    def longest(self, free_space: int, reserved: Sequence[int]) -> int:
        """Return the length of the longest unreserved piece that fits in ``free_space``, or 0 if none fits."""
        indices = reversed(range(bisect_left(self.lengths, free_space + 1)))
        return next(self._spare(map(self.lengths.__getitem__, indices), reserved), 0)

    def can_fit(
        self, num_pieces: int, free_space: int, reserved: Sequence[int], over: int = 0
    ) -> bool:
        """Check whether ``num_pieces`` unreserved pieces, all longer than ``over``, fit together in ``free_space``."""
        indices = range(bisect_left(self.lengths, over + 1), len(self.lengths))
        shortest = list(
            islice(
                self._spare(map(self.lengths.__getitem__, indices), reserved),
                num_pieces,
            )
        )
        return len(shortest) == num_pieces and sum(shortest) <= free_space

    def remove(self, length: int, num_pieces: int) -> None:
        self.counts[length] -= num_pieces
        if not self.counts[length]:
            self.lengths.remove(length)


def _dominant_set(
    inventory: _PieceInventory, length: int, capacity: int
) -> list[int] | None:
    """Return a dominant set of up to three piece lengths that includes ``length``, or None if none is found.

    These pieces are guaranteed to share a sequence in some optimal packing. Set A dominates set B if B can be
    partitioned so that each group is no longer than a distinct piece of A: swapping them never adds a sequence.
    """
    free_space = capacity - length
    second = inventory.longest(free_space, [length])
    if not second:
        return [length]
    if second == free_space:
        return [length, second]
    if inventory.can_fit(3, free_space, [length]):
        return None
    short_lengths = inventory.lengths[
        : bisect_left(inventory.lengths, free_space // 2 + 1)
    ]
    candidates = (
        candidate
        for candidate in short_lengths
        if inventory.counts[candidate] > (candidate == length)
    )
    if all(
        candidate + inventory.longest(free_space - candidate, [length, candidate])
        <= second
        for candidate in candidates
    ):
        return [length, second]
    third = inventory.longest(free_space - second, [length, second])
    if third and not inventory.can_fit(2, free_space, [length], over=third):
        return [length, second, third]
    return None


def fix_dominant_sets(
    counts: Mapping[int, int], capacity: int
) -> tuple[list[Pattern], Counter]:
    """Apply Martello-Toth reduction and return the fixed patterns and the remaining piece counts.

    Removing pieces only removes alternatives, so a dominant set is repeated as often as the inventory allows.
    """
    inventory = _PieceInventory(counts)
    fixed_patterns = []
    previous_count = None
    while previous_count != len(fixed_patterns):
        previous_count = len(fixed_patterns)
        for length in inventory.lengths[::-1]:
            while inventory.counts[length] and (
                piece_lengths := _dominant_set(inventory, length, capacity)
            ):
                runs = tuple(Counter(piece_lengths).items())
                num_sequences = min(
                    inventory.counts[piece_length] // num_pieces
                    for piece_length, num_pieces in runs
                )
                for piece_length, num_pieces in runs:
                    inventory.remove(piece_length, num_pieces * num_sequences)
                fixed_patterns.append(
                    Pattern(capacity - sum(piece_lengths), num_sequences, runs)
                )
    return fixed_patterns, +inventory.counts


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign pieces, longest first, to the fullest sequence they fit in, updating identical sequences in bulk."""
    patterns: list[Pattern] = []
    for length, remaining in sorted(counts.items(), reverse=True):
        while remaining:
            index = bisect_left(patterns, (length,))
            best_fit = (
                patterns.pop(index)
                if index < len(patterns)
                else Pattern(capacity, remaining, ())
            )
            pieces_per_sequence = min(best_fit.free // length, remaining)
            num_sequences = min(best_fit.sequences, remaining // pieces_per_sequence)
            insort(
                patterns,
                Pattern(
                    best_fit.free - pieces_per_sequence * length,
                    num_sequences,
                    (*best_fit.runs, (length, pieces_per_sequence)),
                ),
            )
            if best_fit.runs and num_sequences < best_fit.sequences:
                insort(
                    patterns,
                    best_fit._replace(sequences=best_fit.sequences - num_sequences),
                )
            remaining -= num_sequences * pieces_per_sequence
    return patterns


def _slots(counts: Mapping[int, int], capacity: int) -> Iterator[tuple]:
    """Yield one slot row per pattern run, with the 1-based rank range of the same-length pieces assigned to it."""
    fixed_patterns, remaining_counts = fix_dominant_sets(counts, capacity)
    assigned_counts, sequence_id = Counter(), 0
    for index, pattern in enumerate(
        fixed_patterns + best_fit_decreasing(remaining_counts, capacity)
    ):
        offset = 0
        for length, pieces_per_sequence in pattern.runs:
            first_rank = assigned_counts[length] + 1
            assigned_counts[length] += pieces_per_sequence * pattern.sequences
            yield length, first_rank, assigned_counts[
                length
            ], pieces_per_sequence, sequence_id, offset, index < len(fixed_patterns)
            offset += pieces_per_sequence * length
        sequence_id += pattern.sequences


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 42) -> DataFrame:
    """Assign each row of ``pieces`` to a sequence and an offset, based on its ``length``.

    Adds ``sequence_id``, ``offset`` (pieces are contiguous) and ``dominant`` (whether the sequence is a dominant
    set). Input columns with these names are replaced and others pass through. The seed breaks ties between
    pieces of equal length, duplicate rows are placed separately, and empty input produces empty output.
    Raises ValueError if any length is null or outside the range 1 to ``capacity``.
    """
    rows = materialize(
        pieces.select(pack_row(pieces), F.col("length").cast("long").alias("length")),
        "pieces",
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    counts = dict(rows.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")

    slots = small_frame(pieces.sparkSession, _slots(counts, capacity), _SLOTS_SCHEMA)
    assigned = (
        shuffled_rank(rows, ["length"], ["row"], "packing", seed, sum(counts.values()))
        .join(F.broadcast(slots), "length")
        .filter("place BETWEEN first AND last")
        .withColumns(
            {
                "sequence_id": F.expr("first_sequence + (place - first) DIV each"),
                "offset": F.expr("first_offset + (place - first) % each * length"),
            }
        )
    )
    return unpack_with_results(assigned, "sequence_id", "offset", "dominant")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def packing_layout(
    docs: DataFrame, tokenizer_file: str | None = None, capacity: int = CONTEXT_TOKENS
) -> DataFrame:
    """Pack the ``token_pieces`` of ``docs``, replacing ``ids`` with ``ids_crc32``, for a loader that re-tokenizes."""
    pieces = token_pieces(docs, capacity, tokenizer_file)
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )
