"""Format conversations for training using a declarative chat template.

A template defines a finite-state machine, whose state is the role of the latest turn, and the markers
that delimit each role's text. Every turn is validated against the state machine and rendered as text
segments, each with a loss mask flag. After an invalid transition, validation resumes from that turn's
role, so all violations in a conversation are reported and no text is dropped.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreloom.llm.frames import text_or_empty

START = "<start>"
UNKNOWN = "<unknown>"
TURNS_PER_CHUNK = 1024


@dataclass(frozen=True)
class RoleFormat:
    """The markers around a role's text, and whether the text and closing marker contribute to the training loss."""

    opening: str
    closing: str
    learn_text: bool = False
    learn_closing: bool = False


@dataclass(frozen=True)
class Template:
    """Chat template with per-role formats (``frames``), allowed transitions (``may_follow``) and final states.

    Unrecognised roles use the ``UNKNOWN`` format, with the role name and ``role_end`` prepended to the text.
    Within text, ``&`` and all markers are escaped as ``&<number>;`` so content cannot be parsed as a marker.
    """

    frames: Mapping[str, RoleFormat]
    may_follow: Mapping[str, tuple[str, ...]]
    final_states: tuple[str, ...]
    role_end: str = "[SAYS]"

    def __post_init__(self):
        opening_markers = [fmt.opening for fmt in self.frames.values()]
        closing_markers = {
            self.role_end,
            *(fmt.closing for fmt in self.frames.values()),
        }
        if UNKNOWN not in self.frames or len(
            set(opening_markers) - closing_markers
        ) < len(opening_markers):
            raise ValueError(
                "A template needs a frame for unknown roles, and an opening of its own for each frame"
            )
        if any(not marker or re.search(r"[&;0-9]", marker) for marker in self.markers):
            raise ValueError(
                "Markers may not be empty or hold the characters of an escape: & ; and digits"
            )
        for first, second in product(self.markers, repeat=2):
            overlaps = any(
                second.startswith(first[offset:]) for offset in range(1, len(first))
            )
            if overlaps or (first != second and first in second):
                raise ValueError(
                    f"The markers {first!r} and {second!r} overlap, so they could not be read back"
                )

    @property
    def markers(self) -> list[str]:
        role_markers = [
            marker
            for fmt in self.frames.values()
            for marker in (fmt.opening, fmt.closing)
        ]
        return list(dict.fromkeys([*role_markers, self.role_end]))

    def _escapes(self) -> list[tuple[Column, Column]]:
        return [
            (F.lit(token), F.lit(f"&{index};"))
            for index, token in enumerate(["&", *self.markers])
        ]

    def escape(self, text: Column) -> Column:
        return reduce(lambda acc, pair: F.replace(acc, *pair), self._escapes(), text)

    def unescape(self, text: Column) -> Column:
        return reduce(
            lambda acc, pair: F.replace(acc, *reversed(pair)),
            reversed(self._escapes()),
            text,
        )

    def of_state(self, state: Column, field: str) -> Column:
        """Look up ``field`` in the ``RoleFormat`` for ``state``."""
        map_args = [
            F.lit(item)
            for role, fmt in self.frames.items()
            for item in (role, getattr(fmt, field))
        ]
        return F.create_map(*map_args)[state]


INSTRUCT = Template(
    frames={
        "system": RoleFormat("<<SYS>>", "<</SYS>>"),
        "user": RoleFormat("[INST]", "[/INST]"),
        "assistant": RoleFormat("<s>", "</s>", learn_text=True),
        "tool": RoleFormat("[TOOL]", "[/TOOL]"),
        UNKNOWN: RoleFormat("[ROLE]", "[/ROLE]"),
    },
    may_follow={
        START: ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user", "tool"),
        "tool": ("assistant", "tool"),
    },
    final_states=("assistant",),
)


def _segment(text: Column, loss: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"))


def _with_previous_state(turns: DataFrame, turns_per_chunk: int) -> DataFrame:
    """Add the ``previous`` state. Each conversation chunk is sorted separately; only its last state carries over."""
    chunk_number = F.floor(F.col("turn") / turns_per_chunk)
    chunked_df = turns.withColumn(
        "chunk", F.struct("conv_id", "order.unnumbered", chunk_number.alias("number"))
    )
    chunk_window = Window.partitionBy("chunk.conv_id").orderBy("chunk")
    entry_states_df = (
        chunked_df.groupBy("chunk")
        .agg(F.max_by("state", "order").alias("last"))
        .select("chunk", F.lag("last", default=START).over(chunk_window).alias("entry"))
    )
    turn_window = Window.partitionBy("chunk").orderBy("order", "text")
    return chunked_df.join(entry_states_df, "chunk").withColumns(
        {
            "previous": F.coalesce(F.lag("state").over(turn_window), "entry"),
            "position": F.struct(
                "chunk.unnumbered",
                "chunk.number",
                F.row_number().over(turn_window).alias("row"),
            ),
        }
    )


def format_turns(
    turns: DataFrame,
    template: Template = INSTRUCT,
    turns_per_chunk: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Format each row of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``). Conversations can be any length.

    Returns ``conv_id``, ``turn``, a sortable ``position``, the resulting ``state``, whether the transition
    is ``allowed``, and the turn's ``segments`` as ``(text, loss)`` structs. Other input columns are ignored.

    Null texts and roles are treated as empty. Null turn numbers sort last, and ties are broken by role and text.
    Duplicates are retained. Rows with a null ``conv_id`` form one conversation. Empty input produces empty output.
    """
    role, state = F.col("role"), F.col("state")
    cleaned_df = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    states_df = cleaned_df.withColumns(
        {
            "state": F.when(role.isin(list(template.frames)), role).otherwise(UNKNOWN),
            "order": F.struct(
                F.col("turn").isNull().alias("unnumbered"), "turn", "role"
            ),
        }
    )
    transitions = [
        (F.col("previous") == prev) & state.isin(list(roles))
        for prev, roles in template.may_follow.items()
    ]
    role_prefix = F.when(
        state == UNKNOWN, F.concat(template.escape(role), F.lit(template.role_end))
    ).otherwise("")
    segments = F.array(
        _segment(
            F.concat(template.of_state(state, "opening"), role_prefix), F.lit(False)
        ),
        _segment(
            template.escape(F.col("text")), template.of_state(state, "learn_text")
        ),
        _segment(
            template.of_state(state, "closing"),
            template.of_state(state, "learn_closing"),
        ),
    )
    return _with_previous_state(states_df, turns_per_chunk).select(
        "conv_id",
        "turn",
        "position",
        "state",
        F.array_contains(F.array(*transitions), True).alias("allowed"),
        segments.alias("segments"),
    )


def format_conversations(
    turns: DataFrame,
    template: Template = INSTRUCT,
    turns_per_chunk: int = TURNS_PER_CHUNK,
) -> DataFrame:
    """Aggregate ``format_turns`` output into one training example per conversation, which must fit in one row.

    Returns ``conv_id``, ``text``, ``segments``, the number of invalid transitions (``n_faults``), and
    whether the conversation ends in a final state (``complete``).
    """
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "segments")))
    return (
        format_turns(turns, template, turns_per_chunk)
        .groupBy("conv_id")
        .agg(
            F.flatten(sorted_turns["segments"]).alias("segments"),
            F.count_if(~F.col("allowed")).alias("n_faults"),
            F.max_by("state", "position")
            .isin(list(template.final_states))
            .alias("complete"),
        )
        .select(
            "conv_id",
            F.array_join("segments.text", "").alias("text"),
            "segments",
            "n_faults",
            "complete",
        )
    )


def parse_turns(text: Column, template: Template = INSTRUCT) -> Column:
    """Parse a formatted conversation back into an array of ``(role, text)`` structs, one per turn."""

    def parse_turn(raw_turn: Column, role: str, fmt: RoleFormat) -> Column:
        markers_length = len(fmt.opening) + len(fmt.closing)
        role_name, body = F.lit(role), F.substring(
            raw_turn, len(fmt.opening) + 1, F.length(raw_turn) - markers_length
        )
        if role == UNKNOWN:
            role_name, body = (
                F.substring_index(body, template.role_end, side) for side in (1, -1)
            )
        return F.when(raw_turn.startswith(fmt.opening), F.array(role_name, body))

    opening_pattern = "|".join(
        re.escape(fmt.opening) for fmt in template.frames.values()
    )
    escaped_turns = F.transform(
        F.split(text, f"(?={opening_pattern})"),
        lambda raw_turn: F.coalesce(
            *[parse_turn(raw_turn, role, fmt) for role, fmt in template.frames.items()]
        ),
    )
    return F.transform(
        escaped_turns,
        lambda turn: F.struct(
            template.unescape(turn[0]).alias("role"),
            template.unescape(turn[1]).alias("text"),
        ),
    )


def audit_conversations(
    formatted_df: DataFrame, template: Template = INSTRUCT
) -> DataFrame:
    """Compute checksums of the ``format_conversations`` output for reconciliation against its input.

    ``turns_sha256`` hashes the role and text of every turn parsed from the formatted text, each followed by a
    newline. ``loss_sha256`` and ``loss_chars`` cover the unescaped text that contributes to the training loss.
    """
    loss_text = F.array_join(
        F.filter("segments", lambda segment: segment["loss"])["text"], ""
    )
    parsed_df = formatted_df.withColumns(
        {
            "turns": parse_turns(F.col("text"), template),
            "learned": template.unescape(loss_text),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed_df.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
        "n_faults",
        "complete",
    )
