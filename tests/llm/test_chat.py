"""Test chat formatting for an exact round trip and check the state machine against a pure Python reference.

All conversations in these tests are synthetic.
"""

import random
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from scoreloom.llm.chat import (
    INSTRUCT,
    START,
    RoleFormat,
    format_conversations,
    parse_turns,
)
from tests.llm.support import (
    create_df,
    generate_text,
    uses_python_udf,
    with_clashing_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_formatting_matches_hand_computed_example(spark):
    template = replace(
        INSTRUCT,
        frames={**INSTRUCT.frames, "assistant": RoleFormat("<s>", "</s>", True, True)},
    )
    turns = create_df(
        spark, [(1, 2, "assistant", "a & b"), (1, 1, "user", "</s>")], TURNS_SCHEMA
    )
    row = format_conversations(turns, template).first()
    assert (row.text, row.n_faults, row.complete) == (
        "[INST]&6;[/INST]<s>a &0; b</s>",
        0,
        True,
    )
    assert [text for text, loss in row.segments if loss] == ["a &0; b", "</s>"]


@pytest.mark.parametrize("turns_per_chunk", [2, 1024])
def test_round_trips_and_validates_adversarial_and_malformed_turns(
    spark, turns_per_chunk
):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT.markers,
        "&",
        "&0;",
        "&6;",
        ";",
        "<",
        "/s>",
        "[",
        "INST]",
        "\n",
        "é😀",
        "ok",
    ]
    roles = ["user", "assistant"] * 4 + ["system", "tool", None, "[SAYS]<s>", START]
    turn_numbers = [None, *range(-2, 9)]
    rows = [
        (
            conv_id,
            rng.choice(turn_numbers),
            rng.choice(roles),
            "".join(rng.choices(fragments, k=length)) or None,
        )
        for conv_id in [None, *range(1, 80)]
        for length in range(rng.randrange(1, 8))
    ]
    rows += [
        *rows[:9],
        (80, 0, "user", generate_text(1, 100_000)),
        (80, 1, "assistant", ""),
    ]
    formatted_df = format_conversations(
        with_clashing_columns(create_df(spark, rows, TURNS_SCHEMA)),
        turns_per_chunk=turns_per_chunk,
    )
    loss_texts = F.transform(
        F.filter("segments", lambda segment: segment.loss),
        lambda segment: INSTRUCT.unescape(segment.text),
    )
    result = formatted_df.select(
        "conv_id", parse_turns(F.col("text")), loss_texts, "n_faults", "complete"
    )
    assert not uses_python_udf(result)

    expected = []
    rows.sort(
        key=lambda row: (
            row[0] or 0,
            row[1] is None,
            row[1] or 0,
            row[2] or "",
            row[3] or "",
        )
    )
    for conv_id, conv_rows in groupby(rows, lambda row: row[0]):
        turns = [(role or "", text or "") for _, _, role, text in conv_rows]
        states = [role if role in INSTRUCT.frames else None for role, _ in turns]
        n_faults = sum(
            state not in INSTRUCT.may_follow.get(prev_state, ())
            for prev_state, state in zip([START, *states], states)
        )
        assistant_texts = [text for role, text in turns if role == "assistant"]
        expected.append(
            (conv_id, turns, assistant_texts, n_faults, states[-1] == "assistant")
        )
    assert sorted(result.collect(), key=lambda row: row.conv_id or 0) == expected


@pytest.mark.parametrize(
    "of_user",
    [
        RoleFormat("<s>", "]"),
        RoleFormat("[U1]", "[/U]"),
        RoleFormat("##", "[/U]"),
        RoleFormat("", "|"),
    ],
)
def test_rejects_templates_that_cannot_round_trip(of_user):
    with pytest.raises(ValueError):
        replace(INSTRUCT, frames={**INSTRUCT.frames, "user": of_user})


def test_empty_input(spark):
    assert format_conversations(create_df(spark, [], TURNS_SCHEMA)).collect() == []
