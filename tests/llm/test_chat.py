"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from tenorline.llm import queries
from tenorline.llm.chat import (
    START,
    ChatTemplate,
    Role,
    validate_conversations,
    format_turns,
    assemble_conversations,
    parse_conversation,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    uses_python_udf,
    with_clashing_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate(
    roles=(
        Role("user", "[Q]", after=(START, "assistant")),
        Role("assistant", "$$A", after=("user",), loss=True),
    ),
    opening="<|begin|>",
    end_of_turn="<|end|>",
    other_heading="??",
    loss_on_end=True,
)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_builds_segments_with_loss_mask(spark):
    turns_df = spark.createDataFrame(
        [(1, 1, "assistant", "a </turn> \\"), (1, 0, "user", "hi")], TURNS_SCHEMA
    )
    (chat,) = assemble_conversations(format_turns(turns_df)).collect()
    assert chat.segments == [
        ("<chat>\n### User:\n", False),
        ("hi", False),
        ("</turn>\n", False),
        ("### Assistant:\n", False),
        (r"a <\/turn> \\", True),
        ("</turn>\n", False),
    ]
    (bracket_chat,) = assemble_conversations(
        format_turns(turns_df, BRACKET_TEMPLATE)
    ).collect()
    assert [segment.text for segment in bracket_chat.segments if segment.loss] == [
        r"a </turn> \\",
        "<|end|>\n",
    ]


def test_validates_turn_order_across_blocks(spark, as_on_a_cluster):
    role_names = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": "narrator",
        "-": None,
    }
    expected = {
        "ua": (True, None),
        "suattaua": (True, None),
        "ua" * 200: (True, None),
        "uau": (False, None),
        "a": (False, 0),
        "uasua": (False, 2),
        "uauaa": (False, 4),
        "uxa": (False, 1),
        "-": (False, 0),
    }
    rows = [
        (n, turn - 4, role_names[role], "")
        for n, roles in enumerate(expected)
        for turn, role in enumerate(roles)
    ]
    formatted_df = format_turns(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA), block_turns=4
    )
    assert [
        row[1:] for row in sorted(validate_conversations(formatted_df).collect())
    ] == list(expected.values())
    assert (
        sorted(
            formatted_df.select(
                "conv_id", F.col("position") - 4, "role", F.lit("")
            ).collect()
        )
        == rows
    )


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_round_trips_arbitrary_text_and_roles(spark, template):
    rng = random.Random(1)
    controls = template.control_strings
    parts = [
        *controls,
        *(control[:-1] for control in controls),
        *(control[1:] for control in controls),
        *"\\\n#<$? x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 200_000),
        *("".join(rng.choices(parts, k=rng.randint(1, 8))) for _ in range(1500)),
    ]
    roles = ["user", "assistant", None, "", "User", "odd\nrole \\ </turn>", *controls]
    turns = [(rng.choice(roles), text) for text in texts]
    turns_df = spark.createDataFrame(
        [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    assembled_df = assemble_conversations(format_turns(turns_df, template))
    (chat,) = assembled_df.withColumn(
        "turns", parse_conversation(F.col("text"), template)
    ).collect()
    assert chat.turns == [(role, text or "") for role, text in turns]
    assert not any(
        control in segment.text
        for segment in chat.segments[1::3]
        for control in controls
    )


def test_handles_ties_duplicates_and_null_keys(spark):
    rows = [
        (None, 1, None, "z"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, 1, "user", "b"),
    ]
    rows += [(None, 2**63 - 1, "assistant", "c"), (None, None, "assistant", "a")]
    turns_df = with_clashing_columns(
        spark.createDataFrame(rows[::-1], TURNS_SCHEMA), "state", "position"
    )
    (chat,) = (
        assemble_conversations(format_turns(turns_df))
        .select("conv_id", parse_conversation(F.col("text")))
        .collect()
    )
    assert chat == (None, [row[2:] for row in rows])
    assert queries.chat_digests(turns_df.limit(0)).count() == 0


@pytest.mark.parametrize(
    "change",
    [{"end_of_turn": "@@"}, {"opening": "\\a"}, {"opening": "###"}, {"opening": ""}],
)
def test_rejects_ambiguous_templates(change):
    with pytest.raises(ValueError):
        ChatTemplate(**change)


def test_sample_digests_match_reference(spark, sample_dir):
    conversations_df = queries.read_table(spark, sample_dir, "conversations")
    turns_by_conv_id = {}
    for turn in conversations_df.orderBy("conv_id", "turn").collect():
        turns_by_conv_id.setdefault(turn.conv_id, []).append(turn)
    expected = []
    for conv_id, turns in turns_by_conv_id.items():
        plain_text = "".join(f"{turn.role}\n{turn.text}\n" for turn in turns)
        loss_text = "".join(turn.text for turn in turns if turn.role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(plain_text), len(loss_text), sha256(loss_text))
        )
    digests_df = queries.chat_digests(conversations_df)
    assert sorted(row[:5] for row in digests_df.collect()) == expected
    assert not uses_python_udf(digests_df)
