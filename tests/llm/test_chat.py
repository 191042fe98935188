"""Tests for turn spans and loss masks across chat templates. All chat turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm import plain
from tests.support import assert_rows
from tocsin.llm import chat, chat_template
from tocsin.session import create_local_df

SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *chat_template.CONTROL_STRINGS,
    "\\",
    "[",
    "<",
    "/s>",
    "INST]",
    "1",
    "2",
    "\n",
    "🙂",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)
ROLES = st.sampled_from(list(chat_template.TURN_MARKERS)) | TEXTS


def messages(*texts: str) -> list[dict]:
    return [
        {"role": ("user", "assistant")[n % 2], "content": text}
        for n, text in enumerate(texts)
    ]


def extract_turn_texts(formatted: str, turns: list[dict]) -> list[str | None]:
    return [t["text_end"] and formatted[t["text_begin"] : t["text_end"]] for t in turns]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.fixed_dictionaries({"role": ROLES, "content": TEXTS}), min_size=1, max_size=5
    )
)
def test_arbitrary_turns_are_located_and_round_trip(conversation):
    formatted, turns, rewrites_history = chat.locate_turns(
        chat_template.render, conversation
    )
    assert chat_template.parse(formatted) == conversation and not rewrites_history
    assert (
        "".join(formatted[turn["begin"] : turn["end"]] for turn in turns) == formatted
    )
    for text, message in zip(
        extract_turn_texts(formatted, turns), conversation, strict=True
    ):
        assert chat_template.unescape(text) == message["content"]
        assert not any(control in text for control in chat_template.CONTROL_STRINGS)


def test_locates_turns_when_template_trims_without_escaping():
    def template(turns):
        return "".join(
            f"<{turn['role']}>\n{turn['content'].strip()}\n" for turn in turns
        )

    formatted, turns, rewrites_history = chat.locate_turns(
        template, messages("user", " <user>\n2 ")
    )
    assert (
        extract_turn_texts(formatted, turns) == ["user", "<user>\n2"]
        and not rewrites_history
    )


def test_detects_template_that_drops_earlier_reasoning():
    def template(turns):
        history = [turn["content"].rpartition("~")[2] for turn in turns[:-1]]
        return "".join(f"({text})" for text in [*history, turns[-1]["content"]])

    formatted, turns, rewrites_history = chat.locate_turns(
        template, messages("q", "hm~a", "r", "so~b")
    )
    assert (formatted, rewrites_history) == ("(q)(a)(r)(so~b)", True)
    assert extract_turn_texts(formatted, turns) == ["q", None, "r", "so~b"]


def test_preserves_loss_spans_when_template_moves_end_marker(spark):
    def template(turns):
        return "".join(f"({turn['content']})" for turn in turns) + "END"

    turns_df = create_local_df(
        spark, [(1, 0, "user", "q"), (1, 1, "assistant", "a")], SCHEMA
    )
    row = chat.format_conversations(turns_df, chat.ChatFormat(template)).first()
    assert (row.formatted, row.loss_spans, row.rewrites_history) == (
        "(q)(a)END",
        [(4, 5)],
        True,
    )


@pytest.mark.parametrize("part_turns", [2, 4, 1_000])
def test_handles_edge_cases_and_splits_long_conversations(
    spark, many_partitions, part_turns
):
    conversations = {
        1: [
            (n, ("user", "assistant")[n % 2], text)
            for n, text in enumerate(plain.ODD_TEXTS)
        ],
        2: [
            (0, None, "a"),
            (0, "tool", "a"),
            (0, "tool", "b"),
            (None, "assistant", "last"),
        ],
        3: [(7, "assistant", "same")] * 41,
        None: [(-5, "system", "s"), (9, "assistant", plain.random_text(1, 50_000))],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns = create_local_df(spark, rows[::-1], SCHEMA).repartition(3)
    turns = turns.withColumns(
        dict.fromkeys(["part", "place", "content"], F.lit("clash"))
    )
    formatted_df = chat.format_conversations(
        turns, chat.ChatFormat(part_turns=part_turns)
    )
    parts = formatted_df.orderBy("part").collect()
    assert max(len(part.turns) for part in parts) <= part_turns

    expected = []
    for conv_id, turns in conversations.items():
        conversation = [
            {"role": role or "", "content": text or ""} for _, role, text in turns
        ]
        rendered = chat_template.render(conversation)
        assert (
            "".join(part.formatted for part in parts if part.conv_id == conv_id)
            == rendered
        )
        transcript = "".join(
            f"{turn['role']}\n{turn['content']}\n" for turn in conversation
        )
        loss_text = "".join(
            turn["content"] for turn in conversation if turn["role"] == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        expected.append(
            (
                conv_id,
                len(conversation),
                digests[0],
                len(loss_text),
                digests[1],
                len(rendered),
                False,
            )
        )
    assert_rows(chat.audit_formatted(formatted_df), expected)


def test_handles_empty_input(spark):
    assert chat.audit_formatted(
        chat.format_conversations(create_local_df(spark, [], SCHEMA))
    ).isEmpty()
