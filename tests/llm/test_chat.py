"""Tests for chat formatting, verified with an independent parser on synthetic conversations."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from perilgrid.llm import chat
from perilgrid.scratch import materialize
from tests.llm.corpus import with_conflicting_columns
from tests.rows import create_df, values

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "### ",
    "#",
    " ",
    ":",
    "</turn>",
    "</turn",
    ">",
    "\\",
    "\n",
    "assistant",
    "𝒳é",
    "$1",
]


def unescape(text: str) -> str:
    return re.sub(r"\\([\\ >])", r"\1", text)


def parse_turns(text: str) -> list[tuple[str, str]]:
    *turns, remainder = text.split("</turn>\n")
    assert not remainder and all(turn.startswith("### ") for turn in turns)
    return [tuple(map(unescape, turn[4:].split(": ", 1))) for turn in turns]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def make_adversarial_rows() -> list[tuple]:
    rng = random.Random(4)

    def generate_noise() -> str:
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(8)))

    rows = [
        (
            conv_id,
            turn,
            rng.choice(["user", "assistant", generate_noise()]),
            generate_noise(),
        )
        for conv_id in range(150)
        for turn in range(rng.randrange(1, 6))
    ]
    rows += [(500, turn, "assistant", generate_noise()) for turn in range(-20, 200)]
    rows += [(501, 0, "assistant", "long \\ " * 50_000)]
    rows += [
        (502, None, "user", "last"),
        (502, 1, None, None),
        (None, 0, "user", "whose?"),
    ]
    return rows + [(502, 0, "user", "b"), (502, 0, "user", "a"), (502, 0, "user", "a")]


def test_adversarial_conversations_round_trip(spark, plans):
    rows = make_adversarial_rows()
    turns_by_conv_id = {}
    for conv_id, turn, role, text in rows:
        turns_by_conv_id.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    turns_df = with_conflicting_columns(create_df(spark, TURNS_SCHEMA, rows[::-1]))
    formatted_df = materialize(chat.format_chats(turns_df, turns_per_part=16))
    parts = formatted_df.sort("part").collect()
    audit_df = chat.audit_chats(formatted_df)
    audit_by_conv_id = {row.conv_id: tuple(row)[1:] for row in audit_df.collect()}
    assert audit_by_conv_id.keys() == turns_by_conv_id.keys()

    for conv_id, source_turns in turns_by_conv_id.items():
        expected = [(role, text) for _, _, role, text in sorted(source_turns)]
        assistant_texts = [text for role, text in expected if role == "assistant"]
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        text = "".join(part.text for part in conv_parts)
        assert parse_turns(text) == expected
        assert text.count("### ") == text.count("</turn>") == len(expected)
        span_texts = [
            part.text[start : start + n]
            for part in conv_parts
            for start, n in part.loss_spans
        ]
        assert list(map(unescape, span_texts)) == assistant_texts

        transcript = "".join(f"{role}\n{content}\n" for role, content in expected)
        loss_text = "".join(assistant_texts)
        checksums = (digest(transcript), len(loss_text), digest(loss_text))
        assert audit_by_conv_id[conv_id] == (len(expected), *checksums, len(text))
    physical_plans = plans(audit_df)
    assert not [
        node for node in ("Python", "Arrow", "Pandas") if node in physical_plans
    ]


def test_escapes_content_only_where_needed(spark):
    messages = [r"\alpha: fine", r"\alpha </turn>", r"a\\b"]
    turns_df = create_df(
        spark, TURNS_SCHEMA, [(n, 0, "user", text) for n, text in enumerate(messages)]
    )
    assert values(chat.format_chats(turns_df), "conv_id", "text", "n_escaped") == [
        (0, "### user: \\alpha: fine</turn>\n", 0),
        (1, "### user: \\alpha </turn\\></turn>\n", 1),
        (2, "### user: a\\\\\\\\b</turn>\n", 1),
    ]


def test_parse_returns_null_for_malformed_input(spark):
    malformed = [
        "x### u: a</turn>\n",
        "### u: a",
        "### u</turn>\n",
        "### u: a</turn>b</turn>\n",
    ]
    texts_df = create_df(spark, "text string", [(text,) for text in malformed])
    assert values(texts_df, chat.parse(F.col("text"))) == [None] * len(malformed)


def test_handles_empty_input(spark):
    assert chat.audit_chats(
        chat.format_chats(create_df(spark, TURNS_SCHEMA, []))
    ).isEmpty()
