"""Tests for chat formatting, using hand-computed examples and round trips. All turns and attachments are synthetic."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from patronage.llm.chat import (
    PART_SCHEMA,
    compute_conversation_digests,
    format_conversations,
    parse_turns,
    text_to_parts,
)
from patronage.runtime import create_small_df
from tests.llm.corpora import with_conflicting_columns

TURN_SCHEMA = "conv_id bigint, turn bigint, role string"
EDGE_CASE_FRAGMENTS = [
    *"<>/&;\\\n😀l",
    "turn",
    "role",
    "amp;",
    "lt;",
    "</turn>\n",
    "<turn><role>",
    "</role>",
    "<image/>",
    "### A:",
]


def make_part(
    kind: str | None,
    text=None,
    uri=None,
    width=None,
    height=None,
    seconds=None,
    pages=None,
) -> tuple:
    return kind, text, uri, width, height, seconds, pages


def test_attachments_become_placeholders_with_uris_and_token_counts(spark):
    image_part = make_part("image", uri="a.png", width=1024, height=513)
    user_parts = [
        make_part("text", "See <b>"),
        image_part,
        make_part("audio", uri="b", seconds=1.5),
    ]
    assistant_parts = [
        make_part("video", "no <image/>"),
        None,
        make_part("document", uri="c.pdf", pages=3),
        make_part("image", width=-1),
    ]
    turns_df = create_small_df(
        spark,
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
        f"{TURN_SCHEMA}, parts array<{PART_SCHEMA}>",
    )
    formatted_df = format_conversations(turns_df)
    [row] = formatted_df.collect()
    assert row.formatted == (
        "<turn><role>user</role>See <b><image/><audio/></turn>\n"
        "<turn><role>assistant</role>no &lt;image/><document/><image/></turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [
        "no &lt;image/><document/><image/>"
    ]
    expected_attachments = [(0, "image", "a.png", 1024), (0, "audio", "b", 50)]
    expected_attachments += [(1, "document", "c.pdf", 1536), (1, "image", None, 256)]
    assert (
        list(map(tuple, row.attachments)) == expected_attachments
        and row.attachment_tokens == 2866
    )
    assert "Python" not in formatted_df._jdf.queryExecution().executedPlan().toString()


def test_escaping_prevents_marker_injection_across_parts(spark):
    rng = random.Random(14)
    cases = [
        [
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(4)))
            for _ in range(5)
        ]
        for _ in range(2000)
    ]
    rows = [
        (conv_id, 0, role, [make_part("text", text) for text in texts])
        for conv_id, (role, *texts) in enumerate(cases)
    ]
    formatted_df = format_conversations(
        create_small_df(spark, rows, f"{TURN_SCHEMA}, parts array<{PART_SCHEMA}>")
    )
    for conv_id, text, turns in formatted_df.select(
        "conv_id", "formatted", parse_turns(F.col("formatted"))
    ).collect():
        assert (
            list(map(tuple, turns))
            == [(cases[conv_id][0], "".join(cases[conv_id][1:]))]
            and "<image/>" not in text
        )


def test_digests_match_edge_case_conversations_across_segments(spark):
    conversations = {
        1: [
            (-1, "system", None),
            (0, None, "who"),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "user", "tie"),
        ],
        2: [
            (turn, ("user", "assistant")[turn % 2], f"</turn>😀{turn}&")
            for turn in [*range(300), 10**15]
        ],
        3: [(0, "assistant", "é" * 300_000), (None, "assistant", "last")],
        None: [(0, "user", "")],
    }
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    turns_df = create_small_df(
        spark, random.Random(15).sample(rows, len(rows)), f"{TURN_SCHEMA}, text string"
    ).repartition(3)
    turns_df = with_conflicting_columns(turns_df, "segment end content").withColumn(
        "parts", text_to_parts(F.col("text"))
    )
    segments_df = format_conversations(turns_df, turns_per_segment=64)
    assert segments_df.agg(F.max("n_turns")).first()[0] == 64
    digests = {
        row.conv_id: row[1:6]
        for row in compute_conversation_digests(segments_df).collect()
    }
    assert digests.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        escaped = (
            (role or "", (text or "").replace("&", "&amp;").replace("<", "&lt;"))
            for _, role, text in turns
        )
        formatted = "".join(
            f"<turn><role>{role}</role>{text}</turn>\n" for role, text in escaped
        )
        assert digests[conv_id] == (
            len(turns),
            transcript_digest,
            len(loss_text),
            loss_digest,
            len(formatted),
        )
    assert (
        compute_conversation_digests(format_conversations(turns_df.limit(0))).collect()
        == []
    )
