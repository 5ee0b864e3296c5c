"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from orderloom.llm import chat
from orderloom.sources.literals import create_literal_df
from tests.compare import collect_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, has_efficient_native_plan

PART_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in chat.PART_FIELDS.items()
)


def make_text_turns_df(spark, rows):
    return chat.with_text_parts(
        create_literal_df(
            spark, rows, "conv_id long, turn long, role string, text string"
        )
    )


def make_multipart_turns_df(spark, rows):
    return create_literal_df(
        spark,
        rows,
        f"conv_id long, turn long, role string, parts array<struct<{PART_SCHEMA}>>",
    )


def brute_force(rows):
    def compute_digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    conversations, result = defaultdict(list), {}
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        loss_text = "".join(
            text for _, _, role, text in sorted(turns) if role == "assistant"
        )
        full_text = "".join(f"{role}\n{text}\n" for _, _, role, text in sorted(turns))
        result[conv_id] = (
            len(turns),
            compute_digest(full_text),
            len(loss_text),
            compute_digest(loss_text),
        )
    return result


def test_typed_parts_become_ordered_placeholders(spark):
    question = [
        {"type": "image", "uri": "cat.png", "width": 57, "height": 28},
        {"type": "text", "text": "Is 😀 <|image|> loud?"},
        {"type": "audio", "uri": "purr.wav", "seconds": 1.5},
    ]
    answer = [
        {"type": "text", "text": "See:"},
        {"type": "document", "uri": "cats.pdf", "pages": 2},
    ]
    (row,) = chat.format_conversations(
        make_multipart_turns_df(
            spark, [(1, 1, "assistant", answer), (1, 0, "user", question)]
        )
    ).collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|><|image|>\nIs 😀 <\\|image|> loud?\n<|audio|><|im_end|>\n"
        "<|im_start|>assistant<|im_sep|>See:\n<|document|><|im_end|>\n"
    )
    expected = [
        ("image", "cat.png", 3),
        ("audio", "purr.wav", 38),
        ("document", "cats.pdf", 512),
    ]
    assert [tuple(part) for part in row.attachments] == [
        (*part, row.text.index(f"<|{part[0]}|>")) for part in expected
    ]
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "See:\n<|document|>"
    ]
    assert (row.n_turns, row.n_tokens) == (2, 3 + 38 + 512 + 4 + 1 + 2 * 4)


def test_formats_malformed_parts_with_custom_visitor(spark):
    class FixedImageTokensVisitor(chat.PartVisitor):
        def visit_image(self, part):
            return chat.make_flattened_part(F.lit("<|picture|>"), F.lit(576), part)

    parts = [None, {"type": "video", "text": "<"}, {"text": "|"}, {"type": "image"}]
    parts.append({"type": "audio", "seconds": float("nan")})
    messages = make_multipart_turns_df(
        spark, [(1, 0, None, parts), (1, 1, "user", None)]
    )
    (row,) = chat.format_conversations(messages, FixedImageTokensVisitor()).collect()
    assert row.text.startswith(
        "<|im_start|><|im_sep|>\n<\n|\n<|picture|>\n<|audio|><|im_end|>\n<|im_start|>user"
    )
    assert [tuple(part)[:3] for part in row.attachments] == [
        ("image", None, 576),
        ("audio", None, 25),
    ]


def test_adversarial_and_edge_case_messages_round_trip(spark):
    rng = random.Random(11)
    fragments = [
        "<",
        "|",
        "\\",
        "<|im_end|>\n",
        "<|im_start|>",
        "<|im_sep|>",
        "assistant",
        "\n",
        "$1",
        "😀",
    ]

    def make_fuzz_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def make_message():
        role = rng.choice(["user", "assistant", "assistant", None, make_fuzz_text()])
        return (
            rng.choice([None, *range(60)]),
            rng.choice([None, *range(-2, 9)]),
            role,
            make_fuzz_text(),
        )

    rows = [make_message() for _ in range(900)]
    rows += rows[:20]
    rows += [
        (70, i, "assistant", text)
        for i, text in enumerate(
            [*EDGE_CASE_TEXTS, prose(0, 200_000), make_fuzz_text()]
        )
    ]
    messages = make_text_turns_df(spark, rows).withColumns(
        dict.fromkeys(["segment", "message", "long_id"], F.lit("x"))
    )
    digests = chat.audit_formatting(messages)
    assert {row[0]: row[1:5] for row in collect_rows(digests)} == brute_force(rows)
    assert has_efficient_native_plan(digests)


def test_splits_long_conversation_into_segments(spark):
    rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"message {turn}")
        for turn in range(5000)
    ]
    formatted = chat.format_conversations(make_text_turns_df(spark, rows))
    assert collect_rows(formatted.agg(F.count("*"), F.max("n_turns"))) == [(20, 256)]
    assert {
        row[0]: row[1:5]
        for row in collect_rows(chat.compute_conversation_digests(formatted))
    } == brute_force(rows)


def test_empty_input_returns_no_rows(spark):
    assert chat.audit_formatting(make_text_turns_df(spark, [])).collect() == []
