"""Tests that formatted conversations round-trip exactly. All turns are synthetic."""

import hashlib
import random

import pyarrow as pa
from pyspark.sql import functions as F

from shelfwise.llm import chat
from shelfwise.llm.queries import conversation_audit
from tests.llm.support import EDGE_CASE_TEXTS, by_id, table, with_conflicting_columns


def make_conversations(spark, rows):
    columns = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return table(spark, rows, **columns)


def generate_adversarial_texts(count):
    rng = random.Random(0)
    fragments = [
        *chat.MARKERS,
        *(m[1:] for m in chat.MARKERS),
        *"[<\\\\ a\n$",
        "<|endoftext|>",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


def test_markers_are_inserted_between_separately_encoded_texts(
    spark, vocabulary, tokenize
):
    rows = [
        (1, 1, "assistant", " Hi."),
        (1, 0, "user", "Say </s> "),
        (1, 2, "tool", "4"),
    ]
    example = chat.format_conversations(
        make_conversations(spark, rows), vocabulary
    ).first()
    segments = ["<s>", "[INST]", r"Say <\/s> ", "[/INST]", "[REPLY]", " Hi.", "</s>"]
    segments += ["[ROLE]", "tool", "[/ROLE]", "4", "[/TURN]"]
    expected = [
        (token, segment in (" Hi.", "</s>"))
        for segment in segments
        for token in (
            [vocabulary.size + chat.MARKERS.index(segment)]
            if segment in chat.MARKERS
            else tokenize(segment)
        )
    ]
    assert list(zip(example.input_ids, example.loss_mask)) == expected


def test_escaping_removes_all_markers_and_is_reversible(spark):
    texts = table(
        spark, ((text,) for text in generate_adversarial_texts(2000)), text=pa.string()
    )
    for text, escaped in texts.select("text", chat.escape(F.col("text"))).collect():
        assert not any(marker in escaped for marker in chat.MARKERS)
        assert chat.unescape(escaped) == text


def test_edge_case_turns_round_trip_in_sort_order(spark, vocabulary):
    roles = ["user", "assistant", "system", None, "[/ROLE]x", "Assistant"]
    texts = [*EDGE_CASE_TEXTS, *generate_adversarial_texts(150)]
    rows = [
        (n % 5 or None, n % 7 or None, roles[n % 6], text)
        for n, text in enumerate(texts)
    ]
    rows += rows[:20]
    turns = with_conflicting_columns(
        make_conversations(spark, rows), "part", "count", "turns", "number"
    )
    decoded = chat.decode_examples(
        chat.format_conversations(turns, vocabulary), vocabulary
    )
    actual = by_id(decoded, "conv_id")
    assert actual.keys() == {row[0] for row in rows}
    for conv_id, row in actual.items():
        conv_turns = [
            (turn or 99, role or "", text or "")
            for c, turn, role, text in rows
            if c == conv_id
        ]
        expected = [(role, text) for _, role, text in sorted(conv_turns)]
        assert row.turns == expected
        assert row.loss_text == "".join(
            text for role, text in expected if role == "assistant"
        )


def test_long_conversation_is_split_without_losing_turns(spark, vocabulary):
    num_turns = 2 * chat.MAX_TURNS + 5
    rows = [(7, 0, "assistant", f"{n:05}") for n in range(num_turns)] + [
        (8, 10**12, "user", "short")
    ]
    turns = make_conversations(spark, rows)
    decoded = chat.decode_examples(
        chat.format_conversations(turns, vocabulary), vocabulary
    )
    assert sorted(
        decoded.select("conv_id", "part", "parts", F.size("turns")).collect()
    ) == [
        (7, 0, 3, chat.MAX_TURNS),
        (7, 1, 3, chat.MAX_TURNS),
        (7, 2, 3, 5),
        (8, 0, 1, 1),
    ]
    audit = by_id(conversation_audit(turns), "conv_id")[7]
    loss_text = "".join(text for *_, text in rows[:num_turns])
    assert (audit.n_turns, audit.loss_chars) == (num_turns, len(loss_text))
    assert audit.loss_sha256 == hashlib.sha256(loss_text.encode()).hexdigest()


def test_empty_input_returns_no_examples(spark):
    assert conversation_audit(make_conversations(spark, [])).collect() == []
