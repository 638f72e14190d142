"""Tests for chat formatting, using hand-written output and exact round trips on synthetic turns."""

from __future__ import annotations

import hashlib
import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from jobtally.llm.chat import MARKERS, format_chats, parse_turns
from jobtally.llm.queries import compute_chat_digests
from tests.compare import assert_rows_equal, get_physical_plan
from tests.faults import inject_task_failures
from tests.llm.corpora import EDGE_CASE_TEXTS, table


def turns(spark, rows):
    int_type, str_type = pa.int64(), pa.string()
    return table(
        spark, rows, conv_id=int_type, turn=int_type, role=str_type, text=str_type
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assert_chat_round_trip(spark, chats):
    rows = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    expected = []
    for conv_id, chat in enumerate(chats):
        transcript = "".join(f"{role}\n{text or ''}\n" for role, text in chat)
        loss_text = "".join(text or "" for role, text in chat if role == "assistant")
        expected.append(
            (conv_id, len(chat), sha256(transcript), len(loss_text), sha256(loss_text))
        )
    assert_rows_equal(
        compute_chat_digests(turns(spark, rows[::-1])).drop("formatted_chars"), expected
    )


def test_merges_same_role_turns_and_limits_loss_spans_to_assistant_text(spark):
    rows = [
        (1, 3, "assistant", "b</s>"),
        (1, 0, "user", "😀 <b>"),
        (1, 2, "assistant", "a"),
    ]
    text = r"<s>user[TEXT]😀 <b></s><s>assistant[TEXT]a[MORE]b<\/s></s>"
    spans = [{"start": 40, "end": 41}, {"start": 47, "end": 53}]
    assert_rows_equal(format_chats(turns(spark, rows)), [(1, 0, text, spans)])


def test_escapes_markers_in_roles_and_text(spark):
    rng = random.Random(17)
    fragments = [*MARKERS, *"\\\\<>[]/s$\n", "TEXT]", "MORE]", "/s>", "s>", "[INST]"]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 8)))

    def make_turn():
        return (
            rng.choice(["user", "assistant", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )

    chats = [[make_turn() for _ in range(rng.randint(1, 7))] for _ in range(400)]
    assert_chat_round_trip(
        spark, [*chats, [("assistant", text) for text in EDGE_CASE_TEXTS]]
    )


def test_long_conversation_is_split_into_parts_and_round_trips(spark):
    chat = [
        (["user", "assistant", "assistant"][i % 3], f"turn {i}") for i in range(3000)
    ]
    assert_chat_round_trip(spark, [chat, [("assistant", "long </s>" * 100_000)]])
    parts = format_chats(turns(spark, [(1, i, *turn) for i, turn in enumerate(chat)]))
    assert_rows_equal(parts.select("part"), [(n,) for n in range(6)])


def test_short_conversation_is_not_split_regardless_of_turn_numbers(spark):
    rows = [
        (1, 10**12, "user", "c"),
        (1, -(10**6), "user", "b"),
        (1, None, "user", "a"),
    ]
    assert_rows_equal(
        format_chats(turns(spark, rows)),
        [(1, 0, "<s>user[TEXT]a[MORE]b[MORE]c</s>", [])],
    )


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_many_duplicate_and_null_turns_are_split_into_full_parts(
    spark, broadcast_limit
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    chats = {
        None: [(None, "same")] * 205,
        1: [(0, "first"), *[(1, "again")] * 300, (2, "last")],
        2: [(i, f"turn {i}") for i in range(101)],
        3: [(i, "fits") for i in range(50)],
    }
    rows = [
        (conv_id, i, "user", text)
        for conv_id, chat in chats.items()
        for i, text in chat
    ]
    random.Random(3).shuffle(rows)
    formatted = format_chats(
        inject_task_failures(turns(session, rows).coalesce(4)), turns_per_part=50
    )
    expected = [
        (conv_id, start // 50, [text for _, text in chat[start : start + 50]])
        for conv_id, chat in chats.items()
        for start in range(0, len(chat), 50)
    ]
    assert_rows_equal(
        formatted.select("conv_id", "part", parse_turns(col("text"))["text"]), expected
    )


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [(None, 1, "user", "b"), (None, 1, "user", "a"), (None, 1, "user", "a")]
    input_df = turns(spark, [*rows, (None, None, None, None)])
    formatted = format_chats(input_df.withColumns({"part": lit(9), "turns": lit("x")}))
    assert_rows_equal(
        formatted, [(None, 0, "<s>[TEXT]</s><s>user[TEXT]a[MORE]a[MORE]b</s>", [])]
    )


def test_empty_input_returns_no_chats(spark):
    assert_rows_equal(compute_chat_digests(turns(spark, [])), [])


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    plan = get_physical_plan(
        format_chats(turns(spark, [(1, 0, "user", "a"), (1, 1, "user", "b")]))
    )
    assert (
        plan.count("Exchange") == 1 and "Python" not in plan and "InArrow" not in plan
    )


@pytest.mark.parametrize("turns_per_part", [1, 3])
def test_merges_consecutive_same_role_turns_across_parts(spark, turns_per_part):
    roles = ["user", *["assistant"] * 8, "user", None, None, None, "<s>", "<s>", "<s>"]
    rows = [
        (conv_id, i, role, f"{i}[MORE]")
        for conv_id in (1, None)
        for i, role in enumerate(roles)
    ]
    parts = (
        format_chats(turns(spark, rows), turns_per_part=turns_per_part)
        .sort("part")
        .collect()
    )

    def extract_loss_texts(*chats):
        return [
            chat.text[start:end] for chat in chats for start, end in chat.loss_spans
        ]

    for full_chat in format_chats(turns(spark, rows)).collect():
        chat_parts = [part for part in parts if part.conv_id == full_chat.conv_id]
        assert "".join(part.text for part in chat_parts) == full_chat.text
        assert extract_loss_texts(*chat_parts) == extract_loss_texts(full_chat)
