"""Format chats as training text with a loss mask, and parse them back, using only Spark built-ins.

A message is ``<s>role[TEXT]text</s>``. Consecutive turns with the same role are merged into one
message, separated by ``[MORE]``. Markers inside a role or text are escaped with a backslash after
their first character, even if already escaped, so text cannot inject a turn and the round trip is
lossless.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from jobtally.errors import UsageError
from jobtally.llm.corpus import digest
from jobtally.llm.exchange import count_by_key, salted_join, store
from jobtally.llm.expressions import let, make_struct

START, BODY, MORE, END = MARKERS = "<s>", "[TEXT]", "[MORE]", "</s>"

_MARKER_PARTS = [(re.escape(marker[0]), re.escape(marker[1:])) for marker in MARKERS]
_ESCAPE_PATTERN = "|".join(rf"{first}(?=\\*{rest})" for first, rest in _MARKER_PARTS)
_UNESCAPE_PATTERN = "|".join(
    rf"\\(?<={first}\\)(?=\\*{rest})" for first, rest in _MARKER_PARTS
)


def format_chats(
    turns: DataFrame, trained_role: str = "assistant", turns_per_part: int = 512
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``text`` and ``loss_spans``.

    Spans are 0-based, end-exclusive code point ranges covering the texts of ``trained_role``,
    excluding markers. Each conversation yields one row per 0-based ``part`` of ``turns_per_part``
    turns, which bounds row size regardless of conversation length or turn numbering. Messages can
    span parts, so concatenating the parts in order gives the same text as not splitting.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one
    conversation. Null turns sort first, ties are broken by role and then (within a part) by text,
    and duplicate rows are kept. Other columns are ignored.
    """
    if turns_per_part < 1:
        raise UsageError("a part must hold at least one turn")
    filled_cols = [coalesce(name, lit("")).alias(name) for name in ("role", "text")]
    turn = make_struct(
        turn=col("turn"), role=_escape_markers("role"), text=_escape_markers("text")
    )
    part_keys = ["conv_id", "part", "role_before", "role_after"]
    parts = (
        _split_into_parts(turns.select("conv_id", "turn", *filled_cols), turns_per_part)
        .select(*part_keys, turn.alias("turn"))
        .groupBy(*part_keys)
        .agg(sort_array(collect_list("turn")).alias("turns"))
    )
    pieces = _pieces(col("turns"), trained_role)
    return parts.select(
        "conv_id", "part", inline(array(let(pieces, _concat_with_loss_spans)))
    )


def parse_turns(text: Column) -> Column:
    """Parse formatted ``text`` into its original turns, as an array of ``role`` and ``text``.

    When a part is parsed on its own, turns continuing an earlier part's message have a null role.
    """

    def parse_message(sections: Column) -> Column:
        role = when(
            size(sections) > 1,
            _unescape_markers(substr(sections[0], lit(len(START) + 1))),
        )
        body = coalesce(get(sections, 1), substr(sections[0], lit(len(MORE) + 1)))
        texts = split(body, re.escape(MORE))
        return transform(
            texts,
            lambda escaped: make_struct(role=role, text=_unescape_markers(escaped)),
        )

    messages = array_remove(split(text, re.escape(END)), "")
    split_messages = transform(
        messages, lambda message: split(message, re.escape(BODY))
    )
    return flatten(transform(split_messages, parse_message))


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Return the unescaped substring of the formatted ``text`` for each of the ``loss_spans``."""
    return transform(
        loss_spans,
        lambda span: _unescape_markers(
            substring(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def _split_into_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn a ``part``, along with that part's ``role_before`` and ``role_after``.

    Only conversations longer than one part need row numbers.
    """
    # Wrapping the id in a struct makes the join key null-safe.
    keyed = turns.withColumn("chat", struct("conv_id"))
    null_role = lit(None).cast("string")
    single_part_cols = {
        "part": lit(0).cast("bigint"),
        "role_before": null_role,
        "role_after": null_role,
    }
    long_chats = store(
        count_by_key(keyed, "chat").filter(col("copies") > turns_per_part)
    )
    if long_chats.isEmpty():
        return keyed.withColumns(single_part_cols)
    short_chat_turns, long_chat_turns = (
        salted_join(keyed, long_chats, "chat", how, spread_by=["turn"])
        for how in ("left_anti", "left_semi")
    )
    part = expr(f"number DIV {turns_per_part}").alias("part")
    with_parts = _numbered(long_chat_turns).select(*keyed.columns, part)
    with_adjacent_roles = with_parts.join(
        _get_adjacent_roles(with_parts), ["chat", "part"]
    )
    return short_chat_turns.withColumns(single_part_cols).unionByName(
        with_adjacent_roles
    )


def _get_adjacent_roles(turns: DataFrame) -> DataFrame:
    """Return the roles just before and after each ``part`` of a multi-part ``chat``."""
    turn = make_struct(turn=col("turn"), role=_escape_markers("role"))
    part = col("part")
    boundaries = turns.groupBy("chat", "part").agg(
        F.max(turn)["role"].alias("last"), F.min(turn)["role"].alias("first")
    )
    null_role = lit(None).cast("string")
    adjacent_parts = array(
        make_struct(part=part + 1, role_before=col("last"), role_after=null_role),
        make_struct(part=part - 1, role_before=null_role, role_after=col("first")),
    )
    roles = [F.max(name).alias(name) for name in ("role_before", "role_after")]
    return (
        boundaries.select("chat", inline(adjacent_parts))
        .groupBy("chat", "part")
        .agg(*roles)
    )


def _numbered(turns: DataFrame) -> DataFrame:
    """Add a 0-based row ``number`` within each ``chat``, windowing only over partition counts."""
    sort_keys = ["chat", "turn", "role", "tie"]
    # Breaking ties by source partition id lets even identical turns be split across partitions.
    sorted_turns = store(
        turns.withColumn(
            "tie", make_struct(text=digest(col("text")), origin=spark_partition_id())
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumns(
            {"task": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
        .drop("tie")
    )
    preceding_count = F.sum("length").over(
        Window.partitionBy("chat").orderBy("task")
    ) - col("length")
    offsets = (
        sorted_turns.groupBy("chat", "task")
        .agg(count("*").alias("length"), F.min("serial").alias("first"))
        .select("chat", "task", (preceding_count - col("first")).alias("shift"))
    )
    row_number = col("serial") + col("shift")
    return sorted_turns.join(offsets, ["chat", "task"]).withColumn("number", row_number)


def _escape_markers(column: str) -> Column:
    return regexp_replace(column, _ESCAPE_PATTERN, r"$0\\")


def _unescape_markers(text: Column) -> Column:
    return when(
        text.contains("\\"), regexp_replace(text, _UNESCAPE_PATTERN, "")
    ).otherwise(text)


def _pieces(turns: Column, trained_role: str) -> Column:
    """Return each turn's text, the markers ``before`` and ``after`` it, and a ``trained`` flag."""

    def format_turn(turn: Column, index: Column) -> Column:
        prev_role = coalesce(get(turns, index - 1)["role"], "role_before")
        next_role = coalesce(get(turns, index + 1)["role"], "role_after")
        header = concat(lit(START), turn["role"], lit(BODY))
        return make_struct(
            before=when(prev_role == turn["role"], MORE).otherwise(header),
            text=turn["text"],
            after=when(next_role == turn["role"], "").otherwise(END),
            trained=turn["role"] == trained_role,
        )

    return transform(turns, format_turn)


def _concat_with_loss_spans(pieces: Column) -> Column:
    def accumulate_spans(acc: Column, piece: Column) -> Column:
        start = acc["length"] + length(piece["before"])
        end = start + length(piece["text"])
        with_span = concat(acc["spans"], array(make_struct(start=start, end=end)))
        spans = when(piece["trained"], with_span).otherwise(acc["spans"])
        return make_struct(length=end + length(piece["after"]), spans=spans)

    initial = make_struct(
        length=0, spans=array().cast("array<struct<start: int, end: int>>")
    )
    texts = transform(pieces, lambda x: concat(x["before"], x["text"], x["after"]))
    accumulated = aggregate(pieces, initial, accumulate_spans)
    return make_struct(text=array_join(texts, ""), loss_spans=accumulated["spans"])
