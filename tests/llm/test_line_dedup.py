"""Tests and brute-force reference implementations for line deduplication by edit distance."""

from __future__ import annotations

import random
import re
import time
from string import ascii_lowercase

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, length
from jobtally.llm import similar_lines
from tests.llm.corpora import collect_by_doc_id, make_numbered_documents, table

LINE = "All rights are reserved by the made-up publisher of this page."


def apply_random_edits(rng, text, num_edits, alphabet="abé😀"):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randint(0, 1) :]
        )
    return text


def find_removed_lines_brute_force(texts, max_edits, min_length):
    line_rows = [
        (doc_id, *line)
        for doc_id, text in enumerate(texts)
        for line in enumerate(text.split("\n"))
    ]
    with duckdb.connect() as connection:
        connection.register(
            "lines", pa.table(list(zip(*line_rows)), names=["doc", "place", "line"])
        )
        return connection.sql(f"""SELECT a.doc, a.place, bool_or(a.line = b.line)
            FROM lines a JOIN lines b ON (b.doc, b.place) < (a.doc, a.place)
            WHERE a.line = b.line OR (least(length(a.line), length(b.line)) >= {min_length}
                AND abs(length(a.line) - length(b.line)) <= {max_edits}
                AND levenshtein(a.line, b.line) <= {max_edits})
            GROUP BY 1, 2 ORDER BY 1, 2""").fetchall()


def test_equal_length_lines_are_balanced_across_passes(spark, monkeypatch):
    monkeypatch.setattr(similar_lines, "_LETTERS_PER_PASS", 10_000)
    rng = random.Random(10)
    lines = ["".join(rng.choices(ascii_lowercase, k=300)) for _ in range(100)]
    lines_df = (
        make_numbered_documents(spark, lines)
        .toDF("id", "line")
        .withColumn("length", length("line"))
    )
    passes = similar_lines._plan_passes({25: 30_000})
    key_counts = [
        similar_lines._build_segment_keys(lines_df, slots, 5, 3, indexed=False).count()
        for slots in passes
    ]
    assert sum(key_counts) == 100 * 96 and max(key_counts) < 0.4 * sum(key_counts)


def find_similar_docs_brute_force(docs):
    max_edits_sql = "greatest(length(text), length(other)) DIV 20"
    join_condition = expr(
        f"earlier < doc_id AND levenshtein(text, other, int({max_edits_sql})) >= 0"
    )
    return set(
        collect_by_doc_id(
            docs.join(docs.toDF("earlier", "other"), join_condition, "left_semi")
        )
    )
