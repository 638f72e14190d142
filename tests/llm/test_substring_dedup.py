"""Tests for substring deduplication against brute-force n-gram counting."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from jobtally.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    make_numbered_documents,
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def assert_matches_brute_force(spark, texts, window):
    words_by_doc = list(map(words_of, texts))
    ngrams_by_doc = [
        [tuple(w[i : i + window]) for i in range(len(w) - window + 1)]
        for w in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    rows_by_id = collect_by_doc_id(
        remove_repeated_passages(make_numbered_documents(spark, texts), window)
    )
    for doc_id, words in enumerate(words_by_doc):
        starts = [
            i
            for i, ngram in enumerate(ngrams_by_doc[doc_id])
            if ngram_counts[ngram] > 1
        ]
        removed_positions, row = {
            start + n for start in starts for n in range(window)
        }, rows_by_id[doc_id]
        assert (row["n_words"], row["n_removed"]) == (
            len(words),
            len(removed_positions),
        )
        assert words_of(row["text"]) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        span_starts = sorted(
            i for i in removed_positions if i - 1 not in removed_positions
        )
        assert [span["start"] for span in row["removed_spans"]] == span_starts


@pytest.mark.parametrize("window", [1, 2, 9, 10])
def test_random_texts_from_small_vocabulary_match_brute_force(spark, window):
    rng = random.Random(window)
    vocabulary = (
        ["a", "b"]
        if window > 2
        else [str(n) for n in range(2000 if window == 1 else 50)]
    )
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 40))) for _ in range(40)]
    assert_matches_brute_force(spark, texts + EDGE_CASE_TEXTS, window)


def test_detects_passages_at_every_offset_unless_shorter_than_window(spark):
    generator, texts = TextGenerator(3), []
    for length in (34, 35, 36, 60):
        for offset in range(19):
            passage = generator.words(length)
            for prefix_length in (offset, 3 * offset % 18):
                words = [
                    *generator.words(prefix_length),
                    f"<{len(texts)}",
                    *passage,
                    f"{len(texts)}>",
                ]
                texts.append(generator.pick.choice([" ", "\n", " \t"]).join(words))
    assert_matches_brute_force(spark, texts, 35)


def test_handles_high_frequency_passages_and_long_texts(huge_spark):
    generator = TextGenerator(4)
    shared_passage = generator.text(50)
    duplicate_text = generator.text(40)
    texts = [f"{shared_passage} {generator.text(20)}" for _ in range(400)] + [
        duplicate_text
    ] * 400
    texts += [f"{generator.text(60_000)} {shared_passage} last", "again " * 5_000]
    assert_matches_brute_force(huge_spark, texts, 35)


def test_preserves_remaining_whitespace_and_counts_duplicate_rows_as_repeats(spark):
    rows = [
        (1, " x\ty a b c\nz "),
        (None, "a  b\nc"),
        (2, None),
        *[(3, "p q r")] * 2,
        (4, "A b c"),
    ]
    assert_rows_equal(
        remove_repeated_passages(documents(spark, rows), 3).select("doc_id", "text"),
        [(1, " x\ty z "), (None, ""), (2, None), (3, ""), (3, ""), (4, "A b c")],
    )
