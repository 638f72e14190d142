"""Tests for byte-level BPE, using round trips and tiktoken as the reference implementation."""

from __future__ import annotations

import hashlib
import random
import struct
import unicodedata
from functools import cache

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from jobtally.errors import UsageError
from jobtally.llm.bpe import (
    Vocabulary,
    decode_documents,
    encode_documents,
    encode_word,
    read_vocabulary,
)
from jobtally.llm.pretokens import WORD_PATTERN, split_texts
from jobtally.llm.queries import VOCABULARY_FILE, token_round_trip
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    make_numbered_documents,
    read_stored_rows,
    table,
)

TEXT_FRAGMENTS = [
    *"' \n\t\xa0\u3000\x1c\x00strevmldSé字😀7²!",
    "'s",
    "'re",
    "'l",
    "'ll",
    "  ",
]


@cache
def vocabulary():
    return read_vocabulary(VOCABULARY_FILE)


@cache
def library(pattern=None):
    pattern = pattern or vocabulary().pattern
    ranks = vocabulary().ranks
    return tiktoken.Encoding(
        "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def assert_round_trip(spark, rows, **options):
    encoded = encode_documents(documents(spark, rows), vocabulary(), **options)
    texts = [(doc_id, text or "") for doc_id, text in rows]
    expected = [
        (doc_id, library().encode_ordinary(text), text.encode())
        for doc_id, text in texts
    ]
    assert_rows_equal(decode_documents(encoded, vocabulary()), expected)


@settings(deadline=None, max_examples=500)
@given(st.text("aeinrst =.é😀0", min_size=1, max_size=60))
def test_merges_are_applied_in_rank_order(word):
    assert encode_word(vocabulary().ranks, word.encode()) == library(
        ".+"
    ).encode_ordinary(word)


@pytest.mark.parametrize("pattern", [WORD_PATTERN, r"\S+|\n"])
@settings(deadline=None, max_examples=1500)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=8).map("".join), max_size=5
    )
)
def test_batch_pretokenization_matches_per_text_regex(pattern, texts):
    splitter = regex.compile(pattern)
    batch = pa.array(["sliced off", *texts])[1:]
    assert split_texts(splitter, batch).to_pylist() == list(
        map(splitter.findall, texts)
    )


@pytest.mark.parametrize("listed_words", [0, 20, 100_000])
def test_broadcast_and_shuffle_paths_produce_same_token_ids(huge_spark, listed_words):
    generator = TextGenerator(14)
    texts = [
        *EDGE_CASE_TEXTS,
        *[f"{generator.text(40)} {'=' * 50}" for _ in range(300)],
    ]
    rows = [*enumerate(texts), *[(5, texts[-1])] * 300, (None, "no id")]
    assert_round_trip(huge_spark, rows, listed_words=listed_words, sample_documents=100)


def test_very_long_texts_and_words_round_trip(spark):
    generator = TextGenerator(15)
    texts = [
        generator.text(100_000),
        "".join(generator.words(3_000)),
        " " * 5_000 + "x",
        "a" * 9_001,
    ]
    assert_round_trip(spark, list(enumerate(texts)))


def test_tokenization_matches_tiktoken_across_unicode_categories(spark):
    rng = random.Random(16)
    chars = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    fragments = [
        char + rng.choice(["", " ", "a", "1", "!", "'s", "\n"]) for char in chars
    ]
    texts = [
        "".join(fragments[start : start + 500])
        for start in range(0, len(fragments), 500)
    ]
    assert_round_trip(spark, list(enumerate(texts)))


def test_null_lists_and_unknown_ids_decode_to_null(spark):
    id_lists = [[], None, [64, None], [64, 99_999], [-1], [64, 65]]
    df = table(
        spark,
        list(enumerate(id_lists)),
        doc_id=pa.int64(),
        token_ids=pa.list_(pa.int32()),
    )
    expected = list(enumerate([b"", None, None, None, None, b"ab"]))
    assert_rows_equal(decode_documents(df, vocabulary()).drop("token_ids"), expected)


def test_rejects_vocabulary_with_missing_byte_tokens(spark):
    with pytest.raises(UsageError, match="256 bytes"):
        encode_documents(make_numbered_documents(spark, []), Vocabulary({b"a": 0}))


def test_sample_dataset_digests_match_reference(spark, sample_dir):
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        ids = library().encode_ordinary(text)
        payloads = struct.pack(f"<{len(ids)}I", *ids), text.encode()
        expected.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(payload).hexdigest() for payload in payloads],
            )
        )
    assert_rows_equal(token_round_trip(spark, sample_dir), expected)
