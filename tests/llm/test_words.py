"""Tests for word splitting and hashing against ``xxhash``. All texts are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
import xxhash

from jobtally.llm.words import split_words


def hash_words(words):
    return [xxhash.xxh3_64_intdigest(word) for word in words]


@pytest.mark.parametrize("kind", [pa.string(), pa.large_string()])
def test_hashes_match_xxhash_for_all_word_lengths(kind):
    rng = random.Random(1)
    words = [
        "".join(rng.choices("abcdeXYZ.\0é😀", k=1 + n % 20)) for n in range(70_000)
    ]
    texts = [["skipped"], words[:5], [], words[5:]]
    result = split_words(pa.array([" \n".join(text) for text in texts], kind)[1:])
    assert [result.of_text(n).tolist() for n in range(3)] == [
        hash_words(text) for text in texts[1:]
    ]


def test_plain_mode_lowercases_and_strips_surrounding_punctuation():
    result = split_words(pa.array(["«Élan», it's -- OVER!", " ... ", "A"]), plain=True)
    assert result.hashes.tolist() == hash_words(["élan", "it's", "over", "a"])
    assert result.offsets.tolist() == [0, 3, 3, 4]


@pytest.mark.parametrize("texts", [[], [""], [" ", "?"]])
def test_texts_without_words_produce_no_hashes(texts):
    result = split_words(pa.array(texts, pa.string()), plain=True)
    assert not len(result.hashes) and result.offsets.tolist() == [0] * (len(texts) + 1)


def test_only_long_words_fall_back_to_scalar_hashing(monkeypatch):
    calls = []
    monkeypatch.setattr(
        xxhash, "xxh3_64_intdigest", lambda word: calls.append(word) or 0
    )
    split_words(
        pa.array([" ".join("w" * length for length in range(1, 18))]), plain=True
    )
    assert calls == [b"w" * 17]
