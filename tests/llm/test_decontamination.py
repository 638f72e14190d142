"""Tests for benchmark contamination detection and its components, using reference results."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from jobtally.llm import decontamination
from jobtally.llm.decontamination import LeakRule, common_subsequence_length, find_leaks
from jobtally.llm.latent import split_passages, fit_latent_space, compute_idf
from jobtally.llm.queries import benchmark_leaks
from jobtally.llm.words import split_words
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    make_numbered_documents,
    read_stored_rows,
    table,
)


def benchmark(spark, rows, **extra_columns):
    return table(spark, rows, item_id=pa.int64(), text=pa.string(), **extra_columns)


def get_leaked_item_ids(leaks_df):
    return {
        doc_id: [leak["item_id"] for leak in row["leaks"]]
        for doc_id, row in collect_by_doc_id(leaks_df).items()
    }


@given(*[st.lists(st.integers(0, 3), max_size=12)] * 2)
def test_common_subsequence_length_matches_recursive_definition(a, b):
    @cache
    def lcs_length(i, j):
        if i == len(a) or j == len(b):
            return 0
        if a[i] == b[j]:
            return 1 + lcs_length(i + 1, j + 1)
        return max(lcs_length(i + 1, j), lcs_length(i, j + 1))

    assert common_subsequence_length(a, b) == lcs_length(0, 0)


def test_distributed_svd_matches_numpy(spark):
    generator = TextGenerator(7)
    topics = [generator.words(12) for _ in range(6)]
    texts = [
        " ".join(generator.pick.choices(topics[n % 6], k=20 + n)) for n in range(60)
    ]
    df = (
        make_numbered_documents(spark, texts)
        .repartition(3)
        .select("text", lit(1.0).alias("weight"))
    )
    idf = compute_idf(df)
    passages = split_passages(split_words(pa.array(texts)))
    terms = np.unique(passages.strides)
    matrix = (passages.terms()[:, :, None] == terms).any(axis=1) * idf[terms]
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    projected = fit_latent_space(df, idf, terms, dimensions=6).project(passages)
    assert np.linalg.norm(projected, axis=0) == pytest.approx(
        np.linalg.svd(matrix).S[:6], rel=0.02
    )
    doc_frequency = sum(texts[0].split()[0] in text.split() for text in texts)
    assert idf[passages.strides[0, 0]] == pytest.approx(
        1 + np.log(61 / (1 + doc_frequency))
    )


@pytest.mark.parametrize("blocks", [{}, {"block_bytes": 30_000, "blocks_per_pass": 2}])
def test_detects_copies_and_paraphrases_without_false_positives(spark, blocks):
    generator = TextGenerator(8)
    items = [generator.words(generator.pick.randint(14, 90)) for _ in range(240)]

    def make_contaminated_text(item_id):
        words = items[item_id]
        if item_id % 3 == 1:
            words = [f"{word.upper()}," for word in words]
        if item_id % 3 == 2:
            words = [
                "put otherwise" if i % 7 == 3 else word for i, word in enumerate(words)
            ]
        return " ".join(
            [*generator.words(item_id % 37), *words, *generator.words(item_id % 5 * 20)]
        )

    reordered_texts = [" ".join(sorted(words)) for words in items if len(words) > 30]
    texts = [
        *map(make_contaminated_text, range(240)),
        *reordered_texts,
        *[generator.text(300) for _ in range(300)],
    ]
    benchmark_df = benchmark(spark, list(enumerate(map(" ".join, items))))
    leaks_df = find_leaks(make_numbered_documents(spark, texts), benchmark_df, **blocks)
    assert get_leaked_item_ids(leaks_df) == {
        n: [n] if n < 240 else [] for n in range(len(texts))
    }


def test_loose_paraphrase_is_flagged_only_when_answer_is_present(spark):
    question = "which made-up river runs through the old town of Velm and under nine stone bridges"
    paraphrase = "what made-up river flows through the ancient town of Velm beneath nine great bridges?"
    benchmark_df = benchmark(spark, [(5, question, "The Quillet")], answer=pa.string())
    docs = make_numbered_documents(
        spark, [f"{paraphrase} It is the Quillet.", f"{paraphrase} Who knows."]
    )
    leaks_df = find_leaks(docs, benchmark_df)
    expected_leak = {"item_id": 5, "overlap": 0.6, "answer_found": True}
    assert_rows_equal(
        leaks_df.drop("text"), [(0, True, [expected_leak]), (1, False, [])]
    )


def test_excerpt_needs_at_least_thirteen_words_to_be_flagged(spark):
    item = [f"word{n}" for n in range(80)]
    docs = make_numbered_documents(
        spark, [" ".join(["before", *item[20:end], "after"]) for end in (32, 33)]
    )
    leaks_df = find_leaks(docs, benchmark(spark, [(7, " ".join(item))]))
    assert get_leaked_item_ids(leaks_df) == {0: [], 1: [7]}


def test_detects_short_item_surrounded_by_repeated_word(spark):
    generator = TextGenerator(19)
    item = generator.text(12)
    texts = [f"{'spam ' * (40 + n)}{item}{' spam' * 40}" for n in range(16)]
    docs = make_numbered_documents(
        spark, [*texts, *[generator.text(500) for _ in range(300)]]
    )
    leaks_df = find_leaks(docs, benchmark(spark, [(7, item)]))
    assert get_leaked_item_ids(leaks_df.filter("contaminated")) == dict.fromkeys(
        range(16), [7]
    )


def test_retrieval_has_high_recall_against_exhaustive_search(spark, sample_dir):
    rng = random.Random(9)
    items = read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    texts = [text for (text,) in read_stored_rows(sample_dir, "documents", "text")]
    for i, (_, item) in enumerate(items * 5):
        paraphrase = " ".join(
            word if rng.random() < 0.75 else "other" for word in item.split()
        )
        texts[i] = f"{texts[i]} {paraphrase} {texts[-1 - i]}"
    docs = make_numbered_documents(spark, texts)
    benchmark_df = benchmark(spark, items)

    def find_leak_pairs(rule):
        item_ids_by_doc = get_leaked_item_ids(
            find_leaks(docs, benchmark_df, rule, dimensions=48)
        )
        return {
            (doc_id, item_id)
            for doc_id in item_ids_by_doc
            for item_id in item_ids_by_doc[doc_id]
        }

    retrieved = find_leak_pairs(LeakRule())
    exhaustive = find_leak_pairs(LeakRule(min_cosine=-np.inf))
    assert retrieved <= exhaustive and len(retrieved) >= 0.95 * len(exhaustive) > 100


def test_handles_edge_case_items_duplicates_and_leak_at_end_of_long_text(huge_spark):
    generator = TextGenerator(9)
    item = generator.text(20)
    null_id_item = generator.text(20)
    benchmark_rows = [
        (1, item),
        (1, item),
        (None, null_id_item),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, f"{generator.text(80_000)} {item}"),
        (None, null_id_item),
    ]
    rows += [(21, item)] * 300
    leaks_df = find_leaks(
        documents(huge_spark, rows), benchmark(huge_spark, benchmark_rows)
    )
    assert leaks_df.count() == len(rows)
    assert get_leaked_item_ids(leaks_df.filter("contaminated")) == {
        20: [1],
        21: [1],
        None: [None],
    }


def test_empty_benchmark_produces_no_leaks(spark):
    leaks_df = find_leaks(
        make_numbered_documents(spark, ["some words"]), benchmark(spark, [])
    )
    assert_rows_equal(leaks_df, [(0, "some words", False, [])])


def test_sample_dataset_leaks_are_consistent_with_substring_search(
    spark, large_sample_dir
):
    benchmark_rows = read_stored_rows(large_sample_dir, "benchmark", "item_id", "text")
    items = {item_id: item.lower() for item_id, item in benchmark_rows}
    item_ids_by_doc = get_leaked_item_ids(benchmark_leaks(spark, large_sample_dir))
    exact_match_count = 0
    for doc_id, raw_text in read_stored_rows(
        large_sample_dir, "documents", "doc_id", "text"
    ):
        text = raw_text.lower()
        exact_matches = {item_id for item_id, item in items.items() if item in text}
        exact_match_count += len(exact_matches)
        assert exact_matches <= set(item_ids_by_doc[doc_id])
        for words in [items[item_id].split() for item_id in item_ids_by_doc[doc_id]]:
            assert sum(word in text for word in words) >= len(words) / 2
    assert exact_match_count


def assert_fitted_on_every_document(spark, monkeypatch, folder, run_search):
    texts = [f"text number {n}" for n in range(2_000)]
    item = TextGenerator(20).text(20)
    make_numbered_documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    benchmark(spark, [(1, item)]).write.parquet(f"{folder}/benchmark.parquet")
    training_texts = []

    def fit_spy(df, *args):
        training_texts.extend(df.toArrow()["text"].to_pylist())
        return fit_latent_space(df, *args)

    monkeypatch.setattr(decontamination, "fit_latent_space", fit_spy)
    run_search(spark, str(folder))
    assert sorted(training_texts) == sorted([*texts, item])


def test_latent_space_is_fitted_on_every_document(spark, monkeypatch, tmp_path):
    assert_fitted_on_every_document(spark, monkeypatch, tmp_path, benchmark_leaks)
