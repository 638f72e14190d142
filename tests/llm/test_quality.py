"""Tests for the quality ranker: held-out accuracy, thresholding and degenerate labels."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from jobtally.llm.quality import (
    fit_ranker,
    fit_ranker_from_labels,
    score_quality,
    text_measures,
    train_quality_model,
)
from jobtally.llm.queries import quality_scores, training_labels
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    collect_by_doc_id,
    documents,
    make_numbered_documents,
    read_stored_rows,
    table,
)


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def make_mixed_quality_texts(count):
    """Generate ``count`` texts, deliberately corrupting every fourth one."""
    generator = TextGenerator(10)
    return [
        (" " if n % 4 else " $$$ ").join(generator.words(30 + n)) for n in range(count)
    ]


def test_predicts_held_out_labels_without_training_on_them(spark, large_sample_dir):
    rows_by_id = collect_by_doc_id(quality_scores(spark, large_sample_dir))
    for doc_id, row in rows_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    label_rows = read_stored_rows(large_sample_dir, "labels", "doc_id", "quality")
    for quality in (0, 1):
        held_out = [
            rows_by_id[n]
            for n, label in label_rows
            if label == quality and rows_by_id[n]["held_out"]
        ]
        assert np.mean([row["predicted"] == quality for row in held_out]) >= 0.98
    assert not any(
        rows_by_id[n]["held_out"]
        for n in collect_by_doc_id(training_labels(spark, large_sample_dir))
    )


def test_ranker_recovers_true_scores_from_noisy_preferences():
    rng = np.random.default_rng(1)
    left, right = rng.random((2, 20_000, len(text_measures(b""))))
    true_scores = [
        4 * features[:, 0] - 3 * np.abs(features[:, 1] - 0.5)
        for features in (left, right)
    ]
    left_wins = (rng.logistic(size=len(left)) < true_scores[0] - true_scores[1])[
        :, None
    ]
    ranker = fit_ranker(
        np.where(left_wins, left, right), np.where(left_wins, right, left)
    )
    assert np.std(ranker.scores(left) - true_scores[0]) < 0.2


def test_ranker_is_robust_to_label_noise():
    features = np.random.default_rng(2).random((600, len(text_measures(b""))))
    is_good = features[:, 0] > 0.3
    labelled_good = is_good ^ (np.arange(600) % 10 == 0)
    scores = fit_ranker_from_labels(
        features[labelled_good], features[~labelled_good]
    ).scores(features)
    assert (scores[is_good, None] > scores[~is_good]).mean() > 0.95


@pytest.mark.parametrize(
    ("share", "rejected"), [(None, 50), (0, 0), (0.1, 20), (1, 200)]
)
def test_threshold_is_quantile_of_all_document_scores(spark, share, rejected):
    docs = make_numbered_documents(spark, make_mixed_quality_texts(200))
    labels_df = labels(spark, [(n, int(n % 4 > 0)) for n in range(0, 200, 3)])
    model = train_quality_model(docs, labels_df, share)
    margins = sorted(
        collect_sorted_rows(
            score_quality(docs, model).select("quality_margin", "accepted")
        )
    )
    actual_rejected = sum(not accepted for _, accepted in margins)
    assert model.reject_share == actual_rejected / 200
    assert (
        actual_rejected == rejected
        or actual_rejected < rejected
        and margins[actual_rejected] == margins[rejected]
    )


def test_edge_case_scores_are_finite_and_depend_only_on_text(huge_spark):
    texts = [*make_mixed_quality_texts(40), *EDGE_CASE_TEXTS, "long " * 200_000]
    docs = documents(
        huge_spark, [*enumerate(texts), *[(None, texts[1])] * 300, (1, texts[1])]
    )
    label_rows = [
        *[(n, int(n % 4 > 0)) for n in range(40)],
        (None, 0),
        (2, 0),
        (3, None),
        (5, 1),
    ]
    scored_pdf = score_quality(
        docs, train_quality_model(docs, labels(huge_spark, label_rows))
    ).toPandas()
    assert (
        len(scored_pdf) == len(texts) + 301
        and np.isfinite(scored_pdf.quality_margin).all()
    )
    assert (
        scored_pdf.fillna({"text": ""}).groupby("text").quality_margin.nunique().max()
        == 1
    )


@pytest.mark.parametrize("given", [[], [(0, 0), (1, 0)], [(0, 1)]])
def test_accepts_all_documents_when_a_label_class_is_missing(spark, given):
    docs = make_numbered_documents(spark, make_mixed_quality_texts(3))
    scored_df = score_quality(docs, train_quality_model(docs, labels(spark, given)))
    assert_rows_equal(scored_df.select("accepted"), [(True,)] * 3)
