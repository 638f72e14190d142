"""End-to-end pipeline tests on a synthetic corpus with one test case for each stage."""

from __future__ import annotations

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.compare import assert_rows_equal
from tests.llm.corpora import TextGenerator, collect_by_doc_id
from tests.llm.test_decontamination import assert_fitted_on_every_document

SCHEMAS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), "n_chars": pa.int64()},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}
JUNK, COPY, WITH_FOOTER, REWRAPPED, LEAKING = range(100, 105)


def write_corpus(folder, **tables):
    for name, schema in SCHEMAS.items():
        rows = [dict(zip(schema, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), folder / f"{name}.parquet"
        )
    return str(folder)


def write_synthetic_corpus(folder):
    """Write a corpus with deliberately corrupted texts; return its path and expected clean texts."""
    generator = TextGenerator(18)
    footer = generator.text(12)
    item = generator.text(25)
    clean_texts = {
        n: f"{generator.text(60 + n)}\n{generator.text(70)}"
        for n in [*range(40), WITH_FOOTER]
    }
    clean_texts[0] += f"\n{footer}"
    low_quality_texts = {
        n: " ### ".join(generator.words(100)) for n in [*range(40, 60), JUNK]
    }
    texts = (
        clean_texts
        | low_quality_texts
        | {COPY: clean_texts[1], REWRAPPED: clean_texts[2].replace("\n", " ")}
    )
    texts[WITH_FOOTER] += f"\n{footer}."
    texts[LEAKING] = f"{generator.text(50)} {item}\n{generator.text(50)}"
    documents = [(n, text, len(text)) for n, text in texts.items()]
    labels = [(n, int(n < 40)) for n in range(60)]
    tables = {
        "documents": [*documents, documents[5]],
        "labels": labels,
        "benchmark": [(1, item)],
    }
    return write_corpus(folder, **tables), clean_texts


def test_each_stage_drops_expected_documents_and_preserves_schema(spark, tmp_path):
    folder, clean_texts = write_synthetic_corpus(tmp_path)
    extra_columns = {
        name: lit("own")
        for name in ("accepted", "contaminated", "repeated_lines", "row")
    }
    docs = spark.read.parquet(f"{folder}/documents.parquet").withColumns(extra_columns)
    dropped_ids_by_stage = [{JUNK, *range(40, 60)}, {COPY}, {REWRAPPED}, {LEAKING}]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        output_df = spark.read.parquet(f"{folder}/{name}")
        assert (
            output_df.dtypes == docs.dtypes
            and set(collect_by_doc_id(docs)) - set(collect_by_doc_id(output_df))
            == dropped_ids
        )
        docs = output_df
    assert_rows_equal(
        docs, [(n, text, len(text), *["own"] * 4) for n, text in clean_texts.items()]
    )


def test_tokens_decode_to_clean_texts(spark, tmp_path):
    folder, clean_texts = write_synthetic_corpus(tmp_path)
    expected = [
        (n, hashlib.sha256(text.encode()).hexdigest())
        for n, text in clean_texts.items()
    ]
    assert_rows_equal(
        corpus_pipeline.run(spark, folder).select("doc_id", "decoded_sha256"), expected
    )


def test_empty_corpus_produces_no_tokens(spark, tmp_path):
    assert_rows_equal(corpus_pipeline.run(spark, write_corpus(tmp_path)), [])


def test_all_null_rows_deduplicate_to_one_empty_document(spark, tmp_path):
    null_tables = {
        name: [(None,) * len(schema)] * 2 for name, schema in SCHEMAS.items()
    }
    tokens_df = corpus_pipeline.run(spark, write_corpus(tmp_path, **null_tables))
    assert_rows_equal(tokens_df.select("doc_id", "token_ids"), [(None, [])])


def test_decontamination_stage_is_fitted_on_every_document(
    spark, monkeypatch, tmp_path
):
    def run_stage(session, folder):
        docs = session.read.parquet(f"{folder}/documents.parquet")
        return corpus_pipeline.drop_contaminated(session, docs, folder)

    assert_fitted_on_every_document(spark, monkeypatch, tmp_path, run_stage)
