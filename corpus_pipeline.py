"""Turn raw documents into training tokens: filter, deduplicate, decontaminate and tokenize.

Each stage consumes the previous stage's output. All but the last preserve their input columns, so
any of them can be run alone or skipped. Handling of nulls, ties and duplicate rows is documented
by each operator. An empty corpus produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from jobtally.llm.corpus import packed, read_corpus_table, unpack_row
from jobtally.llm.decontamination import find_leaks
from jobtally.llm.exchange import store
from jobtally.llm.line_dedup import PROSE_EDIT_PERCENT, dedup_lines
from jobtally.llm.quality import score_quality, train_quality_model
from jobtally.llm.queries import tokenize_with_digests, training_labels
from jobtally.llm.simhash import drop_near_duplicates


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the dataset's labels and return the documents it accepts."""
    model = train_quality_model(docs, training_labels(spark, sf_dir))
    return unpack_row(score_quality(packed(docs, "text"), model).filter("accepted"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, update ``n_chars`` and drop documents left blank as a result."""
    deduped = dedup_lines(
        packed(docs, "doc_id", "text"), edit_percent=PROSE_EDIT_PERCENT
    )
    is_unchanged = size("repeated_lines") + size("near_repeated_lines") == 0
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text")
        )
    return unpack_row(
        deduped.filter(is_unchanged | col("text").rlike(r"\S")), **updates
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the dataset's benchmark."""
    flagged = find_leaks(
        packed(docs, "text"), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return unpack_row(flagged.filter(~col("contaminated")))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and their decoded bytes."""
    return tokenize_with_digests(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_contaminated),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each output to Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
