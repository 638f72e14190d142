"""Helpers for corpus tables, document keys, sampling and pass-through columns."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    make_valid_utf8,
    md5,
    struct,
    unhex,
    xxhash64,
)

from jobtally.sources.datasets import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` from ``data_dir`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitize_text(column: str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(column, lit("")))


def digest(text: Column) -> Column:
    """Return the 16-byte MD5 digest of ``text``, for use as a join or grouping key."""
    return unhex(md5(text))


def document_key() -> Column:
    """Hash id and text to tell apart documents with null or duplicate ids.

    Duplicate rows share a key.
    """
    return digest(
        concat_ws(":", col("doc_id").cast("string"), lit(""), sanitize_text())
    )


def corpus_order(*tiebreakers: str) -> Column:
    """Return a sort key that orders by ``doc_id`` with nulls last, then by ``tiebreakers``."""
    return struct(isnull("doc_id").alias("no_id"), "doc_id", *tiebreakers)


def sample_texts(docs: DataFrame, sample_size: int) -> DataFrame:
    """Sample the ``text`` of about ``sample_size`` documents, or of all if there are fewer."""
    fraction = min(1.0, sample_size / max(1, docs.count()))
    return docs.sample(fraction, seed=1).select(sanitize_text().alias("text"))


def sample_distinct_rows(rows: DataFrame, max_rows: int) -> pa.Table:
    """Sample up to ``max_rows`` distinct rows by hash, independently of partitioning."""
    unit_hash = xxhash64(*rows.columns) / 2.0**64 + 0.5
    # Pre-filter so that every task does not send its own top rows to a single partition.
    distinct_count = rows.agg(approx_count_distinct(unit_hash)).first()[0]
    candidates = rows.filter(unit_hash <= 2 * max_rows / max(1, distinct_count))
    return candidates.distinct().orderBy(unit_hash).limit(max_rows).toArrow()


def packed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Nest all input columns in a ``row`` struct alongside ``columns`` to avoid name collisions."""
    return docs.select(struct("*").alias("row"), *columns)


def unpack_row(rows: DataFrame, /, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing any columns of the same name."""
    input_names = rows.schema["row"].dataType.names
    names = [*input_names, *results]
    result_indices = {name: len(input_names) + n for n, name in enumerate(results)}
    selected = dict.fromkeys(
        result_indices.get(name.lower(), n) for n, name in enumerate(names)
    )
    renamed = rows.select("row.*", *results.values()).toDF(
        *[f"c{n}" for n in range(len(names))]
    )
    return renamed.select([col(f"c{n}").alias(names[n]) for n in selected])
