"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from jobtally.sources.datasets import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Ünï cödé 😀😀 İSTANBUL next\x1cfield\x85end\x00",
    "  leading and trailing  \n\n",
    "it's we'll 1234567 <|endoftext|> \\ \"quoted\"\r\nsecond\r\n",
]


def table(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def documents(
    spark: SparkSession, rows: list[tuple[int | None, str | None]]
) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def make_numbered_documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(table_path(data_dir, table_name), columns=list(columns))
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def collect_by_doc_id(rows: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in rows.toArrow().to_pylist()}


class TextGenerator:
    """Generates synthetic words with a Zipf-like frequency distribution."""

    def __init__(self, seed: int):
        self.pick = random.Random(seed)
        lengths = [self.pick.randint(3, 9) for _ in range(5000)]
        self._known = [
            "".join(self.pick.choices(string.ascii_lowercase, k=n)) for n in lengths
        ]

    def words(self, num_words: int) -> list[str]:
        return [
            self._known[int(5000 ** self.pick.random()) - 1] for _ in range(num_words)
        ]

    def text(self, num_words: int) -> str:
        return " ".join(self.words(num_words))
