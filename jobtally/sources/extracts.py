"""Read and write CSV extracts: UTF-8, comma-delimited, with a header and quotes escaped by doubling.

Field values round-trip exactly, including line breaks and surrounding whitespace; only the
distinction between null and the empty string is lost. Multiline CSV files are not splittable, so
each is read by a single task and a large extract should consist of many files.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Collection, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from jobtally.session import use_utc
from jobtally.sources.files import HadoopFileSystem
from jobtally.sources.schemas import enforce_schema
from jobtally.sources.sizes import repartition_small_input
from jobtally.sources.tables import create_empty_df

# Files are not splittable, so capping rows per file limits the size of each read task.
_ROWS_PER_FILE = 100_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class ExtractFiles(NamedTuple):
    """A group of CSV files with the same header."""

    columns: Sequence[str]
    line_end: str
    paths: Sequence[str]


def get_max_rows_per_file(spark: SparkSession) -> int:
    """Return the row limit per extract file, using the session's setting if there is one."""
    configured_limit = int(spark.conf.get("spark.sql.files.maxRecordsPerFile"))
    return configured_limit if configured_limit > 0 else _ROWS_PER_FILE


def write_extract(df: DataFrame, folder: str, mode: str = "append") -> None:
    """Write ``df`` to ``folder`` as CSV files with microsecond-precision timestamps."""
    writer = repartition_small_input(df).write.options(
        **_CSV_OPTIONS, lineSep="\n", quoteAll=True
    )
    writer = writer.option("maxRecordsPerFile", get_max_rows_per_file(df.sparkSession))
    writer.csv(folder, mode, timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS")


def list_extract_paths(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted, fully qualified paths of the files in ``folder``."""
    return sorted(map(unquote, spark.read.text(folder).inputFiles()))


def group_by_header(
    spark: SparkSession, folder: str, paths: Sequence[str] | None = None
) -> list[ExtractFiles]:
    """Group the files in ``folder``, or only ``paths``, by header without loading their rows."""
    paths = list_extract_paths(spark, folder) if paths is None else paths
    paths_by_header: dict[str, list[str]] = {}
    for path, line in zip(paths, HadoopFileSystem(spark, folder).first_lines(paths)):
        if line is not None:
            header = line.decode("utf-8-sig", "replace")
            paths_by_header.setdefault(header, []).append(_escape_glob(path))
    return [
        ExtractFiles(
            next(csv.reader([header])), "\r\n" if header.endswith("\r") else "\n", files
        )
        for header, files in paths_by_header.items()
    ]


def _escape_glob(path: str) -> str:
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


def read_extract(
    spark: SparkSession,
    files: ExtractFiles,
    schema: StructType,
    optional: Collection[str] = (),
    ignored: Collection[str] = (),
) -> DataFrame:
    """Read ``files`` using ``schema``, matching columns by name.

    Missing ``optional`` columns are read as null, and ``ignored`` columns are dropped if present.
    Any other schema mismatch, or a value that does not parse as its column's type, is an error.
    """
    file_schema = StructType(
        [
            schema[name] if name in schema.names else StructField(name, StringType())
            for name in files.columns
        ]
    )
    # An explicit lineSep stops the parser from normalizing line breaks inside fields.
    reader = use_utc(spark).read.options(
        **_CSV_OPTIONS, lineSep=files.line_end, multiLine=True
    )
    df = reader.csv(
        list(files.paths), file_schema, enforceSchema=False, mode="FAILFAST"
    )
    validated_df = enforce_schema(df.drop(*ignored), schema, optional)
    return create_empty_df(spark, schema).unionByName(
        validated_df, allowMissingColumns=True
    )


def read_extracts(
    spark: SparkSession,
    folder: str,
    schema: StructType,
    paths: Sequence[str] | None = None,
) -> DataFrame:
    """Read and union the files in ``folder``, or only ``paths``. Each must match ``schema``."""
    dfs = [
        read_extract(spark, files, schema)
        for files in group_by_header(spark, folder, paths)
    ]
    return reduce(DataFrame.unionByName, dfs, create_empty_df(spark, schema))
