"""Merge-on-read tables where each micro-batch writes only the keys it changes.

Changes are appended to a changelog and resolved at read time. Compaction is a separate job, so
the cost of a batch does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, max_by, struct
from pyspark.sql.types import StructType

from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import build_schema
from jobtally.sources.tables import MicroBatchId

# Reduces change records, each with a ``version``, to one row per key.
Resolver = Callable[[DataFrame], DataFrame]


class ChangeTable:
    """A table at ``path`` whose current rows come from applying ``resolver`` to its changelog."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, resolver: Resolver
    ):
        self.changes = FolderTable(
            spark, path, build_schema(schema, "version bigint")
        ).create()
        self._columns = schema.names
        self._resolve = resolver

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._resolve(self.changes.read()).select(self._columns)

    def has_applied(self, batch_id: MicroBatchId) -> bool:
        """Return whether the micro-batch has already been committed to the table."""
        return self.changes.has_applied(batch_id)

    def upsert(self, df: DataFrame, batch_id: MicroBatchId) -> None:
        """Upsert ``df`` by appending to the changelog, without reading or rewriting other rows."""
        self.changes.append(self._versioned(df), batch_id)

    def compact(self) -> None:
        """Replace the changelog with its resolved rows to speed up reads; results are unchanged."""
        self.changes.replace(self._versioned(self.read()))

    def _versioned(self, df: DataFrame) -> DataFrame:
        version = lit(self.changes.version()).cast("bigint")
        return df.select(*self._columns, version.alias("version"))


def latest_by(keys: Sequence[str]) -> Resolver:
    """Return a resolver for full-row changes that keeps the latest version of each key."""

    def resolve(changes: DataFrame) -> DataFrame:
        values = struct(*changes.drop(*keys).columns)
        latest = changes.groupBy(*keys).agg(max_by(values, "version").alias("latest"))
        return latest.select(*keys, "latest.*")

    return resolve
