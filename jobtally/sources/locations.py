"""Resolve location strings from the command line or a scheduler to tables and topics.

* ``kafka://HOST:PORT[,HOST:PORT...]/TOPIC``
* ``cassandra://HOST:PORT[,HOST:PORT...]/KEYSPACE/TABLE``
* ``jdbc:...#TABLE``
* anything else is a path on a file system that Spark can access.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from jobtally.errors import UsageError
from jobtally.sources.database import DatabaseTable
from jobtally.sources.fact_tables import DatabaseFactTable, FolderFactTable, FactTable
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import TABLE_SCHEMAS
from jobtally.sources.tables import CassandraTable, ParquetTable, Table
from jobtally.sources.topics import FolderTopic, KafkaTopic, Topic

_URI_FORMATS = {
    "kafka": (r"kafka://([^/]+)/([^/]+)", "kafka://HOST:PORT/TOPIC"),
    "cassandra": (
        r"cassandra://([^/]+)/([^/]+)/([^/]+)",
        "cassandra://HOST:PORT/KEYSPACE/TABLE",
    ),
    "jdbc": (r"(jdbc:.+)#(\w+)", "jdbc:...#TABLE"),
}


class Locations:
    """Opens tables and topics. ``connections`` maps each scheme to its options and credentials."""

    def __init__(
        self,
        spark: SparkSession,
        connections: Mapping[str, Mapping[str, str]] | None = None,
    ):
        self.spark = spark
        self.connections = connections or {}

    def table(self, location: str, name: str) -> Table:
        """Open the table at ``location``, expected to have the schema declared for ``name``."""
        scheme, parts = _parse_location(location, "cassandra", "jdbc")
        if scheme == "cassandra":
            hosts, keyspace, table = parts
            options = {
                **self.connections.get(scheme, {}),
                "spark.cassandra.connection.host": hosts,
            }
            return CassandraTable(
                self.spark, keyspace, table, TABLE_SCHEMAS[name], options
            )
        if scheme == "jdbc":
            return DatabaseTable(
                self.spark, *parts, TABLE_SCHEMAS[name], self.connections.get(scheme)
            )
        folder_table = FolderTable.find(self.spark, location)
        return folder_table or ParquetTable(self.spark, location, TABLE_SCHEMAS[name])

    def topic(self, location: str) -> Topic:
        """Open the Kafka or folder-backed topic at ``location``."""
        scheme, parts = _parse_location(location, "kafka")
        if scheme:
            return KafkaTopic(self.spark, *parts, self.connections.get(scheme))
        return FolderTopic(self.spark, location)

    def messages(self, location: str) -> DataFrame:
        """Read all messages at ``location``. A missing folder is an error, not an empty topic."""
        scheme, _ = _parse_location(location, "kafka")
        return (
            self.topic(location) if scheme else self.table(location, "topic_messages")
        ).read()

    def facts(self, location: str) -> FactTable:
        """Open the writable fact table at ``location``. A folder table is created if missing."""
        scheme, parts = _parse_location(location, "jdbc")
        if scheme:
            return DatabaseFactTable(self.spark, *parts, self.connections.get(scheme))
        return FolderFactTable(self.spark, location)

    def fact_folder(self, location: str) -> FolderFactTable:
        """Open an existing folder-backed fact table, for jobs that overwrite daily partitions."""
        if FolderTable.find(self.spark, require_folder_path(location)) is None:
            raise UsageError(f"{location} holds no fact table")
        return FolderFactTable(self.spark, location)


def require_folder_path(location: str) -> str:
    """Validate that ``location`` is a file system path and return it."""
    _parse_location(location)
    return location


def _parse_location(
    location: str, *allowed_schemes: str
) -> tuple[str | None, tuple[str, ...]]:
    """Parse a location into its scheme and parts. Errors omit it, as it may contain a password."""
    scheme = location.partition(":")[0]
    if scheme not in _URI_FORMATS:
        return None, ()
    if scheme not in allowed_schemes:
        raise UsageError(
            f"expected {' or '.join(['a folder', *allowed_schemes])} here, not {scheme}"
        )
    pattern, expected_format = _URI_FORMATS[scheme]
    match = re.fullmatch(pattern, location)
    if not match:
        raise UsageError(f"a {scheme} location has the form {expected_format}")
    return scheme, match.groups()
