"""External tables: plain Parquet and the Cassandra raw event store."""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from jobtally.errors import MissingTableError
from jobtally.session import use_utc
from jobtally.sources.files import HadoopFileSystem

_BYTES_PER_BATCH = 256 * 1024**3


class MicroBatchId(NamedTuple):
    """Identifies a micro-batch of a stream so that a table can detect replays."""

    stream: str
    number: int


class Table(Protocol):
    """Interface for a table that jobs can read."""

    spark: SparkSession

    def read(self) -> DataFrame:
        """Read all rows, or raise :class:`MissingTableError` if the table does not exist."""


def _cast_sql(expr: str, field: StructField) -> str:
    return f"CAST({expr} AS {field.dataType.simpleString()}) AS `{field.name}`"


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return (
        spark.range(1)
        .selectExpr(*[_cast_sql("NULL", field) for field in schema])
        .filter("false")
    )


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast the ``schema`` columns; external tables may use narrower integer types."""
    return df.selectExpr(*[_cast_sql(f"`{field.name}`", field) for field in schema])


class ParquetTable:
    """A table backed by a Parquet file or a folder of Parquet files."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark = use_utc(spark)
        self.path = path.rstrip("/")
        self.schema = schema

    def read(self) -> DataFrame:
        """Read all rows."""
        if not self.exists():
            raise MissingTableError(self.path)
        return self.spark.read.schema(self.schema).parquet(self.path)

    def exists(self) -> bool:
        """Return whether the path exists; raise if the file system is unreachable."""
        return HadoopFileSystem(self.spark, self.path).exists(self.path)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files; omitted columns are read back as null."""
        df.write.parquet(self.path, mode="append")

    def read_stream(self, **options: str) -> DataFrame:
        """Stream rows as files arrive. A backlog is processed in micro-batches of bounded size."""
        if "maxFilesPerTrigger" not in options:
            options.setdefault("maxBytesPerTrigger", str(_BYTES_PER_BATCH))
        reader = self.spark.readStream.schema(self.schema).options(**options)
        if not self.exists():
            raise MissingTableError(self.path)
        if HadoopFileSystem(self.spark, self.path).is_folder(self.path):
            return reader.parquet(self.path)
        # The file source accepts a single file only as a glob pattern. Folders must not be globbed:
        # Spark would then ignore the log of committed files that a streaming sink keeps there.
        parent, slash, name = self.path.rpartition("/")
        return reader.parquet(f"{parent}{slash}{{{name}}}")


class CassandraTable:
    """A table in the raw event store; requires the Spark Cassandra connector on the classpath."""

    FORMAT = "org.apache.spark.sql.cassandra"

    def __init__(
        self,
        spark: SparkSession,
        keyspace: str,
        name: str,
        schema: StructType,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = use_utc(spark)
        self.schema = schema
        self._options = {**(options or {}), "keyspace": keyspace, "table": name}

    def read(self) -> DataFrame:
        """Read all rows, partitioned by token range; unused columns are pruned at the source."""
        return cast_to_schema(
            self.spark.read.load(format=self.FORMAT, **self._options), self.schema
        )

    def append(self, df: DataFrame) -> None:
        """Upsert ``df`` by primary key, so task retries are idempotent."""
        df.write.save(format=self.FORMAT, mode="append", **self._options)
