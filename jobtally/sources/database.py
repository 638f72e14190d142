"""JDBC access to warehouse tables in a relational database."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors.exceptions.captured import CapturedException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from jobtally.errors import MissingTableError
from jobtally.session import use_utc
from jobtally.sources.schemas import enforce_schema
from jobtally.sources.tables import MicroBatchId, cast_to_schema

# SQLSTATE codes for "no such table": MySQL and MariaDB, PostgreSQL, Derby.
_MISSING_TABLE_SQLSTATES = {"42S02", "42P01", "42X05"}


class _Dialect(NamedTuple):
    """Database-specific SQL syntax and options. Timestamps must keep microsecond precision."""

    text: str = "TEXT"
    time: str = "TIMESTAMP(6)"
    numbering: str = "GENERATED BY DEFAULT AS IDENTITY"
    numbering_skips_given_ids: bool = False
    without_rows: str = "WHERE 1 = 0"
    in_utc: Mapping[str, str] = {}


_MYSQL = _Dialect(
    "LONGTEXT",
    "DATETIME(6)",
    "AUTO_INCREMENT",
    numbering_skips_given_ids=True,
    in_utc={
        "connectionTimeZone": "+00:00",
        "forceConnectionTimeZoneToSession": "true",
        "preserveInstants": "true",
    },
)
_DIALECTS = {
    "mysql": _MYSQL,
    "mariadb": _MYSQL,
    "derby": _Dialect("CLOB", "TIMESTAMP", without_rows="WITH NO DATA"),
}


class DatabaseTable:
    """The table ``name``, with a numeric primary key ``id``, in the database at ``url``.

    ``options`` are Spark's JDBC options, such as credentials and the ``driver`` class.
    ``connections`` limits how many tasks access the database concurrently.
    If ``numbered`` is set, the database generates ids for appended rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        schema: StructType,
        options: Mapping[str, str] | None = None,
        connections: int = 16,
        numbered: bool = False,
    ):
        self.spark = use_utc(spark)
        self.name = name
        self.schema = schema
        self._numbered = numbered
        self._dialect = _DIALECTS.get(url.split(":")[1], _Dialect())
        self._options = {
            "fetchsize": "10000",
            "batchsize": "10000",
            "numPartitions": str(connections),
            **self._dialect.in_utc,
            **(options or {}),
            "url": url,
        }
        self._quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            url
        ).quoteIdentifier
        self._table, self._ledger = self._quote(name), self._quote(f"{name}_batches")

    def read(self) -> DataFrame:
        """Read all rows in parallel, partitioned by ``id`` range."""
        min_id, max_id = self.aggregate("id", "MIN", "MAX").first()
        partition_options = {
            "partitionColumn": "id",
            "lowerBound": min_id,
            "upperBound": max_id,
        }
        df = self._load(self._table, **({} if min_id is None else partition_options))
        return cast_to_schema(df, self.schema)

    def aggregate(self, column: str, *functions: str) -> DataFrame:
        """Push SQL aggregates of ``column`` down to the database and return them as one row."""
        agg_sql = ", ".join(
            f"{name}({self._quote(column)}) AS {name}_value" for name in functions
        )
        return self._load(f"(SELECT {agg_sql} FROM {self._table}) totals")

    def create(self) -> DatabaseTable:
        """Create an empty table if it does not exist."""
        try:
            self._require_table()
        except MissingTableError:
            self._execute(
                f"CREATE TABLE {self._table} ({', '.join(self._column_definitions())})"
            )
        return self

    def fraction_digits(self, column: str) -> int:
        """Return the scale (fractional digits) of ``column`` in the database, or 0 if unknown."""
        return self._load(self._table).schema[column].metadata.get("scale", 0)

    def ledger_entry(self, name: str) -> int | None:
        """Look up ``name`` in the ``NAME_batches`` ledger table, creating the table if missing."""
        try:
            ledger_df = self._load(self._ledger).toDF("name", "number")
        except MissingTableError:
            self._execute(
                f"CREATE TABLE {self._ledger} (stream_id VARCHAR(64), last_batch BIGINT)"
            )
            return None
        return ledger_df.filter(col("name") == name).agg(F.max("number")).first()[0]

    def has_applied(self, batch: MicroBatchId) -> bool:
        """Return whether the ledger shows ``batch`` as already committed."""
        last_batch_number = self.ledger_entry(batch.stream)
        return last_batch_number is not None and last_batch_number >= batch.number

    def append(self, df: DataFrame, batch: MicroBatchId | None = None) -> None:
        """Append ``df`` atomically and record ``batch`` in the same transaction."""
        optional = ["id"] if self._numbered else []
        with self._moving_in(enforce_schema(df, self.schema, optional)) as (
            statement,
            _,
        ):
            if batch:
                self._record(statement, *batch)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df`` on ``keys``, replacing matching rows and inserting the rest."""
        with self._moving_in(enforce_schema(df, self.schema)) as (statement, staging):
            join_condition = " AND ".join(
                f"{staging}.{key} = {self._table}.{key}"
                for key in map(self._quote, keys)
            )
            statement.execute(
                f"DELETE FROM {self._table} WHERE EXISTS (SELECT 1 FROM {staging} WHERE {join_condition})"
            )
        if self._numbered and not self._dialect.numbering_skips_given_ids:
            key = self._quote("id")
            max_id = self.aggregate("id", "MAX").first()[0]
            next_id = max(max_id or 0, 0) + 1
            self._execute(
                f"ALTER TABLE {self._table} ALTER COLUMN {key} RESTART WITH {next_id}"
            )

    @contextmanager
    def _moving_in(self, df: DataFrame) -> Iterator[tuple[Any, str]]:
        """Write ``df`` to a staging table, then insert it into the target in one transaction.

        Staging is needed because Spark tasks commit independently. Yields a JDBC statement and
        the staging table name; the ``with`` block runs in the transaction, before the insert.
        """
        self._require_table()
        staging = self._quote(f"staging_{uuid.uuid4().hex}")
        columns = ", ".join(map(self._quote, df.columns))
        expected = df.count()
        # Copy the target's column types, since the default types may drop fractional seconds.
        schema_query = (
            f"SELECT {columns} FROM {self._table} {self._dialect.without_rows}"
        )
        self._execute(f"CREATE TABLE {staging} AS {schema_query}")
        try:
            self._save(df, staging, "append")
            with self._transaction() as statement:
                yield statement, staging
                inserted = statement.executeLargeUpdate(
                    f"INSERT INTO {self._table} ({columns}) SELECT {columns} FROM {staging}"
                )
                # A task lost just after it commits is retried and stages duplicate rows.
                if inserted != expected:
                    raise RuntimeError(
                        f"staged {inserted} rows for {self.name}, not {expected}"
                    )
        finally:
            self._execute(f"DROP TABLE {staging}")

    def _record(self, statement: Any, name: str, value: int) -> None:
        quoted_name = "'" + name.replace("'", "''") + "'"
        statement.execute(f"DELETE FROM {self._ledger} WHERE stream_id = {quoted_name}")
        statement.execute(
            f"INSERT INTO {self._ledger} VALUES ({quoted_name}, {value:d})"
        )

    def _column_definitions(self) -> Iterator[str]:
        dialect = self._dialect
        types = {
            "string": dialect.text,
            "timestamp": dialect.time,
            "double": "DOUBLE PRECISION",
        }
        primary_key = (
            f"NOT NULL {dialect.numbering if self._numbered else ''} PRIMARY KEY"
        )
        for field in self.schema:
            spark_type = field.dataType.simpleString()
            constraint = primary_key if field.name == "id" else ""
            yield f"{self._quote(field.name)} {types.get(spark_type, spark_type)} {constraint}"

    def _require_table(self) -> None:
        self._load(self._table)

    def _execute(self, sql: str) -> None:
        with self._transaction() as statement:
            statement.execute(sql)

    @contextmanager
    def _transaction(self) -> Iterator[Any]:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(
            self._options["url"], properties
        )
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    def _save(self, df: DataFrame, table: str, mode: str) -> None:
        df.write.save(format="jdbc", mode=mode, dbtable=table, **self._options)

    def _load(self, source: str, **options: Any) -> DataFrame:
        try:
            return self.spark.read.load(
                format="jdbc", dbtable=source, **self._options, **options
            )
        except (Py4JJavaError, CapturedException) as error:
            if _MISSING_TABLE_SQLSTATES.intersection(self._sql_states(error)):
                raise MissingTableError(self.name) from error
            raise

    def _sql_states(self, error: Py4JJavaError | CapturedException) -> Iterator[str]:
        sql_exception = self.spark._jvm.java.lang.Class.forName("java.sql.SQLException")
        cause = (
            error.java_exception if isinstance(error, Py4JJavaError) else error._origin
        )
        while cause is not None:
            if sql_exception.isInstance(cause):
                yield cause.getSQLState()
            cause = cause.getCause()
