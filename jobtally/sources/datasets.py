"""Readers for datasets: directories that store the declared query input tables by name.

A table is either plain Parquet in ``NAME.parquet`` or a job-managed ``FolderTable`` in ``NAME``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import TABLE_SCHEMAS
from jobtally.sources.sizes import repartition_small_input
from jobtally.sources.tables import ParquetTable, Table


def table_path(data_dir: str, name: str) -> str:
    """Return the plain Parquet path of the table ``name`` in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def open_dataset_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Open the table ``name`` in ``data_dir``, preferring plain Parquet if it exists."""
    parquet_table = ParquetTable(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
    if parquet_table.exists():
        return parquet_table
    return (
        FolderTable.find(spark, parquet_table.path.removesuffix(".parquet"))
        or parquet_table
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of the table ``name`` in ``data_dir``."""
    return open_dataset_table(spark, data_dir, name).read()


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each table in ``names`` with :func:`read_table`."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read the plain Parquet table ``name`` in ``data_dir`` as a file stream.

    ``spread`` repartitions small inputs. Use it for jobs that parse upstream of a stateful
    operator and therefore cannot inspect the micro-batch size.
    """
    table = ParquetTable(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
    return (
        repartition_small_input(table.read_stream(), like=table.read())
        if spread
        else table.read_stream()
    )
