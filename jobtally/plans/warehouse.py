"""Idempotent warehouse setup: create the declared tables and upsert their rows by id."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from jobtally.errors import PrimaryKeyError
from jobtally.plans.side_by_side import for_each_table
from jobtally.sources.database import DatabaseTable
from jobtally.sources.datasets import read_table
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import TABLE_SCHEMAS, enforce_schema
from jobtally.sources.scratch import create_scratch_folder

WarehouseTable = FolderTable | DatabaseTable
Warehouse = Callable[[str], WarehouseTable]

CORE_TABLES = (
    "hourly_facts",
    "jobs",
    "job_groups",
    "campaigns",
    "companies",
    "publishers",
    "job_locations",
    "applications",
    "chat_threads",
)
ACCOUNT_TABLES = ("users", "user_companies", "user_roles")


def folder_warehouse(spark: SparkSession, root_dir: str) -> Warehouse:
    """Return a warehouse that stores each table in a subdirectory of ``root_dir``."""
    return lambda table_name: FolderTable(
        spark, f"{root_dir}/{table_name}", TABLE_SCHEMAS[table_name]
    )


def database_warehouse(
    spark: SparkSession, url: str, options: Mapping[str, str] | None = None
) -> Warehouse:
    """Return a warehouse that stores its tables in the database at ``url``."""
    return lambda table_name: DatabaseTable(
        spark,
        url,
        table_name,
        TABLE_SCHEMAS[table_name],
        options,
        numbered=table_name == "hourly_facts",
    )


def require_primary_key(df: DataFrame, table_name: str) -> None:
    """Raise ``PrimaryKeyError`` with an offending id if any id is null or duplicated."""
    id_counts = df.groupBy("id").count()
    violation = id_counts.filter(col("id").isNull() | (col("count") > 1)).first()
    if violation:
        raise PrimaryKeyError(
            f"{table_name} has {violation['count']} row(s) with id {violation['id']}"
        )


def populate_warehouse(
    spark: SparkSession, warehouse: Warehouse, inputs: Mapping[str, DataFrame]
) -> dict[str, WarehouseTable]:
    """Create each named table if it does not exist, and upsert its input by id.

    An input with a schema mismatch or a primary key violation is rejected before it is
    written. Existing rows whose id is not in the input are kept.
    """

    def load_table(table_name: str) -> WarehouseTable:
        df = enforce_schema(inputs[table_name], TABLE_SCHEMAS[table_name])
        require_primary_key(df, table_name)
        table = warehouse(table_name).create()
        table.upsert(df, ["id"])
        return table

    return for_each_table(spark, inputs, load_table)


def summarize_table(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row with the table's column count, row count, id range and null count."""
    non_null_count_sql = " + ".join(f"count(`{column}`)" for column in df.columns)
    return df.agg(
        lit(table_name).alias("table_name"),
        lit(len(df.columns)).alias("column_count"),
        count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        (count("*") * len(df.columns) - expr(non_null_count_sql)).alias("null_cells"),
    )


def create_warehouse_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a dataset into a warehouse twice to exercise idempotency, and summarize each table."""
    warehouse = folder_warehouse(spark, create_scratch_folder(spark))
    inputs = {name: read_table(spark, data_dir, name) for name in CORE_TABLES}
    populate_warehouse(spark, warehouse, inputs)
    tables = populate_warehouse(spark, warehouse, inputs)
    summaries = [summarize_table(table.read(), name) for name, table in tables.items()]
    return reduce(DataFrame.unionByName, summaries)
