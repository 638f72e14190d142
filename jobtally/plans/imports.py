"""Import CSV extracts: dimension tables, raw tracking rows, and legacy or current facts."""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from jobtally.functions.numbers import or_zero
from jobtally.functions.times import loose_time
from jobtally.operators.events import event_day
from jobtally.operators.facts import FACT_ID_COLUMNS
from jobtally.operators.once import with_computed_once
from jobtally.operators.profile import unpivot_to_cells, profile_cells
from jobtally.operators.rollup import MEASURES
from jobtally.plans.side_by_side import for_each_table
from jobtally.sources.extracts import (
    list_extract_paths,
    group_by_header,
    read_extract,
    read_extracts,
)
from jobtally.sources.fact_tables import STORED_FACT_SCHEMA
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import TABLE_SCHEMAS, TRACKING_SCHEMA, build_schema
from jobtally.sources.tables import create_empty_df

log = logging.getLogger(__name__)

ARCHIVED_TRACKING_SCHEMA = build_schema(
    TRACKING_SCHEMA, "event_time timestamp, event_day date"
)
IMPORTED_FACT_SCHEMA = build_schema(STORED_FACT_SCHEMA, "file_layout")


def import_dimensions(
    spark: SparkSession,
    extracts_path: str,
    warehouse_folder: str,
    table_names: Iterable[str],
) -> DataFrame:
    """Overwrite each table with the files in ``extracts_path/NAME`` and return control totals."""

    def import_table(name: str) -> DataFrame:
        table = FolderTable(spark, f"{warehouse_folder}/{name}", TABLE_SCHEMAS[name])
        table.replace(read_extracts(spark, f"{extracts_path}/{name}", table.schema))
        return table.read()

    return column_totals(spark, for_each_table(spark, table_names, import_table))


def column_totals(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, non-null, distinct and character counts per table and column.

    The sender of an extract can reconcile against these to detect truncated or altered data.
    """
    cells = [
        unpivot_to_cells(
            df.withColumn("table_name", lit(name)), "table_name", df.columns
        )
        for name, df in tables.items()
    ]
    profile = profile_cells(reduce(DataFrame.unionByName, cells), "table_name")
    values_sql = ", ".join(
        f"('{name}', '{column}')"
        for name, df in tables.items()
        for column in df.columns
    )
    declared_columns = spark.sql(
        f"VALUES {values_sql} AS declared(table_name, column_name)"
    )
    return declared_columns.join(profile, ["table_name", "column_name"], "left").select(
        "table_name",
        "column_name",
        or_zero("row_count"),
        or_zero(col("row_count") - col("null_values")).alias("filled"),
        or_zero("distinct_values"),
        or_zero("total_chars"),
    )


def import_tracking(
    spark: SparkSession, extracts_path: str, archive_path: str, quarantine_path: str
) -> FolderTable:
    """Append tracking extracts to an archive partitioned by event day, and return the archive.

    Rows without a parseable timestamp go to the table at ``quarantine_path`` instead. Both tables
    track their imported files by path, so the import is safe to rerun after a crash or as new
    files arrive.
    """
    archive = FolderTable(
        spark, archive_path, ARCHIVED_TRACKING_SCHEMA, partition_by="event_day"
    )
    quarantine = FolderTable(spark, quarantine_path, TRACKING_SCHEMA)
    paths_by_key = {
        _file_key(path): path for path in list_extract_paths(spark, extracts_path)
    }

    def get_imported_keys(table: FolderTable) -> set[str]:
        return set(table.note("imported_files", []))

    def import_files(file_keys: set[str]) -> None:
        def merge_imported_keys(table: FolderTable) -> list[str]:
            return table.note("imported_files", []) + sorted(
                file_keys - get_imported_keys(table)
            )

        def quarantine_rows(invalid_df: DataFrame) -> None:
            if not file_keys <= get_imported_keys(quarantine):
                imported_keys = merge_imported_keys(quarantine)
                quarantine.append(
                    invalid_df.select(TRACKING_SCHEMA.names),
                    imported_files=imported_keys,
                )

        raw_df = read_extracts(
            spark,
            extracts_path,
            TRACKING_SCHEMA,
            sorted(map(paths_by_key.get, file_keys)),
        )
        parsed_df = with_computed_once(raw_df, event_time=loose_time("ts")).select(
            "*", event_day()
        )
        archive.append_or_set_aside(
            parsed_df, quarantine_rows, imported_files=merge_imported_keys(archive)
        )

    pending = set(paths_by_key) - get_imported_keys(archive)
    partially_imported = pending & get_imported_keys(quarantine)
    new = pending - get_imported_keys(quarantine)
    for file_keys in filter(None, (partially_imported, new)):
        import_files(file_keys)
    quarantine.create()
    return archive.create()


def _file_key(path: str) -> str:
    return hashlib.blake2b(path.encode(), digest_size=12).hexdigest()


def import_facts(
    spark: SparkSession, extracts_path: str, target_path: str
) -> FolderTable:
    """Overwrite the table at ``target_path`` with fact extracts of either schema, and return it.

    Legacy extracts lack ``updated_at``, have an unused ``impressions`` column, and use nulls for
    zeros. The schema version is detected from each file's header and recorded in ``file_layout``.
    """
    facts = create_empty_df(spark, IMPORTED_FACT_SCHEMA)
    for file_group in group_by_header(spark, extracts_path):
        layout = "current" if "updated_at" in file_group.columns else "old"
        log.info(
            "importing %d fact file(s) of the %s layout", len(file_group.paths), layout
        )
        extract_df = read_extract(
            spark,
            file_group,
            STORED_FACT_SCHEMA,
            optional=["updated_at"],
            ignored=["impressions"],
        )
        facts = facts.unionByName(extract_df.withColumn("file_layout", lit(layout)))
    target = FolderTable(spark, target_path, IMPORTED_FACT_SCHEMA)
    target.replace(facts.fillna(0, [*FACT_ID_COLUMNS, *MEASURES]))
    return target
