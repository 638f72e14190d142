"""Erase the personal data of people who have been inactive since a cutoff, keeping every row."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import datetime, timezone
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, isnotnull, isnull, lit, when

from jobtally.functions.text import email_key, null_if_empty, read_id
from jobtally.functions.times import loose_time
from jobtally.operators.skew import join_dimension
from jobtally.sources.datasets import read_table
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import TABLE_SCHEMAS
from jobtally.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

PERSONAL_COLUMNS = {
    "applications": """first_name last_name phone_number email postal_code cv_url user_id
        created_by last_modified_by""".split(),
    "chat_threads": "name description created_by last_modified_by".split(),
    "tracking": "uid ua dl rl ed".split(),
}


class ErasureResult(NamedTuple):
    """A table's expired row count and the superseded folders that may still hold erased data."""

    expired_rows: int
    folders_to_remove: list[str]


def flag_expired_rows(
    tables: Mapping[str, DataFrame], cutoff: datetime
) -> dict[str, DataFrame]:
    """Add ``expired`` to the three tables: true unless the row or its person has recent activity.

    A row is recent if its timestamp parses and is on or after ``cutoff``. An application is also
    retained if a recent one has the same email, a chat if a retained application references it,
    and a tracking row if its visitor has a recent one. Erasure does not change these flags.
    """

    def is_recent(column: str) -> Column:
        return (loose_time(column) >= lit(cutoff)).eqNullSafe(True)

    def flag_expired(
        df: DataFrame, recent: Column, key: Column, active_keys: DataFrame
    ) -> DataFrame:
        lookup = (
            active_keys.toDF("link").dropna().distinct().withColumn("live", lit(True))
        )
        keyed = df.withColumn("link", key)
        # Avoid materializing intermediate results, which would create more copies of personal data.
        joined = join_dimension(keyed, lookup, ["link"], "left", like=keyed)
        return joined.select(*df.columns, (~recent & isnull("live")).alias("expired"))

    applications, chats, tracking = (tables[name] for name in PERSONAL_COLUMNS)
    recently_created = is_recent("created_date")
    email = email_key("email")
    visitor_id = null_if_empty("uid")
    applications = flag_expired(
        applications,
        recently_created,
        email,
        applications.filter(recently_created).select(email),
    )
    referenced_chat_ids = applications.filter(~col("expired")).select(
        read_id("conversation_id")
    )
    recent_visitors = tracking.filter(is_recent("ts")).select(visitor_id)
    return {
        "applications": applications,
        "chat_threads": flag_expired(
            chats, recently_created, col("id"), referenced_chat_ids
        ),
        "tracking": flag_expired(
            tracking, is_recent("ts"), visitor_id, recent_visitors
        ),
    }


def erase_expired(
    tables: Mapping[str, FolderTable], cutoff: datetime
) -> dict[str, ErasureResult]:
    """Set the personal data columns of expired rows to null, leaving other values unchanged.

    Superseded files written by these table instances are deleted. Files from earlier runs are only
    listed, and erasure is not complete until an operator deletes them.
    """
    results = {}
    flagged = flag_expired_rows(
        {name: tables[name].read() for name in PERSONAL_COLUMNS}, cutoff
    )
    for name, df in flagged.items():
        observation = Observation()
        redactions = {
            column: when(~col("expired"), col(column))
            for column in PERSONAL_COLUMNS[name]
        }
        observed = df.observe(observation, count_if("expired").alias("rows"))
        tables[name].replace(observed.withColumns(redactions).drop("expired"))
        results[name] = observation.get["rows"]
    # Chat expiry reads the pre-erasure application files, so defer cleanup until all writes finish.
    for name, expired_rows in results.items():
        tables[name].remove_own_unused()
        results[name] = ErasureResult(expired_rows, tables[name].unused_folders())
        log.info("%s: %d rows have expired", name, expired_rows)
    return results


def expire_personal_data(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2024, 3, 4, tzinfo=timezone.utc),
) -> DataFrame:
    """Erase expired personal data in copies of the three tables and count non-nulls per row."""
    folder = create_scratch_folder(spark)
    copies = {
        n: FolderTable(spark, f"{folder}/{n}", TABLE_SCHEMAS[n])
        for n in PERSONAL_COLUMNS
    }
    for name, table in copies.items():
        table.replace(read_table(spark, data_dir, name))
    erase_expired(copies, cutoff)
    flagged = flag_expired_rows(
        {name: table.read() for name, table in copies.items()}, cutoff
    )
    summaries = [
        df.select(
            lit(name).alias("table_name"),
            col(TABLE_SCHEMAS[name].names[0]).cast("string").alias("row_key"),
            "expired",
            sum(
                isnotnull(column).cast("int") for column in TABLE_SCHEMAS[name].names
            ).alias("filled"),
        )
        for name, df in flagged.items()
    ]
    return reduce(DataFrame.unionByName, summaries)
