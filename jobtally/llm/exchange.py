"""Materialization of intermediate results, and salted joins for skewed keys."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from jobtally.operators.skew import get_shuffle_partitions
from jobtally.session import default_settings, release_freed_memory
from jobtally.sources.scratch import materialize

_MATERIALIZE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}
_ROWS_PER_SALT = 256
_MAX_SALTED_KEYS = 4096


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``rows`` to shared storage, free their shuffle files and memory, and read them back."""
    with default_settings(rows.sparkSession, _MATERIALIZE_CONF):
        materialized = materialize(rows, folder)
    release_freed_memory(rows.sparkSession)
    return materialized


def count_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Return the row count for each value of ``key`` as ``copies``."""
    return rows.groupBy(key).agg(F.count("*").alias("copies"))


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    how: str = "inner",
    *,
    counts: DataFrame | None = None,
    spread_by: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Join ``rows`` to ``table`` on ``key``, salting hot keys to spread them across partitions.

    Row counts per key come from the ``copies`` column of ``counts`` (default: ``table``), which
    must also cover hot keys that have no match. The salt is a hash of the source partition id and
    the ``spread_by`` columns, so it is stable across task retries. ``where`` is an additional join
    condition.
    """
    num_salts = _get_salt_count(table if counts is None else counts, key)
    condition = col(key) == col("table_key")
    if num_salts is not None:
        rows = rows.withColumn(
            "salt", pmod(F.hash(spark_partition_id(), *spread_by), num_salts)
        )
        table = table.withColumn("table_salt", explode(sequence(lit(0), num_salts - 1)))
        condition &= col("salt") == col("table_salt")
    # Avoid a broadcast join: Spark decides by file size, which underestimates compressed arrays.
    if any(data_type.startswith("array") for _, data_type in table.dtypes):
        table = table.hint("merge")
    if where is not None:
        condition &= where
    joined = rows.join(table.withColumnRenamed(key, "table_key"), condition, how)
    return joined.drop("salt", "table_salt", "table_key")


def _get_salt_count(counts: DataFrame, key: str) -> Column | None:
    """Return an expression for the number of salts per key, or None if no key needs salting.

    Only the most frequent keys are salted; the rest have too few rows to cause significant skew.
    """
    num_partitions = get_shuffle_partitions(counts.sparkSession)
    hot_keys = counts.filter(col("copies") > _ROWS_PER_SALT).select(
        xxhash64(key), "copies"
    )
    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in hot_keys.orderBy(desc("copies")).take(
        min(4 * num_partitions, _MAX_SALTED_KEYS)
    ):
        hashes_by_salt_count[
            min(num_partitions, 4 ** math.ceil(math.log(count / _ROWS_PER_SALT, 4)))
        ].append(str(key_hash))
    cases = [
        f"WHEN xxhash64({key}) IN ({', '.join(key_hashes)}) THEN {num_salts}"
        for num_salts, key_hashes in hashes_by_salt_count.items()
    ]
    return expr(f"CASE {' '.join(cases)} ELSE 1 END") if cases else None
