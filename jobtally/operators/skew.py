"""Handle data skew with hot key detection and salted joins.

A single job or bot visitor can account for a third of all rows. Sums and counts are unaffected
because they are pre-aggregated before the shuffle, but joins and window operations become skewed.
These first detect hot keys in the key columns of materialized data, then spread those keys' rows
across many tasks. This affects only performance, never results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from jobtally.sources.scratch import materialize
from jobtally.sources.sizes import SizedDataFrame, measure_size

HOT_KEY_ROWS_SETTING = "spark.jobtally.heavyKeyRows"

_DEFAULT_HOT_KEY_ROWS = 100_000
_SAMPLES_PER_HOT_KEY = 100
_MOST_LISTED_KEYS = 4096
_SALT_COLUMN = "lookup_salt"
_SALTS_PER_TASK = 16
_MAX_SALTS = 4096

# A hot key must exceed this fraction of an average shuffle task's rows.
_TASK_LOAD_FRACTION = 0.25


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the number of rows per key that one task can safely process and hold in memory."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], in_memory: bool = False
) -> Column | None:
    """Sample materialized ``rows`` and return a hot key predicate, or None if no key is hot.

    A hot key exceeds :func:`get_hot_key_threshold` and is also large enough to cause a straggler,
    which bounds the number of hot keys. If a key's rows must fit ``in_memory``, the threshold alone
    applies, and if there are too many such keys to list, every key is treated as hot.
    """
    spark = rows.sparkSession
    key_hash = xxhash64(*keys)
    threshold = get_hot_key_threshold(spark)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    counts = (
        rows.select(key_hash.alias("key"))
        .sample(fraction, seed=1)
        .rollup("key")
        .count()
    )
    candidates = counts.filter(col("count") > threshold * fraction).orderBy(
        desc("count")
    )
    sample_counts = dict(candidates.take(_MOST_LISTED_KEYS + 1))
    sample_size = sample_counts.pop(None, 0)
    skew_threshold = sample_size * max(
        _TASK_LOAD_FRACTION / get_shuffle_partitions(spark), 1 / _MOST_LISTED_KEYS
    )
    hot_keys = [
        key
        for key, count in sample_counts.items()
        if in_memory or count > skew_threshold
    ]
    if len(hot_keys) == _MOST_LISTED_KEYS:
        return lit(True)
    return key_hash.isin(hot_keys) if hot_keys else None


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame | SizedDataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join a large DataFrame to a ``dimension`` that has one row per join key.

    A small dimension is broadcast. A large one uses a single shuffle with hot keys salted.
    ``rows`` is computed only once: hot keys are detected in ``like``, a materialized DataFrame with
    a similar key distribution, or else ``rows`` is materialized first. The dimension is scanned to
    measure its size, so pass it through ``materialize_with_size`` if it is expensive to compute.
    """
    if isinstance(dimension, DataFrame):
        dimension = measure_size(dimension)
    if dimension.small:
        return rows.join(dimension.for_join(), list(keys), how)
    if like is None:
        rows = like = materialize(rows)
    is_hot_key = find_hot_keys(like, keys)
    if is_hot_key is None:
        return rows.join(dimension.rows, list(keys), how)
    num_salts = min(
        _SALTS_PER_TASK * get_shuffle_partitions(rows.sparkSession), _MAX_SALTS
    )
    salt_buckets = when(is_hot_key, num_salts).otherwise(1)
    # Unlike a random salt, a hash-based salt is deterministic across task retries.
    salted = rows.withColumn(
        _SALT_COLUMN, pmod(F.hash(spark_partition_id(), *rows.columns), salt_buckets)
    )
    replicated = dimension.rows.withColumn(
        _SALT_COLUMN, explode(sequence(lit(0), salt_buckets - 1))
    )
    return salted.join(replicated, [*keys, _SALT_COLUMN], how).drop(_SALT_COLUMN)
