"""DataFrame size estimation, used to decide when to broadcast or repartition."""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    floor,
    lit,
    octet_length,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from jobtally.functions.numbers import or_zero
from jobtally.sources.scratch import materialize_with_metrics

BROADCAST_SETTING = "spark.jobtally.broadcastLimit"

_DEFAULT_BROADCAST_LIMIT = "32m"
_BYTES_PER_VALUE = 8
_MIN_BYTES_PER_TASK = 128 * 1024
_ROWS_PER_BLOCK = 128

# A narrow projection of a wide table may be small enough to broadcast, so a DataFrame is still
# measured when its input is up to this many times the broadcast limit.
_INPUT_SLACK = 100


class SizedDataFrame(NamedTuple):
    """A DataFrame with a measured upper bound on its uncompressed ``size`` in bytes."""

    rows: DataFrame
    size: float

    @property
    def small(self) -> bool:
        """Whether the size is within the broadcast limit."""
        return self.size <= _get_broadcast_limit(self.rows.sparkSession)

    def select(self, *columns: Column | str) -> SizedDataFrame:
        """Select or rename existing columns, keeping the same upper bound on size."""
        return SizedDataFrame(self.rows.select(*columns), self.size)

    def for_join(self) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it is within the broadcast limit."""
        return broadcast(self.rows) if self.small else self.rows


def measure_size(df: DataFrame) -> SizedDataFrame:
    """Scan ``df`` to measure its size, unless it is clearly too large to broadcast."""
    if _estimate_input_bytes(df) > _INPUT_SLACK * _get_broadcast_limit(df.sparkSession):
        return SizedDataFrame(df, math.inf)
    return SizedDataFrame(df, df.agg(_total_bytes(df)).first()[0])


def materialize_with_size(df: DataFrame, folder: str | None = None) -> SizedDataFrame:
    """Materialize ``df`` and measure its size during the write."""
    materialized, metrics = materialize_with_metrics(df, folder, size=_total_bytes(df))
    return SizedDataFrame(materialized, metrics["size"])


def num_tasks_for_small_input(df: DataFrame) -> int | None:
    """Return the target task count for a batch input that fits in one file split, else None."""
    if df.isStreaming:
        return None
    spark = df.sparkSession
    size = _estimate_input_bytes(df)
    if size > _parse_byte_size(spark.conf.get("spark.sql.files.maxPartitionBytes")):
        return None
    return min(spark.sparkContext.defaultParallelism, 1 + size // _MIN_BYTES_PER_TASK)


def repartition_small_input(df: DataFrame, like: DataFrame | None = None) -> DataFrame:
    """Repartition a small input to parallelize expensive per-row work.

    A small Parquet file has a single row group, so it would otherwise be processed by one task.
    Inputs of large or unknown size already have many partitions and are never shuffled here.
    A stream has no size statistics; pass a comparable batch DataFrame as ``like`` to size it.
    """
    reference_df = df if like is None else like
    num_tasks = num_tasks_for_small_input(reference_df) or 0
    if num_tasks < 2 or num_tasks <= 2 * len(reference_df.inputFiles()):
        return df
    return df.repartition(num_tasks, *_row_block_keys(df))


def _row_block_keys(df: DataFrame) -> list[Column]:
    """Return a partition key derived from the file row index, if that metadata is available.

    Adjacent rows stay together, which keeps partial aggregation effective. Unlike round-robin
    partitioning, it is deterministic without a sort.
    """
    metadata_columns = df._jdf.queryExecution().analyzed().metadataOutput()
    if (
        metadata_columns.size() != 1
        or "row_index" not in metadata_columns.head().dataType().catalogString()
    ):
        return []
    return [floor(col("_metadata.row_index") / _ROWS_PER_BLOCK)]


def _estimate_input_bytes(df: DataFrame) -> int:
    """Sum the stored sizes of the sources of ``df``; very large if a source has no statistics."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def _parse_byte_size(setting: str) -> int:
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", setting.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


def _get_broadcast_limit(spark: SparkSession) -> int:
    return _parse_byte_size(spark.conf.get(BROADCAST_SETTING, _DEFAULT_BROADCAST_LIMIT))


def _total_bytes(df: DataFrame) -> Column:
    return or_zero(F.sum(_estimate_value_bytes(struct(*df.columns), df.schema)))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    base_size = lit(_BYTES_PER_VALUE).cast("bigint")
    if isinstance(data_type, (StringType, BinaryType)):
        return base_size + or_zero(octet_length(value))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            base_size,
        )
    if isinstance(data_type, ArrayType):
        element_type = data_type.elementType
        return or_zero(
            aggregate(
                value,
                base_size,
                lambda acc, x: acc + _estimate_value_bytes(x, element_type),
            )
        )
    return base_size
