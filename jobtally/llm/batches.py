"""Arrow UDF helpers that limit batch size in bytes, regardless of text length."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def with_batch_udf(
    df: DataFrame,
    name: str,
    return_type: str,
    func: Callable[..., pa.Array],
    *cols: Column | str,
    fusable: bool = False,
) -> DataFrame:
    """Add the column ``name`` by applying ``func`` to ``cols`` as Arrow arrays.

    A ``fusable`` UDF may share a worker with the next UDF, but may be re-evaluated for each use.
    """

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return _release_arrow_memory(func(*arrays))

    udf = arrow_udf(process_batch, return_type)
    udf = udf if fusable else udf.asNondeterministic()
    return _limit_batch_size(df).withColumn(name, udf(*cols))


def with_scalar_udf(
    df: DataFrame,
    name: str,
    return_type: str,
    func: Callable[..., Any],
    *cols: Column | str,
) -> DataFrame:
    """Like :func:`with_batch_udf`, but call ``func`` once per row."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_per_row(*arrays: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(values_of, arrays))), arrow_type)

    return with_batch_udf(df, name, return_type, apply_per_row, *cols)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's iterator of Arrow record batches."""

    def process_partition(batches: Batches) -> Batches:
        return map(_release_arrow_memory, func(map(_release_arrow_memory, batches)))

    return _limit_batch_size(df).mapInArrow(process_partition, schema)


def values_of(array: pa.Array) -> np.ndarray:
    """Convert an Arrow array to NumPy. Null strings and lists become None."""
    return array.to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: Any) -> np.ndarray:
    """Convert ``lengths`` to start offsets, followed by the final end offset."""
    return np.r_[0, np.cumsum(lengths, dtype=np.int64)]


def build_list_array(values: Any, lengths: Any) -> pa.ListArray:
    """Split ``values`` into lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def _release_arrow_memory(batch: Any) -> Any:
    """Release unused Arrow memory, as reused workers would otherwise keep their peak allocation."""
    pa.default_memory_pool().release_unused()
    return batch


def _limit_batch_size(df: DataFrame) -> DataFrame:
    """Cap the batch size unless already configured, as UDFs need many times that in memory."""
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)
    return df
