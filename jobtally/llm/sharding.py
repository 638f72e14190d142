"""Split a corpus into contiguous shards of roughly equal size.

Rows are range-partitioned and sorted, and each partition computes its own running sums. Only the
per-partition totals need to be collected to the driver to derive every row's global offset.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
)

from jobtally.errors import UsageError
from jobtally.llm.batches import Batches, map_batches, lengths_to_offsets, values_of
from jobtally.llm.corpus import packed, unpack_row
from jobtally.llm.exchange import store


def assign_shards(
    docs: DataFrame, shards: int, order_by: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``size`` and the zero-based ``shard`` and ``slot`` (position in the shard) to ``docs``.

    Size is the text's UTF-8 length (zero for null) plus one separator byte. Documents are sorted by
    ``order_by``, nulls first, and the total bytes are split into one equal range per shard. Each
    document goes to the shard containing its midpoint, so no shard deviates from its target size by
    more than the largest document, and a shard may be empty. Ties are broken by a hash of the text,
    and each duplicate row gets its own slot.
    """
    if shards < 1:
        raise UsageError("there must be at least one shard")
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + 1
    # Include the source partition id so that even identical rows can be split across partitions.
    sort_key = struct(*order_by, xxhash64("text"), spark_partition_id())
    packed_docs = packed(docs, size.alias("size"), sort_key.alias("order"))
    sorted_docs = (
        packed_docs.repartitionByRange("order")
        .sortWithinPartitions("order")
        .drop("order")
    )
    schema = f"{sorted_docs.schema.toDDL()}, bytes_before bigint, rows_before bigint"
    with_offsets = map_batches(sorted_docs, _compute_running_sums, schema)
    with_offsets = store(with_offsets.withColumn("part", spark_partition_id()))

    partition_offsets, total_bytes = _compute_partition_offsets(with_offsets)
    doubled_midpoint = "CAST(2 * (part_bytes + bytes_before) + size AS DECIMAL(20))"
    sharded_docs = with_offsets.join(broadcast(partition_offsets), "part").withColumns(
        {
            "shard": expr(
                f"{doubled_midpoint} * {shards} DIV {2 * max(1, total_bytes)}"
            ).cast("int"),
            "number": col("part_rows") + col("rows_before"),
        }
    )
    shard_starts = sharded_docs.groupBy("shard").agg(F.min("number").alias("first"))
    return unpack_row(
        sharded_docs.join(broadcast(shard_starts), "shard"),
        size=col("size"),
        shard=col("shard"),
        slot=col("number") - col("first"),
    )


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write :func:`assign_shards` output to a new Parquet directory, partitioned by shard."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _compute_running_sums(batches: Batches) -> Batches:
    n_bytes = n_rows = 0
    for batch in batches:
        offsets = n_bytes + lengths_to_offsets(values_of(batch["size"]))
        row_numbers = n_rows + np.arange(len(batch))
        n_bytes, n_rows = offsets[-1], n_rows + len(batch)
        with_offsets = batch.append_column("bytes_before", pa.array(offsets[:-1]))
        yield with_offsets.append_column("rows_before", pa.array(row_numbers))


def _compute_partition_offsets(df: DataFrame) -> tuple[DataFrame, int]:
    """Return each partition's starting byte and row offsets, and the total size in bytes."""
    aggregates = F.sum("size").alias("bytes"), count("*").alias("rows")
    totals = df.groupBy("part").agg(*aggregates).toArrow().sort_by("part")
    byte_offsets, row_offsets = (
        lengths_to_offsets(totals[name].to_numpy()) for name in ("bytes", "rows")
    )
    offsets = pa.table(
        {
            "part": totals["part"],
            "part_bytes": byte_offsets[:-1],
            "part_rows": row_offsets[:-1],
        }
    )
    return df.sparkSession.createDataFrame(offsets), int(byte_offsets[-1])
