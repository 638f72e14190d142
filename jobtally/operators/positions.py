"""Assign partitions and offsets to messages that did not get them from a broker."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    spark_partition_id,
)

from jobtally.sources.scratch import materialize
from jobtally.sources.sizes import materialize_with_size


def assign_partition_offsets(
    messages: DataFrame, end_offsets: Sequence[int], staging_dir: str
) -> DataFrame:
    """Hash each key to a partition and assign consecutive offsets starting at ``end_offsets``.

    Each task numbers its own messages, and only the per-task counts are aggregated. Messages are
    not shuffled by partition, so even a key with a third of them causes no straggler. They are
    materialized in ``staging_dir``, which keeps their offsets stable across task retries.
    """
    numbered = materialize(
        messages.withColumn(
            "msg_partition", pmod(F.hash("msg_key"), lit(len(end_offsets)))
        )
        .sortWithinPartitions("msg_partition")
        .withColumns(
            {"task": spark_partition_id(), "serial": monotonically_increasing_id()}
        ),
        staging_dir,
    )
    group_cols = ["msg_partition", "task"]
    task_window = Window.partitionBy("msg_partition").orderBy("task")
    preceding_count = F.sum("length").over(task_window) - col("length")
    first_offset = lit(list(end_offsets))[col("msg_partition")] + preceding_count
    offset_shifts = (
        numbered.groupBy(group_cols)
        .agg(count("*").alias("length"), F.min("serial").alias("first_serial"))
        .select(*group_cols, (first_offset - col("first_serial")).alias("shift"))
    )
    return numbered.join(
        materialize_with_size(offset_shifts, staging_dir).for_join(), group_cols
    ).select(
        (col("serial") + col("shift")).alias("msg_offset"),
        "msg_partition",
        *messages.columns,
    )


def require_partition_offsets(messages: DataFrame) -> DataFrame:
    """Fail the job on any message with a null offset, so it is not mistaken for a duplicate."""
    missing_offset_error = raise_error(
        "this job needs messages with offsets, as Kafka and publish give them"
    )
    return messages.withColumn(
        "msg_offset", coalesce("msg_offset", missing_offset_error)
    )
