"""Helpers for running streaming queries and passing their micro-batches to table writers."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator
from datetime import timedelta

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from jobtally.functions.times import to_millis
from jobtally.session import default_settings
from jobtally.sources.scratch import staging_folder
from jobtally.sources.tables import MicroBatchId

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, MicroBatchId, str], None]

_REPORT_INTERVAL_SECONDS = 10

# State outgrows executor memory, so keep it on local disk in RocksDB with changelog checkpointing.
_ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def with_optional_watermark(events: DataFrame, lateness: timedelta | None) -> DataFrame:
    """Add an event-time watermark if ``lateness`` is set, to evict state and drop late events."""
    if lateness is None:
        return events
    return events.withWatermark("event_time", f"{to_millis(lateness)} milliseconds")


def deduplicate_stream(
    stream: DataFrame, key: str, lateness: timedelta | None = None
) -> DataFrame:
    """Keep the first row for each value of ``key``, storing only the keys in state.

    Each task deduplicates locally before the shuffle, so a hot key does not overload one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(batch[key].unique(), value_set=batch[key]))

    # The watermark can only evict state if event time is part of the deduplication key.
    dedup_keys = [key] if lateness is None else [key, "event_time"]
    return with_optional_watermark(
        stream.mapInArrow(deduplicate_batches, stream.schema), lateness
    ).dropDuplicates(dedup_keys)


def for_each_batch(stream: DataFrame, handler: BatchHandler) -> DataStreamWriter:
    """Return a writer that calls ``handler(batch_df, batch_id, staging_dir)`` per micro-batch.

    Spark replays the last batch after a crash. To stay idempotent, a handler should check
    ``has_applied`` on each table and pass the batch ID with each write.
    """

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query ID is stored in the checkpoint: it survives restarts, but not a checkpoint reset.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with staging_folder(stream.sparkSession) as staging_dir:
            handler(batch_df, MicroBatchId(query_id, batch_number), staging_dir)

    return stream.writeStream.foreachBatch(process_batch)


def rebuild_batch_state(batch_df: DataFrame) -> None:
    """Run an already applied batch through a no-op sink so the state store is still updated."""
    batch_df.write.save(format="noop", mode="append")


def drain(writer: DataStreamWriter, checkpoint: str) -> int:
    """Process all input available since ``checkpoint`` and return the :func:`await_query` result."""
    return await_query(_start_query(writer.trigger(availableNow=True), checkpoint))


def await_query(query: StreamingQuery) -> int:
    """Wait for ``query`` to terminate. Log and return the count of rows dropped by the watermark."""
    total_dropped = 0
    last_logged_batch = -1
    terminated = False
    try:
        while not terminated:
            terminated = query.awaitTermination(_REPORT_INTERVAL_SECONDS)
            for progress in query.recentProgress:
                dropped = sum(
                    op.numRowsDroppedByWatermark for op in progress.stateOperators
                )
                if dropped and progress.batchId > last_logged_batch:
                    log.warning(
                        "batch %d dropped %d rows as too late",
                        progress.batchId,
                        dropped,
                    )
                    total_dropped, last_logged_batch = (
                        total_dropped + dropped,
                        progress.batchId,
                    )
    finally:
        query.stop()
    return total_dropped


def start_periodic_query(
    writer: DataStreamWriter, checkpoint: str, interval: timedelta
) -> StreamingQuery:
    """Resume from ``checkpoint`` and process new input at the given interval until stopped."""
    return _start_query(
        writer.trigger(processingTime=f"{to_millis(interval)} milliseconds"), checkpoint
    )


def _start_query(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    # A streaming query copies the session config when it starts.
    with default_settings(writer._spark, _ROCKSDB_STATE_STORE_CONFIG):
        return writer.option("checkpointLocation", checkpoint).start()
