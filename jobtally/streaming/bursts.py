"""Detection of bot-like click bursts: long runs of rapid clicks from one visitor."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit, to_date, when
from pyspark.sql.streaming import DataStreamWriter

from jobtally.functions.numbers import sum_columns
from jobtally.functions.times import period_start
from jobtally.operators.events import has_visitor, price, valid_clicks
from jobtally.sources.datasets import stream_table
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import build_schema
from jobtally.sources.scratch import materialize, create_scratch_folder
from jobtally.sources.tables import MicroBatchId
from jobtally.streaming.changes import ChangeTable, latest_by
from jobtally.streaming.runner import drain, for_each_batch

# A burst has at least this many clicks, with at most this gap between consecutive clicks.
MIN_BURST_CLICKS = 10
MAX_BURST_GAP = timedelta(seconds=10)

CLICK_RUN_SCHEMA = build_schema(
    "uid, started timestamp, ended timestamp, clicks bigint, spend double"
)

# Any non-burst run is shorter than this, which bounds the search for runs a click can merge with.
_RUN_SEARCH_MARGIN = MIN_BURST_CLICKS * MAX_BURST_GAP

# The origin of a run. Among runs with the same start time, a stored burst sorts first.
_BURST, _EARLIER, _NEW = range(3)


class BurstDetector:
    """Maintains a ``table`` of bursts, which late clicks may create, extend or merge.

    Clicks are appended as partial runs. Each batch merges its partial runs with adjacent stored
    partial runs and bursts, and writes only the bursts that change. A task therefore sorts one row
    per ten-second bucket in which a visitor clicked in that batch, plus a few adjacent rows. Spark's
    session windows are unsuitable because they never reopen a session once it is emitted.
    """

    def __init__(self, spark: SparkSession, folder: str):
        day = to_date("started")
        self._pieces = FolderTable(
            spark, f"{folder}/pieces", CLICK_RUN_SCHEMA, "day", day
        ).create()
        self.table = ChangeTable(
            spark, f"{folder}/bursts", CLICK_RUN_SCHEMA, _resolve_current_bursts
        )

    def writer(self, tracking: DataFrame) -> DataStreamWriter:
        """Return a writer that detects bursts in a stream of tracking rows."""
        clicks = (
            valid_clicks(tracking)
            .filter(has_visitor())
            .select("uid", "event_time", "bid")
        )
        return for_each_batch(clicks, self._add_clicks)

    def read(self) -> DataFrame:
        """Return all bursts so far, including those still in progress."""
        return self.table.read()

    def _add_clicks(
        self, clicks: DataFrame, batch_id: MicroBatchId, staging: str
    ) -> None:
        # Partial runs are committed last, so a replay sees the same stored runs as the first attempt.
        if self._pieces.has_applied(batch_id):
            return
        new_runs = materialize(_build_partial_runs(clicks), staging)
        if not self.table.has_applied(batch_id):
            runs = new_runs.withColumn("origin", lit(_NEW))
            if not self._pieces.is_empty():
                runs = runs.union(
                    self._pieces_near(new_runs).withColumn("origin", lit(_EARLIER))
                )
                runs = runs.union(
                    self._bursts_near(new_runs).withColumn("origin", lit(_BURST))
                )
            self.table.upsert(_compute_burst_changes(runs), batch_id)
        self._pieces.append(new_runs, batch_id)

    def _pieces_near(self, new_runs: DataFrame) -> DataFrame:
        """Return stored partial runs near ``new_runs``, scanning only each day's affected range."""
        bucket = period_start("started", _RUN_SEARCH_MARGIN)
        margin = lit(_RUN_SEARCH_MARGIN)
        buckets = new_runs.select(
            "uid",
            explode(array(bucket - margin, bucket, bucket + margin)).alias("cell"),
        )
        bounds = F.min("cell").cast("string"), (F.max("cell") + margin).cast("string")
        day_ranges = (
            buckets.groupBy(to_date("cell").cast("string")).agg(*bounds).collect()
        )
        predicates = "".join(
            f" OR started BETWEEN '{low}' AND '{high}'" for _, low, high in day_ranges
        )
        stored_runs = self._pieces.read([day for day, *_ in day_ranges]).filter(
            f"false{predicates}"
        )
        nearby_runs = stored_runs.withColumn("cell", bucket).join(
            buckets.distinct(), ["uid", "cell"], "left_semi"
        )
        return nearby_runs.select(CLICK_RUN_SCHEMA.names)

    def _bursts_near(self, new_runs: DataFrame) -> DataFrame:
        visitor_ranges = new_runs.groupBy("uid").agg(
            F.min("started").alias("low"), F.max("ended").alias("high")
        )
        gap = lit(MAX_BURST_GAP)
        within_gap = (col("ended") + gap >= col("low")) & (
            col("started") - gap <= col("high")
        )
        return (
            self.table.read()
            .join(visitor_ranges, "uid")
            .filter(within_gap)
            .select(CLICK_RUN_SCHEMA.names)
        )


def _resolve_current_bursts(changes: DataFrame) -> DataFrame:
    """Return each burst's latest version, dropping the zero-click tombstones of merged bursts."""
    return latest_by(["uid", "started"])(changes).filter(col("clicks") > 0)


def _build_partial_runs(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks by visitor and gap-sized bucket; these share a run, so no sort is needed."""
    return (
        clicks.groupBy("uid", period_start("event_time", MAX_BURST_GAP))
        .agg(
            F.min("event_time").alias("started"),
            F.max("event_time").alias("ended"),
            count("*").alias("clicks"),
            F.sum(price()).alias("spend"),
        )
        .select(CLICK_RUN_SCHEMA.names)
    )


def _compute_burst_changes(runs: DataFrame) -> DataFrame:
    """Sessionize runs by gap; return new or extended bursts, and tombstones for merged ones."""
    origin = col("origin")
    started = col("started")
    ended = col("ended")
    visitor_window = Window.partitionBy("uid").orderBy("started", "origin")
    preceding_window = visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    continues_session = started <= F.max(ended).over(preceding_window) + lit(
        MAX_BURST_GAP
    )
    burst_end = F.max(when(origin == _BURST, ended)).over(preceding_window)
    already_counted = ((origin == _EARLIER) & (ended <= burst_end)).eqNullSafe(True)
    session_start = when(col("continues"), None).otherwise(started)
    sessionized = (
        runs.withColumns(
            {"continues": continues_session, "counted_already": already_counted}
        )
        .withColumn("opening", F.max(session_start).over(visitor_window))
        .filter(~col("counted_already"))
    )
    updated_bursts = (
        sessionized.groupBy("uid", col("opening").alias("started"))
        .agg(
            F.max(ended).alias("ended"),
            *sum_columns("clicks", "spend"),
            F.max(origin).alias("origin"),
        )
        .filter((origin == _NEW) & (col("clicks") >= MIN_BURST_CLICKS))
    )
    superseded_bursts = sessionized.filter(
        (origin == _BURST) & (started > col("opening"))
    )
    tombstones = superseded_bursts.withColumns({"clicks": lit(0), "spend": lit(0.0)})
    return updated_bursts.select(CLICK_RUN_SCHEMA.names).union(
        tombstones.select(CLICK_RUN_SCHEMA.names)
    )


def stream_click_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream tracking rows and return the detected click bursts with their spend."""
    folder = create_scratch_folder(spark)
    job = BurstDetector(spark, f"{folder}/bursts")
    drain(job.writer(stream_table(spark, data_dir, "tracking")), f"{folder}/checkpoint")
    return job.read()
