"""Streaming attribution: a stream-stream join of conversions to clicks in the preceding hour."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    desc,
    explode,
    floor,
    least,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    unix_millis,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from jobtally.functions.numbers import or_zero
from jobtally.functions.times import to_millis
from jobtally.operators.events import (
    CLICK,
    CONVERSION,
    has_visitor,
    is_event_type,
    valid_clicks,
    valid_events,
)
from jobtally.operators.skew import get_hot_key_threshold, get_shuffle_partitions
from jobtally.sources.datasets import read_table, stream_table
from jobtally.sources.journal import Journal
from jobtally.sources.schemas import build_schema
from jobtally.sources.scratch import create_scratch_folder
from jobtally.sources.tables import ParquetTable
from jobtally.streaming.runner import drain, with_optional_watermark

MATCH_WITHIN = timedelta(hours=1)

# Visitors outside the top N account for too small a fraction of clicks to cause straggler tasks.
_MAX_SKEWED_VISITORS = 1024

PAIR_SCHEMA = build_schema(
    "click_key, conversion_key, uid, job_id bigint, publisher_id bigint, lag_ms bigint"
)


class ClickConversionMatcher:
    """Appends each click-conversion pair once, in the micro-batch where its second event arrives.

    The join key is visitor, job and hour, so an event is compared against two hours of events
    rather than the visitor's full history. Clicks from known skewed visitors are salted, and only
    those visitors' conversions are replicated to every salt bucket.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lateness: timedelta | None = None
    ):
        self._pairs = ParquetTable(spark, folder, PAIR_SCHEMA)
        self._lateness = lateness
        self._plan = Journal(spark, f"{self._pairs.path}/_shares")

    def plan_shares(self, history: DataFrame) -> dict[str, int]:
        """Save and return salt bucket counts sized to each skewed visitor's peak hour in ``history``.

        The join state is partitioned by salt, so the counts are fixed once the stream is set up.
        """
        if not self._plan.number:
            spark = history.sparkSession
            required_salts = ceil(F.max("count") / get_hot_key_threshold(spark))
            skewed_visitors = (
                valid_clicks(history)
                .filter(has_visitor())
                .groupBy("uid", "job_id", _time_bucket())
                .count()
                .groupBy("uid")
                .agg(
                    least(required_salts, lit(get_shuffle_partitions(spark))).alias(
                        "shares"
                    )
                )
                .filter(col("shares") > 1)
            )
            self._plan.save(
                shares=dict(
                    skewed_visitors.orderBy(desc("shares")).take(_MAX_SKEWED_VISITORS)
                )
            )
        return self._plan.state["shares"]

    def writer(self, tracking: DataFrame) -> DataStreamWriter:
        """Return a writer that appends the pairs matched in a stream of tracking rows."""
        if not self._plan.number:
            self._plan.save(shares={})
        events = with_optional_watermark(
            valid_events(tracking).filter(has_visitor()), self._lateness
        )
        return (
            self._match(events)
            .writeStream.format("parquet")
            .option("path", self._pairs.path)
        )

    def read(self) -> DataFrame:
        """Return all pairs matched so far."""
        return self._pairs.read()

    def _match(self, events: DataFrame) -> DataFrame:
        time_bucket = _time_bucket()
        num_salts = lit(1)
        salt_counts = self._plan.state["shares"]
        if salt_counts:
            salt_count_map = map_from_arrays(
                lit(list(salt_counts)), lit(list(salt_counts.values()))
            )
            num_salts = when(
                col("uid").isin(*salt_counts), salt_count_map[col("uid")]
            ).otherwise(1)
        clicks = events.filter(is_event_type(CLICK)).select(
            "uid",
            "job_id",
            time_bucket.alias("slot"),
            pmod(F.hash("create_time"), num_salts).alias("share"),
            col("create_time").alias("click_key"),
            col("event_time").alias("clicked"),
            or_zero("publisher_id"),
        )
        conversions = events.filter(is_event_type(CONVERSION)).select(
            "uid",
            "job_id",
            explode(array(time_bucket - 1, time_bucket)).alias("slot"),
            explode(sequence(lit(0), num_salts - 1)).alias("share"),
            col("create_time").alias("conversion_key"),
            col("event_time").alias("converted"),
        )
        click_time = col("clicked")
        conversion_time = col("converted")
        return (
            clicks.join(conversions, ["uid", "job_id", "slot", "share"])
            .filter(conversion_time.between(click_time, click_time + lit(MATCH_WITHIN)))
            .withColumn(
                "lag_ms", unix_millis(conversion_time) - unix_millis(click_time)
            )
            .select(PAIR_SCHEMA.names)
        )


def _time_bucket() -> Column:
    return floor(unix_millis("event_time") / to_millis(MATCH_WITHIN))


def stream_click_conversion_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream tracking rows and match conversions to clicks in the preceding hour."""
    folder = create_scratch_folder(spark)
    matcher = ClickConversionMatcher(spark, f"{folder}/matches")
    matcher.plan_shares(read_table(spark, data_dir, "tracking"))
    drain(
        matcher.writer(stream_table(spark, data_dir, "tracking")),
        f"{folder}/checkpoint",
    )
    return matcher.read()
