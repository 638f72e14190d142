"""Encode events as topic messages, decode them, and classify why a message cannot be loaded."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, to_json, when
from pyspark.sql.types import StructType

from jobtally.functions.strict_json import is_single_object, parse_object
from jobtally.functions.times import INITIAL_WATERMARK, strict_time, format_strict_time
from jobtally.operators.events import (
    KNOWN_EVENT_TYPES,
    is_event_after,
    is_event_type,
    price,
)
from jobtally.operators.once import with_computed_once
from jobtally.operators.rollup import ROLLUP_INPUT_COLUMNS
from jobtally.sources.schemas import EVENT_PAYLOAD_SCHEMA, KEYED_EVENT_PAYLOAD_SCHEMA
from jobtally.sources.sizes import repartition_small_input

# The source label that consumers expect in every message.
MESSAGE_SOURCE = "cassandra"

ACCEPTED = "ok"


@dataclass(frozen=True)
class MessageFormat:
    """Options for serializing events as JSON.

    ``normalize_times`` converts ISO timestamp variants to the one format the loader accepts.
    ``explicit_nulls`` writes null fields instead of omitting them.
    ``event_keys`` adds ``create_time`` so that consumers can deduplicate re-sent events.
    """

    normalize_times: bool = False
    explicit_nulls: bool = False
    event_keys: bool = False

    @property
    def payload(self) -> StructType:
        """The payload schema for this format."""
        return KEYED_EVENT_PAYLOAD_SCHEMA if self.event_keys else EVENT_PAYLOAD_SCHEMA


PLAIN_FORMAT = MessageFormat()
NORMALIZED_FORMAT = MessageFormat(normalize_times=True, explicit_nulls=True)
KEYED_FORMAT = MessageFormat(event_keys=True)


def encode_events(
    events: DataFrame, message_format: MessageFormat = PLAIN_FORMAT
) -> DataFrame:
    """Encode each event with its job id as ``msg_key`` and a JSON object as ``msg_value``."""
    overrides = {"bid": price(), "source": lit(MESSAGE_SOURCE)}
    if message_format.normalize_times:
        overrides["ts"] = format_strict_time("event_time")
    options = {"ignoreNullFields": str(not message_format.explicit_nulls)}
    return events.withColumns(overrides).select(
        col("job_id").cast("string").alias("msg_key"),
        to_json(struct(*message_format.payload.names), options).alias("msg_value"),
    )


def with_payload(
    messages: DataFrame, payload: StructType = EVENT_PAYLOAD_SCHEMA
) -> DataFrame:
    """Add ``well_formed`` and the fields of the ``payload`` schema to every message.

    If the value is not a single JSON object, all fields are null. A missing or wrongly typed field
    is null, and the other fields keep their values.
    """
    value = col("msg_value")
    parsed = col("parsed")
    validated = with_computed_once(
        repartition_small_input(messages).withColumn(
            "parsed", parse_object(value, payload)
        ),
        payload=when(is_single_object(value, parsed), parsed),
    )
    return validated.select(
        *messages.columns,
        col("payload").isNotNull().alias("well_formed"),
        *[f"payload.{name}" for name in payload.names],
    )


def decode_messages(
    messages: DataFrame, payload: StructType = EVENT_PAYLOAD_SCHEMA
) -> DataFrame:
    """Apply :func:`with_payload` and add ``event_time``, without dropping any messages."""
    return with_computed_once(
        with_payload(messages, payload), event_time=strict_time("ts")
    )


def message_events(
    messages: DataFrame,
    watermark: datetime = INITIAL_WATERMARK,
    payload: StructType = EVENT_PAYLOAD_SCHEMA,
) -> DataFrame:
    """Return the decoded messages with a job and an event time strictly after ``watermark``."""
    return decode_messages(messages, payload).filter(is_event_after(watermark))


def classify_message(watermark: datetime, late_label: str) -> Column:
    """Return the first rejection reason that applies to a decoded message, or ``ok``."""
    return (
        when(~col("well_formed"), "bad_json")
        .when(col("event_time").isNull(), "bad_ts")
        .when(col("job_id").isNull(), "no_job")
        .when(col("event_time") <= lit(watermark), late_label)
        .when(is_event_type(*KNOWN_EVENT_TYPES), ACCEPTED)
        .otherwise("unknown_kind")
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events by ``create_time``, counting removed duplicates in ``copies_dropped``.

    Events published without a key cannot be distinguished from duplicates, so they all count:
    identical ones collapse into a row whose ``weight`` is their count. Other rows have weight 1.
    """
    is_keyless = col("create_time").isNull()
    fields = struct(*ROLLUP_INPUT_COLUMNS)
    weight = when(is_keyless, col("copies")).otherwise(1)
    return (
        events.groupBy("create_time", when(is_keyless, fields).alias("keyless_fields"))
        .agg(F.min(fields).alias("event"), count("*").alias("copies"))
        .select(
            "create_time",
            "event.*",
            weight.alias("weight"),
            (col("copies") - weight).alias("copies_dropped"),
        )
    )
