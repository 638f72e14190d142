"""Tests for the Kafka and Cassandra adapters, using fake sources with the connectors' schemas.

Host names and credentials are dummy values.
"""

from __future__ import annotations

import json
import uuid
from datetime import datetime, timezone

import pytest
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from jobtally.errors import UsageError
from jobtally.plans.publish import publish
from jobtally.sources.locations import Locations
from jobtally.sources.schemas import TOPIC_MESSAGE_SCHEMA, TRACKING_SCHEMA
from jobtally.sources.tables import CassandraTable
from jobtally.sources.topics import KafkaTopic
from jobtally.streaming.runner import drain
from tests.compare import assert_rows_equal

KAFKA_RECORD_SCHEMA = """key binary, value binary, topic string, partition int, offset bigint,
    timestamp timestamp, timestampType int"""
ARRIVAL_TIME = datetime(2024, 3, 1, 10, tzinfo=timezone.utc)
RECORD = (b"5", "é".encode(), "events", 3, 2**40, ARRIVAL_TIME, 0)
CONNECTIONS = {
    "kafka": {"kafka.security.protocol": "SSL"},
    "cassandra": {"spark.cassandra.auth.username": "reader"},
}


def register_fake_source(spark, source_schema, rows, expected_options, output_dir):
    """Register a source that records writes and returns ``rows`` only if the read options match."""
    source_name = f"stand_in_{uuid.uuid4().hex}"

    class Reader(DataSourceReader):
        def __init__(self, options):
            self.addressed = all(
                options.get(name) == expected_options[name] for name in expected_options
            )

        def read(self, partition):
            return iter(rows if self.addressed else [])

    class Writer(DataSourceWriter):
        def __init__(self, options):
            self.options = dict(options)

        def write(self, records):
            for record in records:
                entry = json.dumps({**self.options, **record.asDict()})
                (output_dir / f"{uuid.uuid4().hex}.json").write_text(entry)
            return WriterCommitMessage()

    class Source(DataSource):
        @classmethod
        def name(cls):
            return source_name

        def schema(self):
            return source_schema

        def reader(self, schema):
            return Reader(self.options)

        def writer(self, schema, overwrite):
            return Writer(self.options)

    spark.dataSource.register(Source)
    return source_name


def test_cassandra_read_and_kafka_read_write(spark, tmp_path, monkeypatch):
    kafka_options = {"kafka.bootstrap.servers": "a:9092,b:9092", **CONNECTIONS["kafka"]}
    consumer_options = {
        **kafka_options,
        "subscribe": "events",
        "startingOffsets": "earliest",
    }
    monkeypatch.setattr(
        KafkaTopic,
        "FORMAT",
        register_fake_source(
            spark, KAFKA_RECORD_SCHEMA, [RECORD], consumer_options, tmp_path
        ),
    )
    row = tuple(
        map({"ts": "2024-03-01 10:00:00", "job_id": 5}.get, TRACKING_SCHEMA.names)
    )
    cassandra_options = {
        "spark.cassandra.connection.host": "c:9042",
        "keyspace": "ads",
        "table": "raw",
    }
    int_id_schema = TRACKING_SCHEMA.simpleString().replace("bigint", "int")
    source_name = register_fake_source(
        spark,
        int_id_schema,
        [row],
        cassandra_options | CONNECTIONS["cassandra"],
        tmp_path,
    )
    monkeypatch.setattr(CassandraTable, "FORMAT", source_name)

    resolver = Locations(spark, CONNECTIONS)
    topic = resolver.topic("kafka://a:9092,b:9092/events")
    tracking_df = resolver.table("cassandra://c:9042/ads/raw", "tracking").read()
    assert (
        tracking_df.schema == TRACKING_SCHEMA
        and topic.read().schema == TOPIC_MESSAGE_SCHEMA
    )
    assert_rows_equal(
        topic.read(), [(2**40, 3, ARRIVAL_TIME.replace(tzinfo=None), "5", "é")]
    )

    assert publish(tracking_df, topic).messages == 1
    (sent_record,) = [json.loads(path.read_text()) for path in tmp_path.glob("*.json")]
    assert json.loads(sent_record.pop("value"))["job_id"] == 5
    assert sent_record == {**kafka_options, "topic": "events", "key": "5"}


def test_streams_messages_between_topics(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(KafkaTopic, "FORMAT", "parquet")
    session = spark.newSession()
    session.conf.set("spark.sql.streaming.schemaInference", "true")
    session.createDataFrame([RECORD], KAFKA_RECORD_SCHEMA).write.parquet(
        f"{tmp_path}/in"
    )
    source, target = (
        KafkaTopic(session, "a:9092", name, {"path": f"{tmp_path}/{name}"})
        for name in ("in", "to")
    )
    drain(target.send_stream(source.read_stream()), f"{tmp_path}/checkpoint")
    assert_rows_equal(
        session.read.parquet(f"{tmp_path}/to").select("key", "value"), [("5", "é")]
    )


@pytest.mark.parametrize(
    "location",
    ["jdbc:mysql://host/db?password=secret", "cassandra://host/raw", "kafka://a/b"],
)
def test_rejects_invalid_locations_without_leaking_credentials(spark, location):
    with pytest.raises(UsageError) as exc_info:
        Locations(spark).table(location, "jobs")
    assert "secret" not in str(exc_info.value)
