"""Builders for small test inputs. Unspecified columns default to null."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from jobtally.sources.schemas import TABLE_SCHEMAS

_id_counter = count(1)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def format_timestamp(timestamp: datetime) -> str:
    return timestamp.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3]


def event(
    ts: str | datetime | None, event_type: str | None = "click", **columns: object
) -> dict:
    """Build a tracking row for job 1 with a monotonically increasing key."""
    ts = format_timestamp(ts) if isinstance(ts, datetime) else ts
    key = f"key-{next(_id_counter):09d}"
    return {
        "create_time": key,
        "ts": ts,
        "custom_track": event_type,
        "job_id": 1,
        **columns,
    }


def make_message(
    ts: str, event_type: str | None = "click", arrival: str | None = None, **fields
) -> dict:
    """Build a topic message for job 1. The arrival time defaults to the event time."""
    payload = json.dumps({"ts": ts, "custom_track": event_type, "job_id": 1, **fields})
    return make_raw_message(payload, arrival or ts)


def make_raw_message(payload: str | None, arrival: str = "2024-03-01 00:00:00") -> dict:
    return {
        "msg_offset": next(_id_counter),
        "msg_partition": 0,
        "msg_time": parse_utc(arrival),
        "msg_value": payload,
    }


def fact(dates: str | None, hours: int | None = 10, **columns: object) -> dict:
    """Build an hourly fact row for job 1 with a monotonically increasing id."""
    return {
        "id": next(_id_counter),
        "job_id": 1,
        "dates": dates,
        "hours": hours,
        **columns,
    }


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the declared schema of ``table_name``."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write a Parquet dataset and return its path. Unspecified tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)
