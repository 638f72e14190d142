"""A streaming file source that tests populate one file at a time."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from jobtally.sources.schemas import TABLE_SCHEMAS
from jobtally.sources.tables import ParquetTable
from jobtally.streaming.runner import drain
from tests.rows import make_arrow_table


class StreamFeeder:
    def __init__(self, spark: SparkSession, base_dir: Path, name: str):
        self.name = name
        self.checkpoint = str(base_dir / "checkpoint")
        self._folder = base_dir / name
        self._folder.mkdir()
        self._table = ParquetTable(spark, str(self._folder), TABLE_SCHEMAS[name])

    def add(self, rows: list[dict]) -> StreamFeeder:
        temp_path = self._folder / ".draft"
        pq.write_table(make_arrow_table(self.name, rows), temp_path)
        temp_path.rename(self._folder / f"{uuid.uuid4().hex}.parquet")
        return self

    def lose_last_commit(self) -> None:
        """Delete the last commit file to simulate a crash between a batch's write and commit."""
        commits_dir = Path(self.checkpoint) / "commits"
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def stream(self) -> DataFrame:
        return self._table.read_stream()

    def drain(self, writer_factory: Callable[[DataFrame], DataStreamWriter]) -> int:
        return drain(writer_factory(self.stream()), self.checkpoint)
