"""The hourly fact table, stored in a folder or a database, and its incremental load watermark.

Each load sets ``updated_at`` to the latest event time it processed. The maximum ``updated_at`` is
the *watermark*: the next load reads only later events, so the table is the loader's only state.

A column with second precision would shift the watermark, causing duplicated or skipped events. Such
tables store rounded timestamps, and the exact watermark is committed atomically with the rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros

from jobtally.errors import ConcurrentWriteError
from jobtally.functions.times import (
    INITIAL_WATERMARK,
    from_micros,
    period_start,
    real_day,
    to_micros,
)
from jobtally.sources.database import DatabaseTable
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import FACT_SCHEMA, enforce_schema, build_schema

STORED_FACT_SCHEMA = build_schema("id bigint", FACT_SCHEMA)

_SECOND = timedelta(seconds=1)
_EVENT_TIME_DIGITS = 3
_EXACT_WATERMARK_KEY = "exact mark"


def greatest_time(rows: DataFrame, column: str) -> datetime | None:
    """Return the maximum of a timestamp column, or None if it has no non-null values."""
    return from_micros(rows.agg(unix_micros(F.max(column))).first()[0])


def get_watermark(facts: DataFrame) -> datetime:
    """Return the maximum ``updated_at`` in ``facts``, or the initial watermark if there is none."""
    return greatest_time(facts, "updated_at") or INITIAL_WATERMARK


def _with_rounded_timestamps(facts: DataFrame) -> DataFrame:
    shifted_ts = col("updated_at") + lit(_SECOND / 2)
    return facts.withColumn("updated_at", period_start(shifted_ts, _SECOND))


def _rounds_to(exact: datetime | None, rounded: datetime | None) -> bool:
    return exact is not None and (exact + _SECOND / 2).replace(microsecond=0) == rounded


class FolderFactTable(FolderTable):
    """A Parquet-backed fact table, created if it does not exist.

    ``by_day`` partitions by day, which repairs require; rows with no valid date go to ``undated``.
    Without it, a load avoids a shuffle and writes a single folder. A table created with
    ``whole_seconds`` rounds ``updated_at`` to the nearest second on every subsequent write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by_day: bool = True,
        whole_seconds: bool = False,
    ):
        day = coalesce(real_day("dates").cast("string"), lit("undated"))
        super().__init__(
            spark,
            path,
            STORED_FACT_SCHEMA,
            "day" if by_day else None,
            day,
            optional=["id"],
        )
        if not self.version():
            self._commit([], whole_seconds=whole_seconds)

    def write_hidden(self, rows: DataFrame) -> list[str]:
        """Write ``rows`` without committing, rounding ``updated_at`` to the table's precision."""
        return super().write_hidden(
            _with_rounded_timestamps(rows) if self._rounds() else rows
        )

    def mark(self) -> datetime:
        """Return the watermark, even if a repair has since replaced the rows that set it.

        Each load commits its watermark with its rows, so the next load avoids a table scan.
        """
        exact, stored = self.saved_mark(), None
        if self.changed_since_mark() and not self.is_empty():
            stored = greatest_time(self.read(), "updated_at")
        if self._rounds() and _rounds_to(exact, stored):
            return exact
        return max(filter(None, (exact, stored)), default=INITIAL_WATERMARK)

    def append_load(
        self, rows: DataFrame, mark: datetime, new_watermark: datetime
    ) -> None:
        """Append ``rows`` loaded from ``mark`` to ``new_watermark``; fail on a concurrent load."""
        self.append(rows, mark=max(mark, new_watermark))

    def _rounds(self) -> bool:
        return self.note("whole_seconds", False)


class DatabaseFactTable(DatabaseTable):
    """A fact table in the warehouse database, with auto-generated ids.

    If ``updated_at`` lacks millisecond precision, the exact watermark is kept in the ledger table.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        name: str,
        options: Mapping[str, str] | None = None,
    ):
        super().__init__(spark, url, name, STORED_FACT_SCHEMA, options, numbered=True)

    def mark(self) -> datetime:
        """Return the watermark: the maximum ``updated_at`` before any rounding."""
        stored = get_watermark(self.aggregate("updated_at", "MAX").toDF("updated_at"))
        exact = (
            from_micros(self.ledger_entry(_EXACT_WATERMARK_KEY))
            if self._rounds()
            else None
        )
        return exact if _rounds_to(exact, stored) else stored

    def append_load(
        self, rows: DataFrame, mark: datetime, new_watermark: datetime
    ) -> None:
        """Append ``rows`` loaded from ``mark`` to ``new_watermark``; fail on a concurrent load.

        The conflict check takes no lock, so it misses a load that is committing at the same time.
        """
        needs_rounding = self._rounds()
        facts = enforce_schema(rows, FACT_SCHEMA)
        with self._moving_in(
            _with_rounded_timestamps(facts) if needs_rounding else facts
        ) as (statement, _):
            if self.mark() != mark:
                raise ConcurrentWriteError(
                    f"{self.name} was loaded past {mark} in the meantime"
                )
            if needs_rounding:
                self._record(statement, _EXACT_WATERMARK_KEY, to_micros(new_watermark))

    def _rounds(self) -> bool:
        return self.fraction_digits("updated_at") < _EVENT_TIME_DIGITS


FactTable = FolderFactTable | DatabaseFactTable
