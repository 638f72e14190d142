"""Fault injection helpers."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql import DataFrame

from jobtally.sources.journal import Journal


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


def crash(*_: object) -> None:
    raise SimulatedCrash("injected crash")


def inject_task_failures(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that the first attempt of every task fails after emitting its rows."""

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("injected loss")

    return df.mapInArrow(fail_first_attempt, df.schema)


@contextmanager
def crash_at_commit(number: int, after: bool = False) -> Iterator[None]:
    """Crash just before commit ``number`` (1-based) in the block, or just after it if ``after``."""
    commit_counter = count(1)
    original_save = Journal.save

    def save_or_crash(journal: Journal, **changes: object) -> None:
        should_crash = next(commit_counter) == number
        if after or not should_crash:
            original_save(journal, **changes)
        if should_crash:
            crash()

    with patch.object(Journal, "save", save_or_crash):
        yield
