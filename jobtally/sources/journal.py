"""Durable job state stored as a folder of versioned JSON files. The highest version is current.

Each entry is a diff against its base version: its own number with the lowest set bit cleared.
Appending to a long list therefore usually writes only the new items, and any version can be
reconstructed from a few entries.
"""

from __future__ import annotations

import json
from bisect import bisect_left
from typing import Any

from pyspark.sql import SparkSession

from jobtally.errors import ConcurrentWriteError
from jobtally.sources.files import HadoopFileSystem


class Journal:
    """Versioned state with atomic commits and optimistic concurrency control."""

    def __init__(self, spark: SparkSession, folder: str):
        self._files = HadoopFileSystem(spark, folder)
        self._folder = folder
        self.number = 0
        self.state: dict[str, Any] = {}
        self._known: dict[int, dict[str, Any]] = {0: {}}
        self.refresh()

    def refresh(self) -> None:
        """Load the latest version. Versions are contiguous, so no folder listing is needed."""
        step = 1
        while self._has(self.number + step):
            step *= 2
        candidates = range(self.number + 1, self.number + step)
        if candidates:
            offset = bisect_left(
                candidates, True, key=lambda version: not self._has(version)
            )
            self._move_to(self.number + offset)

    def save(self, **changes: Any) -> None:
        """Commit a new version with ``changes`` applied to the current state."""
        version = self.number + 1
        state = {**self.state, **changes}
        entry = _compute_diff(self._state_at(_base_version(version)), state)
        if not self._files.write_once(self._folder, _name(version), json.dumps(entry)):
            raise ConcurrentWriteError(
                f"{self._folder} has moved past entry {self.number}"
            )
        self._known[version] = state
        self._move_to(version)

    def _move_to(self, version: int) -> None:
        """Advance to ``version`` and evict cached states that no later entry can use as a base."""
        self.state, self.number = self._state_at(version), version
        base_versions = {
            version >> bits << bits for bits in range(version.bit_length() + 1)
        }
        self._known = {
            base: self._known[base] for base in base_versions & self._known.keys()
        }

    def _state_at(self, version: int) -> dict[str, Any]:
        if version not in self._known:
            entry = json.loads(
                self._files.read_text(f"{self._folder}/{_name(version)}")
            )
            # The legacy format stored a full snapshot, as a JSON object, in every entry.
            is_snapshot = isinstance(entry, dict)
            self._known[version] = (
                entry
                if is_snapshot
                else _apply_diff(self._state_at(_base_version(version)), entry)
            )
        return self._known[version]

    def _has(self, version: int) -> bool:
        return self._files.exists(f"{self._folder}/{_name(version)}")


def _compute_diff(old: Any, new: Any) -> list[Any]:
    if isinstance(old, dict) and isinstance(new, dict) and old.keys() <= new.keys():
        changed_keys = [key for key in new if key not in old or old[key] != new[key]]
        return [
            "update",
            {key: _compute_diff(old.get(key), new[key]) for key in changed_keys},
        ]
    if isinstance(old, list) and isinstance(new, list) and new[: len(old)] == old:
        return ["extend", new[len(old) :]]
    return ["set", new]


def _apply_diff(old: Any, diff: list[Any]) -> Any:
    operation, value = diff
    if operation == "update":
        return old | {
            key: _apply_diff(old.get(key), subdiff) for key, subdiff in value.items()
        }
    return old + value if operation == "extend" else value


def _base_version(version: int) -> int:
    return version & (version - 1)


def _name(version: int) -> str:
    return f"{version:010d}.json"
