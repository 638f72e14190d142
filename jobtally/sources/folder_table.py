"""A writable Parquet table with atomic commits.

Spark's built-in append and overwrite can fail midway and leave partial output in the table.
Here each write goes to a new folder and is then committed by a journal entry listing the folders
that make up the table. Until that entry exists, readers see the previous snapshot. Files are
immutable, and files from earlier runs are never deleted.
"""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from jobtally.errors import MissingTableError, SchemaMismatchError, UsageError
from jobtally.session import use_utc
from jobtally.sources.files import HadoopFileSystem
from jobtally.sources.journal import Journal
from jobtally.sources.schemas import enforce_schema
from jobtally.sources.scratch import materialize_with_metrics, staging_folder
from jobtally.sources.sizes import num_tasks_for_small_input
from jobtally.sources.tables import MicroBatchId, create_empty_df

_COMMIT_PREFIX = "data/change="
_SMALL_FOLDER_BYTES = 128 * 1024**2

# Spark's placeholder for a null partition value in folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class FolderTable:
    """A handle to the table at ``path``.

    The handle sees the snapshot from when it was opened, plus its own commits. If another writer
    commits in the meantime, the next commit fails atomically with ``ConcurrentWriteError``.

    ``partition_by`` partitions the table by a date-like column, so that writes only rewrite the
    affected partitions. The column is either in ``schema`` or derived from ``partition_value``.
    Writers may omit the ``optional`` columns, which are then read as null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        partition_value: Column | None = None,
        optional: Collection[str] = (),
    ):
        self.spark = use_utc(spark)
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self._partition_value = partition_value
        self._optional = optional
        self._written: set[str] = set()
        self._journal = Journal(spark, f"{self.path}/_journal")
        self._layout = {"schema": schema.jsonValue(), "partition_by": partition_by}
        if self._journal.state.get("layout", self._layout) != self._layout:
            raise SchemaMismatchError(f"{self.path} was created with another layout")
        if not self._journal.number:
            self._require_own_folder()

    @staticmethod
    def find(spark: SparkSession, path: str) -> FolderTable | None:
        """Open the table at ``path`` to read its latest snapshot, or return None if missing."""
        layout = Journal(spark, f"{path.rstrip('/')}/_journal").state.get("layout")
        if layout is None:
            return None
        schema = StructType.fromJson(layout["schema"])
        return _LatestSnapshotTable(spark, path, schema, layout["partition_by"])

    def create(self) -> FolderTable:
        """Create an empty table if it does not exist."""
        if not self._journal.number:
            self._commit([])
        return self

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions."""
        if not self._journal.number:
            raise MissingTableError(self.path)
        return self._read_folders(self._folders(partitions))

    def is_empty(self) -> bool:
        """Return whether the table is known to be empty from its metadata alone."""
        return not self._folders()

    def saved_mark(self) -> datetime | None:
        """Return the most recently committed watermark, if any."""
        iso_timestamp = self._journal.state.get("mark")
        return datetime.fromisoformat(iso_timestamp) if iso_timestamp else None

    def changed_since_mark(self) -> bool:
        """Return whether the latest commit was made without a watermark."""
        return not self._journal.state.get("marked")

    def has_applied(self, batch: MicroBatchId) -> bool:
        """Refresh the journal and return whether ``batch`` is already committed."""
        self._journal.refresh()
        return (
            self._journal.state.get("batches", {}).get(batch.stream, -1) >= batch.number
        )

    def version(self) -> int:
        """Return the table version, which increases with every commit."""
        return self._journal.number

    def note(self, key: str, default: Any = None) -> Any:
        """Return the latest value of ``key`` in the commit metadata (``notes``), or ``default``."""
        return self._journal.state.get("notes", {}).get(key, default)

    def append(
        self,
        rows: DataFrame,
        batch: MicroBatchId | None = None,
        mark: datetime | None = None,
        **notes: Any,
    ) -> None:
        """Append ``rows`` and record the ``notes`` metadata in the same commit."""
        self._commit(self._folders() + self.write_hidden(rows), batch, mark, **notes)

    def append_or_set_aside(
        self, rows: DataFrame, quarantine: Callable[[DataFrame], None], **notes: Any
    ) -> None:
        """Pass ``rows`` with a null partition value to ``quarantine``, then append the rest."""
        new_folders = self.write_hidden(rows)
        null_folders = [
            folder
            for folder in new_folders
            if _parse_partition_value(folder) == _NULL_PARTITION
        ]
        quarantine(self._read_folders(null_folders))
        valid_folders = [folder for folder in new_folders if folder not in null_folders]
        self._commit(self._folders() + valid_folders, **notes)

    def pack(self, small_bytes: int = _SMALL_FOLDER_BYTES) -> None:
        """Compact small folders per partition, preserving rows, watermarks and large folders."""
        fs = HadoopFileSystem(self.spark, self.path)
        small_folders = defaultdict(list)
        for folder in filter(_is_commit_folder, self._folders()):
            if fs.size(self._locate(folder)) < small_bytes:
                small_folders[tuple(folder.split("/")[2:])].append(folder)
        commit_folder, compacted = _COMMIT_PREFIX + uuid.uuid4().hex, {}
        for partition, folders in small_folders.items():
            if len(folders) > 1:
                target = "/".join([commit_folder, *partition])
                self._read_folders(folders).hint("rebalance").write.parquet(
                    self._locate(target)
                )
                compacted |= dict.fromkeys(folders, target)
        if compacted:
            folders = list(
                dict.fromkeys(
                    compacted.get(folder, folder) for folder in self._folders()
                )
            )
            self._commit(
                folders, mark=None if self.changed_since_mark() else self.saved_mark()
            )

    def link(self, parquet_path: str) -> None:
        """Register existing Parquet files without copying them. The files must stay in place."""
        if self.partition_by:
            raise ValueError(
                "only a table without partitions can take files as they are"
            )
        self._commit(
            [
                *self._folders(),
                HadoopFileSystem(self.spark, parquet_path).full_path(parquet_path),
            ]
        )

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        batch: MicroBatchId | None = None,
        mark: datetime | None = None,
        **notes: Any,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``rows``."""
        replaced_folders = set(self._folders(partitions))
        new_folders = self.write_hidden(rows)
        if partitions is not None and not set(
            map(_parse_partition_value, new_folders)
        ) <= set(partitions):
            raise ValueError(
                "some rows lie outside the partitions that they should replace"
            )
        retained_folders = [
            folder for folder in self._folders() if folder not in replaced_folders
        ]
        self._commit(retained_folders + new_folders, batch, mark, **notes)

    def merge(
        self,
        updates_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: MicroBatchId | None = None,
        mark: datetime | None = None,
    ) -> None:
        """Overwrite the affected partitions with ``merge_fn(existing_df, updates_df)``.

        If the table is empty, ``updates_df`` is written as is.
        """
        if self.is_empty():
            self.replace(updates_df, batch=batch, mark=mark)
        elif not self.partition_by:
            self.replace(merge_fn(self.read(), updates_df), batch=batch, mark=mark)
        else:
            with staging_folder(self.spark) as staging:
                updates_df, partitions = self.stage(updates_df, staging)
                self.replace(
                    merge_fn(self.read(partitions), updates_df), partitions, batch, mark
                )

    def upsert(
        self, rows: DataFrame, keys: Sequence[str], batch: MicroBatchId | None = None
    ) -> None:
        """Upsert ``rows`` on ``keys``, replacing matching rows and inserting the rest."""

        def apply_upsert(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return existing_df.join(
                updates_df.select(*keys), list(keys), "left_anti"
            ).unionByName(updates_df)

        self.merge(enforce_schema(rows, self.schema), apply_upsert, batch)

    def stage(
        self, rows: DataFrame, folder: str | None = None
    ) -> tuple[DataFrame, list[str]]:
        """Materialize ``rows`` and return them with their distinct partition values."""
        partition_values = collect_set(self._partition().cast("string"))
        staged_df, metrics = materialize_with_metrics(
            rows, folder, partitions=partition_values
        )
        return staged_df, list(metrics["partitions"])

    def write_hidden(self, rows: DataFrame) -> list[str]:
        """Write ``rows`` and return the new folders, which readers cannot see until committed."""
        folder = _COMMIT_PREFIX + uuid.uuid4().hex
        self._written.add(folder)
        target = f"{self.path}/{folder}"
        rows = enforce_schema(rows, self.schema, self._optional)
        if not self.partition_by:
            rows.write.parquet(target)
            return [folder]
        partitioned_df = _repartition_by_day(
            rows.withColumn(self.partition_by, self._partition()), self.partition_by
        )
        partitioned_df.write.parquet(target, partitionBy=self.partition_by)
        return self._partitions_in(folder)

    def unused_folders(self) -> list[str]:
        """List folders of overwritten or uncommitted data, for a retention tool to delete.

        The result includes in-progress writes and folders that readers of older snapshots may
        still need. Only delete folders that appear in two listings taken several hours apart.
        """
        folders = list(filter(_is_commit_folder, self._entries("data")))
        if self.partition_by:
            folders = [
                folder for commit in folders for folder in self._partitions_in(commit)
            ]
        return sorted(map(self._locate, set(folders) - set(self._folders())))

    def remove_own_unused(self) -> None:
        """Delete only the :meth:`unused_folders` written by this instance."""
        owned_prefixes = tuple(map(self._locate, self._written))
        for folder in self.unused_folders():
            if folder.startswith(owned_prefixes):
                HadoopFileSystem(self.spark, self.path).remove(folder)

    def _require_own_folder(self) -> None:
        """Reject a path with other files: a new table would hide them and force a full reload."""
        unexpected_entries = set(self._entries(".")) - {"./data", "./_journal"}
        if unexpected_entries or not all(map(_is_commit_folder, self._entries("data"))):
            raise UsageError(
                f"{self.path} holds other files; a new table needs its own folder"
            )

    def _read_folders(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema)
        if self.partition_by:
            reader = reader.option("basePath", f"{self.path}/data")
        return reader.parquet(*map(self._locate, folders)).select(self.schema.names)

    def _partitions_in(self, folder: str) -> list[str]:
        return [
            entry
            for entry in self._entries(folder)
            if f"/{self.partition_by}=" in entry
        ]

    def _entries(self, folder: str) -> list[str]:
        fs = HadoopFileSystem(self.spark, self.path)
        path = f"{self.path}/{folder}"
        return (
            [f"{folder}/{name}" for name in fs.names(path)] if fs.exists(path) else []
        )

    def _partition(self) -> Column:
        return (
            col(self.partition_by)
            if self._partition_value is None
            else self._partition_value
        )

    def _folders(self, partitions: Collection[str] | None = None) -> list[str]:
        folders = self._journal.state.get("folders", [])
        if partitions is None:
            return folders
        if not self.partition_by:
            raise ValueError(f"{self.path} has no partitions")
        requested = set(partitions)
        return [
            folder for folder in folders if _parse_partition_value(folder) in requested
        ]

    def _locate(self, folder: str) -> str:
        return f"{self.path}/{folder}" if folder.startswith("data/") else folder

    def _commit(
        self,
        folders: list[str],
        batch: MicroBatchId | None = None,
        mark: datetime | None = None,
        **notes: Any,
    ) -> None:
        changes = {
            "layout": self._layout,
            "folders": folders,
            "marked": mark is not None,
        }
        if batch:
            changes["batches"] = {
                **self._journal.state.get("batches", {}),
                batch.stream: batch.number,
            }
        if mark:
            changes["mark"] = mark.isoformat()
        if notes:
            changes["notes"] = {**self._journal.state.get("notes", {}), **notes}
        self._journal.save(**changes)


class _LatestSnapshotTable(FolderTable):
    """A handle that always reads the latest snapshot, for lookups in long-running streams."""

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        self._journal.refresh()
        return super().read(partitions)


def _repartition_by_day(rows: DataFrame, day_col: str) -> DataFrame:
    """Repartition so that low-volume days get one file and high-volume days span many tasks.

    For small inputs, rebalancing would send every day to one task that writes its files serially.
    """
    num_tasks = num_tasks_for_small_input(rows)
    return (
        rows.repartition(num_tasks, day_col)
        if num_tasks
        else rows.hint("rebalance", day_col)
    )


def _is_commit_folder(folder: str) -> bool:
    return folder.startswith(_COMMIT_PREFIX)


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
