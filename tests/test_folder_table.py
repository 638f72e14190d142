"""Tests for folder tables and staging folders: atomic commits and protection of unrelated files."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from jobtally.errors import (
    ConcurrentWriteError,
    MissingTableError,
    SchemaMismatchError,
    UsageError,
)
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.journal import Journal
from jobtally.sources.schemas import build_schema
from jobtally.sources.scratch import materialize, get_shared_folder, staging_folder
from jobtally.sources.tables import MicroBatchId
from tests.compare import assert_rows_equal
from tests.rows import parse_utc

ROW_SCHEMA = build_schema("day, key int, value int")
INITIAL_ROWS = [("2024-03-01", 1, 10), ("2024-03-02", 2, 20)]


@pytest.fixture
def open_table(any_spark, tmp_path):
    def _open_table():
        return FolderTable(
            any_spark, str(tmp_path / "table"), ROW_SCHEMA, partition_by="day"
        )

    _open_table().append(any_spark.createDataFrame(INITIAL_ROWS, ROW_SCHEMA))
    return _open_table


def rows(table, *data):
    return table.spark.createDataFrame(list(data), ROW_SCHEMA)


def test_upsert_rewrites_only_affected_partitions(open_table):
    table = open_table()
    unchanged_files = table.read(["2024-03-01"]).inputFiles()
    changes = [("2024-03-02", 2, 21), ("2024-03-03", 3, 30)]
    table.upsert(rows(table, *changes), ["key"])
    assert_rows_equal(open_table().read(), [INITIAL_ROWS[0], *changes])
    assert open_table().read(["2024-03-01"]).inputFiles() == unchanged_files
    (unused_folder,) = table.unused_folders()
    assert unused_folder.endswith("day=2024-03-02") and Path(unused_folder).exists()


def test_append_rewrites_no_files_and_compaction_skips_large_folders(open_table):
    table = open_table()
    small_rows = [("2024-03-01", key, 0) for key in range(3, 7)]
    large_rows = [("2024-03-01", key, key**2) for key in range(5_000)]
    table.append(rows(table, *large_rows))
    unchanged_files = {*table.read(["2024-03-02"]).inputFiles()}
    unchanged_files |= {
        max(table.read().inputFiles(), key=lambda f: Path(f[5:]).stat().st_size)
    }
    for row in small_rows:
        table.append(rows(table, row), mark=parse_utc("2024-03-01"))
    assert table.unused_folders() == []
    FolderTable.find(table.spark, table.path).pack(small_bytes=10_000)
    compacted = open_table()
    assert (
        unchanged_files < set(compacted.read().inputFiles())
        and len(compacted.unused_folders()) == 5
    )
    assert (
        compacted.saved_mark() == parse_utc("2024-03-01")
        and not compacted.changed_since_mark()
    )
    assert_rows_equal(compacted.read(), INITIAL_ROWS + small_rows + large_rows)


def test_failed_write_leaves_table_unchanged(open_table):
    table = open_table()
    failing_df = table.read().withColumn("value", raise_error("lost").cast("int"))
    with pytest.raises(Exception, match="lost"):
        table.replace(failing_df)
    table.write_hidden(rows(table, ("2024-03-01", 9, 90)))
    assert_rows_equal(open_table().read(), INITIAL_ROWS)


def test_second_concurrent_writer_fails_atomically(open_table):
    first, second = open_table(), open_table()
    first.append(rows(first, ("2024-03-01", 3, 30)), MicroBatchId("stream", 4))
    with pytest.raises(ConcurrentWriteError):
        second.append(rows(second, ("2024-03-01", 4, 40)))
    assert second.has_applied(MicroBatchId("stream", 4))
    assert not second.has_applied(MicroBatchId("stream", 5)) and not second.has_applied(
        MicroBatchId("other", 0)
    )
    assert_rows_equal(second.read(), [*INITIAL_ROWS, ("2024-03-01", 3, 30)])


def test_reader_sees_latest_commit(open_table):
    writer = open_table()
    reader = FolderTable.find(writer.spark, writer.path)
    writer.replace(rows(writer, ("2024-03-05", 5, 50)))
    assert_rows_equal(reader.read(), [("2024-03-05", 5, 50)])


def test_rejects_schema_mismatch_and_rows_outside_target_partitions(open_table):
    table = open_table()
    with pytest.raises(SchemaMismatchError):
        FolderTable(table.spark, table.path, ROW_SCHEMA)
    with pytest.raises(SchemaMismatchError, match="bigint"):
        table.append(table.read().withColumn("key", col("key").cast("bigint")))
    with pytest.raises(ValueError, match="outside"):
        table.replace(table.read(), ["2024-03-01"])


def test_missing_table_is_not_treated_as_empty(spark, tmp_path):
    assert FolderTable.find(spark, str(tmp_path)) is None
    with pytest.raises(MissingTableError):
        FolderTable(spark, str(tmp_path), ROW_SCHEMA).read()
    assert_rows_equal(FolderTable(spark, str(tmp_path), ROW_SCHEMA).create().read(), [])


def test_unrelated_files_block_table_creation_and_are_not_listed_as_unused(
    spark, tmp_path
):
    table = FolderTable(spark, str(tmp_path / "table"), ROW_SCHEMA).create()
    for parent in ("table", "project"):
        (tmp_path / parent / "data" / "precious").mkdir(parents=True)
    assert table.unused_folders() == []
    with pytest.raises(UsageError, match="other files"):
        FolderTable(spark, str(tmp_path / "project"), ROW_SCHEMA)


def test_journal_opens_at_latest_entry(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    for version in range(1, 19):
        writer.save(count=version)
        assert Journal(spark, str(tmp_path)).state == {"count": version}


def test_journal_stores_list_appends_as_deltas(spark, tmp_path):
    writer = Journal(spark, str(tmp_path))
    names = [f"{n:0100d}" for n in range(100)]
    for count in range(1, 101):
        writer.save(folders=names[:count], notes={"count": count})
    assert sum(entry.stat().st_size for entry in tmp_path.glob("*.json")) < 50_000
    assert Journal(spark, str(tmp_path)).state == {
        "folders": names,
        "notes": {"count": 100},
    }


def test_journal_changes_round_trip_after_full_snapshots(spark, tmp_path):
    for version in range(1, 4):
        (tmp_path / f"{version:010d}.json").write_text(
            json.dumps({"value": [version], "fixed": 0})
        )
    reader = Journal(spark, str(tmp_path))
    for value in (
        [3, 4],
        [4],
        [],
        None,
        {"a": [1]},
        {"a": [1, 2], "b": None},
        {"b": 1},
        {},
        "end",
    ):
        Journal(spark, str(tmp_path)).save(value=value)
        reader.refresh()
        assert (
            reader.state
            == Journal(spark, str(tmp_path)).state
            == {"value": value, "fixed": 0}
        )


def test_staging_removes_only_its_own_folder(spark):
    materialized_df = materialize(spark.range(3))
    with staging_folder(spark) as staging_dir:
        assert staging_dir.startswith(spark.conf.get("spark.checkpoint.dir"))
        materialize(spark.range(3), staging_dir)
    assert not Path(staging_dir).exists()
    assert materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
