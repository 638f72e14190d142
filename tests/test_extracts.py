"""Tests for CSV extracts: exact round trips, files from other writers and header mismatches."""

from __future__ import annotations

import csv
import gzip

import pytest
from pyspark.sql.functions import lit

from jobtally.errors import SchemaMismatchError
from jobtally.functions.times import loose_time
from jobtally.plans.imports import import_dimensions, import_facts, import_tracking
from jobtally.sources.datasets import read_table
from jobtally.sources.extracts import read_extracts, write_extract
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import TRACKING_SCHEMA, build_schema
from tests.compare import assert_rows_equal, assert_tables_equal
from tests.faults import SimulatedCrash, crash_at_commit
from tests.odd_data import TEXTS
from tests.rows import event, fact, make_df, parse_utc

NOTE_SCHEMA = build_schema("id bigint, text, more")
NOTES = [(note_id, text or None, text or None) for note_id, text in enumerate(TEXTS)]


def write_csv(path, rows, opener=open, encoding="utf-8", **dialect):
    with opener(path, "wt", newline="", encoding=encoding) as file:
        csv.writer(file, **dialect).writerows(rows)


def test_reads_external_csv_variants_losslessly(spark, tmp_path):
    csv_rows = [NOTE_SCHEMA.names, *NOTES]
    write_csv(tmp_path / "crlf [1] 100%.csv", csv_rows)
    write_csv(tmp_path / "lf.csv", csv_rows, lineterminator="\n", quoting=csv.QUOTE_ALL)
    write_csv(tmp_path / "marked.csv", csv_rows, encoding="utf-8-sig")
    write_csv(tmp_path / "packed.csv.gz", csv_rows, gzip.open)
    write_csv(tmp_path / "reordered.csv", [row[::-1] for row in csv_rows])
    write_csv(tmp_path / "header_only.csv", csv_rows[:1])
    write_csv(tmp_path / "empty.csv", [])
    assert_rows_equal(read_extracts(spark, str(tmp_path), NOTE_SCHEMA), NOTES * 5)


def test_large_partition_splits_into_multiple_files_and_round_trips(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    write_extract(session.range(250_000, numPartitions=1), str(tmp_path))
    lines_per_file = [path.read_text().splitlines() for path in tmp_path.glob("*.csv")]
    assert max(map(len, lines_per_file)) <= 100_001
    assert_tables_equal(
        read_extracts(spark, str(tmp_path), build_schema("id bigint")),
        spark.range(250_000),
    )


@pytest.mark.parametrize(
    "header", [["id", "text"], [*NOTE_SCHEMA.names, "extra"], ["1", "no", "header"]]
)
def test_rejects_headers_that_do_not_match_schema(spark, tmp_path, header):
    write_csv(tmp_path / "notes.csv", [header, NOTE_SCHEMA.names])
    with pytest.raises(SchemaMismatchError):
        read_extracts(spark, str(tmp_path), NOTE_SCHEMA)


def test_type_mismatch_fails_import(spark, tmp_path):
    write_csv(tmp_path / "notes.csv", [NOTE_SCHEMA.names, ["one", "a", "b"]])
    with pytest.raises(Exception, match="notes.csv"):
        read_extracts(spark, str(tmp_path), NOTE_SCHEMA).collect()


def test_imported_dimensions_match_source_when_read_as_dataset(
    spark, odd_dir, tmp_path
):
    source_df = read_table(spark, odd_dir, "publishers")
    write_extract(source_df, str(tmp_path / "extracts" / "publishers"))
    warehouse_path = str(tmp_path / "warehouse")
    totals_df = import_dimensions(
        spark, str(tmp_path / "extracts"), warehouse_path, ["publishers"]
    )
    assert_tables_equal(
        read_table(spark, warehouse_path, "publishers"), source_df.replace("", None)
    )
    assert_rows_equal(
        totals_df.select("row_count"), [(source_df.count(),)] * len(source_df.columns)
    )


def test_every_tracking_row_is_archived_by_day_or_quarantined(spark, odd_dir, tmp_path):
    source_df = read_table(spark, odd_dir, "tracking")
    extracts_path, archive_path, quarantine_path = (
        str(tmp_path / name) for name in ("in", "out", "aside")
    )
    write_extract(source_df, extracts_path)
    archive_df = import_tracking(
        spark, extracts_path, archive_path, quarantine_path
    ).read()
    expected_df = source_df.replace("", None)
    has_valid_ts = loose_time("ts").isNotNull()
    assert_tables_equal(
        archive_df.select(TRACKING_SCHEMA.names), expected_df.filter(has_valid_ts)
    )
    assert_tables_equal(
        FolderTable.find(spark, quarantine_path).read(),
        expected_df.filter(~has_valid_ts),
    )
    assert all("/event_day=" in path for path in archive_df.inputFiles())


@pytest.mark.parametrize("dies_at_commit", [1, 2])
def test_imports_each_file_exactly_once_across_crashes_and_reruns(
    spark, tmp_path, dies_at_commit
):
    paths = [str(tmp_path / name) for name in ("in", "out", "aside")]
    tracking_df = make_df(
        spark, "tracking", [event("2024-03-01 10:00:00"), event("no time")]
    )
    write_extract(tracking_df, paths[0])
    with crash_at_commit(dies_at_commit), pytest.raises(SimulatedCrash):
        import_tracking(spark, *paths)
    write_extract(tracking_df, paths[0])
    for _ in range(2):
        import_tracking(spark, *paths)
    assert [FolderTable.find(spark, path).read().count() for path in paths[1:]] == [
        2,
        2,
    ]


def test_long_header_is_not_truncated(spark, tmp_path):
    column_names = [f"column_{n}_{'x' * 200}" for n in range(30)]
    write_csv(tmp_path / "wide.csv", [column_names, range(30)])
    df = read_extracts(spark, str(tmp_path), build_schema(", ".join(column_names)))
    assert_rows_equal(df, [tuple(map(str, range(30)))])


def test_imports_current_and_legacy_fact_schemas_into_one_table(spark, tmp_path):
    updated_at = parse_utc("2024-03-01 10:00:00.000001")
    facts_df = make_df(
        spark,
        "hourly_facts",
        [fact("2024-03-01", None, clicks=2, updated_at=updated_at)],
    )
    extracts_path = str(tmp_path / "extracts")
    write_extract(facts_df, extracts_path)
    write_extract(
        facts_df.drop("updated_at").withColumn("impressions", lit(8)), extracts_path
    )
    imported_df = import_facts(spark, extracts_path, str(tmp_path / "facts")).read()
    assert_rows_equal(
        imported_df.select(
            "hours", "clicks", "conversion", "updated_at", "file_layout"
        ),
        [
            (None, 2, 0, updated_at.replace(tzinfo=None), "current"),
            (None, 2, 0, None, "old"),
        ],
    )
