"""PII erasure for inactive users. All names and addresses are fictitious."""

from __future__ import annotations

import pyarrow.parquet as pq

from jobtally.backoffice.retention import erase_expired
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.schemas import TABLE_SCHEMAS
from tests.compare import assert_rows_equal, collect_sorted_rows
from tests.rows import event, make_df, parse_utc

OLD = "2024-01-01 00:00:00"
CUTOFF = "2024-03-04 00:00:00"

ROWS = {
    "applications": [
        {
            "id": 1,
            "created_date": OLD,
            "email": " Ann@example.org",
            "conversation_id": "01",
        },
        {"id": 2, "created_date": CUTOFF, "email": "ann@example.org"},
        {"id": 3, "email": "gone@example.org", "conversation_id": "2", "city": "Velm"},
    ],
    "chat_threads": [{"id": 1, "name": "kept"}, {"id": 2, "name": "gone"}],
    "tracking": [
        event(OLD, uid="back"),
        event(CUTOFF, uid="back"),
        event(OLD, uid="gone", bid=2),
    ],
}


def open_tables(spark, base_dir):
    return {
        name: FolderTable(spark, f"{base_dir}/{name}", TABLE_SCHEMAS[name])
        for name in ROWS
    }


def filled(spark, base_dir):
    tables = open_tables(spark, base_dir)
    for name, table in tables.items():
        table.append(make_df(spark, name, ROWS[name]))
    return tables


def test_erasure_purges_values_from_all_files_of_new_tables(any_spark, tmp_path):
    tables = filled(any_spark, tmp_path)
    assert erase_expired(tables, parse_utc(CUTOFF)) == dict.fromkeys(ROWS, (1, []))
    assert_rows_equal(
        tables["applications"].read().select("email", "city"),
        [(" Ann@example.org", None), ("ann@example.org", None), (None, "Velm")],
    )
    assert_rows_equal(
        tables["chat_threads"].read().select("name"), [("kept",), (None,)]
    )
    assert_rows_equal(
        tables["tracking"].read().select("uid", "bid"),
        [*[("back", None)] * 2, (None, 2)],
    )
    for path in tmp_path.rglob("*.parquet"):
        assert "gone" not in str(pq.ParquetFile(path).read().to_pylist())

    first_run_rows = [collect_sorted_rows(table.read()) for table in tables.values()]
    erase_expired(tables, parse_utc(CUTOFF))
    assert [
        collect_sorted_rows(table.read()) for table in tables.values()
    ] == first_run_rows


def test_files_from_previous_run_are_reported_but_not_deleted(spark, tmp_path):
    filled(spark, tmp_path)
    existing_files = set(tmp_path.rglob("*.parquet"))
    reports = erase_expired(open_tables(spark, tmp_path), parse_utc(CUTOFF))
    reported_folders = {
        folder for report in reports.values() for folder in report.folders_to_remove
    }
    assert reported_folders == {str(path.parent) for path in existing_files}
    assert all(path.exists() for path in existing_files)
