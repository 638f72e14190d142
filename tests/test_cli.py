"""End-to-end CLI tests that run commands in sequence, as an operator would."""

from __future__ import annotations

import shlex

import pytest

from jobtally import cli
from jobtally.catalog import all_queries
from jobtally.commands import LIVE_TABLES
from jobtally.sources.folder_table import FolderTable
from tests.compare import assert_rows_equal
from tests.rows import event, fact, make_message, write_dataset

TEN = "2024-03-01 10:00:00"
NEXT_DAY = "2024-03-02T09:00:00Z"
SINGLE_DAY_ARGS = "--first-day 2024-03-01 --last-day 2024-03-01"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Return a CLI runner that expands ``~`` to ``tmp_path`` and ``{NAME}`` to that table's path."""
    tables = {
        "tracking": [event(TEN, bid=2), event(NEXT_DAY, bid=3), event("junk")],
        "topic_messages": [
            make_message(TEN),
            make_message(TEN),
            make_message(TEN, "view"),
        ],
        "hourly_facts": [fact("2024-03-01", clicks=4), fact("2024-02-01", clicks=5)],
        "jobs": [{"id": 1, "company_id": "7", "campaign_id": "2", "group_id": "3"}],
        "campaigns": [{"id": 2, "campaign_name": "Spring"}],
        "publishers": [{"id": 4}],
    }
    data_dir = write_dataset(tmp_path / "data", **tables)
    paths = {name: f"{data_dir}/{name}.parquet" for name in tables}
    monkeypatch.setattr(cli, "build_session", lambda *_: spark)

    def run_command(command, status=0):
        assert (
            cli.main(shlex.split(command.replace("~", str(tmp_path)).format(**paths)))
            == status
        )

    return run_command


@pytest.fixture
def table(spark, tmp_path):
    return lambda name: FolderTable.find(spark, str(tmp_path / name)).read()


def test_batch_pipeline_loads_repairs_and_reports(spark, run, table, tmp_path):
    facts_arg = "--facts ~/warehouse/hourly_facts"
    run("copy-facts --facts {hourly_facts} --into ~/warehouse/hourly_facts")
    for _ in range(2):
        run(
            "publish-and-load --tracking {tracking} --topic ~/topic --jobs {jobs} "
            f"{facts_arg} --state ~/state --normalize-times --event-keys"
        )
    run(f"fold-days {facts_arg} {SINGLE_DAY_ARGS}")
    run(f"restate-companies {facts_arg} --jobs {{jobs}}")
    assert_rows_equal(
        table("warehouse/hourly_facts").select("dates", "clicks", "company_id"),
        [("2024-02-01", 5, 7), ("2024-03-01", 5, 7), ("2024-03-02", 1, 7)],
    )
    run(
        f"backfill --tracking {{tracking}} {facts_arg} --jobs {{jobs}} {SINGLE_DAY_ARGS}"
    )
    run("query --name job_daily_funnel --data-dir ~/warehouse --into ~/report")
    report_df = spark.read.parquet(str(tmp_path / "report"))
    assert_rows_equal(
        report_df.select("clicks", "spend"), [(5, 0.0), (1, 2.0), (1, 3.0)]
    )


def test_streaming_pipeline_publishes_and_loads_events(run, table):
    run(
        "stream-publish --tracking {tracking} --topic ~/topic --checkpoint ~/at --normalize-times"
    )
    run(
        "stream-load --topic ~/topic --facts ~/facts --jobs {jobs} --checkpoint ~/loaded"
    )
    expected = [("2024-03-01", 1, 2.0), ("2024-03-02", 1, 3.0)]
    assert_rows_equal(table("facts").select("dates", "clicks", "spend_hour"), expected)


def test_publish_after_timestamp_and_load_without_jobs_table(run, table, capsys):
    run(
        "publish --tracking {tracking} --topic ~/topic --after 2024-03-02 --normalize-times"
    )
    run("load --topic ~/topic --facts ~/facts --jobs ~/absent", status=1)
    assert "MissingTableError" in capsys.readouterr().err
    run("load --topic ~/topic --facts ~/facts --jobs ~/absent --jobs-optional")
    assert_rows_equal(table("facts").select("dates", "company_id"), [("2024-03-02", 0)])


@pytest.mark.parametrize(
    ("line", "complaint"),
    [
        ("load --topic ~/mistyped --facts ~/facts --jobs {jobs}", "mistyped"),
        (
            "load --topic {topic_messages} --facts ~/data --jobs {jobs}",
            "holds other files",
        ),
        (
            "load --topic {topic_messages} --facts {hourly_facts} --jobs {jobs}",
            "holds other files",
        ),
        (f"fold-days --facts ~/mistyped {SINGLE_DAY_ARGS}", "holds no fact table"),
        ("compact-live --table job-hours --folder ~/mistyped", "mistyped"),
        (
            "keep-live --table bursts --tracking ~ --into ~ --checkpoint ~ --lateness 1",
            "takes no",
        ),
    ],
)
def test_invalid_arguments_fail_before_any_write(
    run, tmp_path, capsys, line, complaint
):
    paths_before = set(tmp_path.rglob("*"))
    run(line, status=1)
    assert complaint in capsys.readouterr().err
    assert set(tmp_path.rglob("*")) == paths_before


def test_dedup_quarantine_compact_and_merge(run, table, capsys):
    run("dedup-topic --topic {topic_messages} --into ~/topic")
    run(
        "quarantine --topic ~/topic --facts {hourly_facts} --into ~/clean --set-aside ~/rejects"
    )
    assert_rows_equal(table("rejects").select("reason"), [("unknown_kind",)])
    run("compact --facts {hourly_facts} --into ~/compacted --set-aside ~/undated")
    run("merge --topic ~/topic --into ~/merged --jobs {jobs} --facts ~/compacted")
    assert_rows_equal(
        table("merged").select("clicks", "merge_action"), [(5, "kept"), (5, "updated")]
    )
    run("unused-folders --folder ~/merged")
    assert capsys.readouterr().out.endswith("/dates=2024-03-01\n")


def test_set_up_warehouse_and_build_job_dimension(run, table):
    run("set-up --into ~/warehouse --data-dir ~/data")
    assert table("warehouse/user_roles").isEmpty()
    run("build-job-dimension --data-dir ~/warehouse --into ~/dimension")
    assert_rows_equal(
        table("dimension").select("job_id", "campaign_name"), [(1, "Spring")]
    )


def test_billing_and_data_retention_commands(run, table, capsys):
    run("bill --data-dir ~/data --into ~/bills")
    assert_rows_equal(table("bills/invoices").select("clicks", "billed"), [(1, 2.0)])
    run("export --source {tracking} --layout tracking --into ~/csv/tracking")
    run("import-dimensions --extracts ~/csv --into ~/warehouse --tables tracking")
    run("set-up --into ~/warehouse --tables applications chat_threads")
    capsys.readouterr()
    run("expire --data-dir ~/warehouse --cutoff 2024-03-04")
    assert "/warehouse/tracking/data/" in capsys.readouterr().out
    assert table("warehouse/tracking").count() == 3


def test_live_table_compaction_preserves_totals(run, table):
    run(
        "keep-live --table job-hours --topic {topic_messages} --into ~/live --checkpoint ~/state"
    )
    run("compact-live --table job-hours --folder ~/live")
    run("pack --folder ~/live")
    assert_rows_equal(table("live").select("job_id", "clicks"), [(1, 2)])


def test_export_import_round_trip(run, table):
    for name in ("jobs", "tracking", "hourly_facts"):
        run(f"export --source {{{name}}} --layout {name} --into ~/csv/{name}")
    run("import-dimensions --extracts ~/csv --into ~/warehouse --tables jobs")
    run(
        "import-tracking --extracts ~/csv/tracking --into ~/archive --set-aside ~/aside"
    )
    run("import-facts --extracts ~/csv/hourly_facts --into ~/facts")
    table_names = ("warehouse/jobs", "archive", "aside", "facts")
    assert [table(name).count() for name in table_names] == [1, 2, 1, 2]


@pytest.mark.parametrize("name", ["closed-hours", "bursts"])
def test_live_table_reports_missing_inputs(run, capsys, name):
    command = f"keep-live --table {name} --into ~/live --checkpoint ~/checkpoint"
    run(command, status=1)
    assert f"needs --{LIVE_TABLES[name][1]}" in capsys.readouterr().err
    run(command + " --topic {topic_messages} --tracking {tracking} --jobs {jobs}")


def test_lists_all_queries_with_descriptions(capsys):
    assert cli.main(["queries"]) == 0
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(all_queries()) and all(descriptions.values())


def test_connection_options_preserve_dotted_keys(tmp_path):
    # These are dummy credentials for the test.
    path = tmp_path / "connections.toml"
    path.write_text(
        '[jdbc]\npassword = "example"\n[kafka]\nkafka.request.timeout.ms = 9\n'
    )
    expected = {
        "jdbc": {"password": "example"},
        "kafka": {"kafka.request.timeout.ms": "9"},
    }
    assert cli.connections_file(str(path)) == expected
