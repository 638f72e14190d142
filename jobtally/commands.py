"""CLI commands. Each one resolves its input and output locations and runs a single job."""

from __future__ import annotations

import inspect
from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql.streaming import DataStreamWriter

from jobtally.backoffice import retention
from jobtally.backoffice.job_dimension import rebuild_job_dimension
from jobtally.catalog import all_queries
from jobtally.errors import MissingTableError, UsageError
from jobtally.functions.times import INITIAL_WATERMARK
from jobtally.operators.messages import MessageFormat
from jobtally.plans import imports, invoices, repair, topic_care, warehouse
from jobtally.plans import compact as compacting
from jobtally.plans import load as loading
from jobtally.plans import publish as publishing
from jobtally.sources.datasets import read_table
from jobtally.sources.extracts import write_extract
from jobtally.sources.fact_tables import get_watermark
from jobtally.sources.files import HadoopFileSystem
from jobtally.sources.folder_table import FolderTable
from jobtally.sources.locations import Locations, require_folder_path
from jobtally.sources.tables import ParquetTable
from jobtally.streaming import ingest
from jobtally.streaming.budget_alerts import BudgetAlerts
from jobtally.streaming.bursts import BurstDetector
from jobtally.streaming.cleaning import Deduplicator, RejectMonitor
from jobtally.streaming.closing import HourlyWindowFinalizer
from jobtally.streaming.pairs import ClickConversionMatcher
from jobtally.streaming.runner import drain, await_query, start_periodic_query
from jobtally.streaming.windows import HourlyJobAggregator, PublisherTrafficAggregator

# Maps each live table to its job class, its source stream and any lookup tables.
LIVE_TABLES = {
    "job-hours": (HourlyJobAggregator, "topic"),
    "publisher-traffic": (PublisherTrafficAggregator, "topic"),
    "closed-hours": (HourlyWindowFinalizer, "topic", "jobs"),
    "clean-events": (Deduplicator, "topic"),
    "rejects": (RejectMonitor, "topic"),
    "budget-alerts": (BudgetAlerts, "topic", "campaigns"),
    "bursts": (BurstDetector, "tracking"),
    "click-conversions": (ClickConversionMatcher, "tracking"),
}


def _build_message_format(normalize_times: bool, event_keys: bool) -> MessageFormat:
    return MessageFormat(
        normalize_times, explicit_nulls=normalize_times, event_keys=event_keys
    )


def publish(
    at: Locations,
    tracking: str,
    topic: str,
    state: str | None = None,
    after: datetime = INITIAL_WATERMARK,
    normalize_times: bool = False,
    event_keys: bool = False,
) -> None:
    """Publish raw tracking events to the topic."""
    tracking_df = at.table(tracking, "tracking").read()
    target = at.topic(topic)
    message_format = _build_message_format(normalize_times, event_keys)
    if state:
        publishing.publish_new(
            tracking_df, target, state, message_format, first_mark=after
        )
    else:
        publishing.publish(tracking_df, target, after, message_format)


def load(
    at: Locations,
    topic: str,
    facts: str,
    jobs: str,
    jobs_optional: bool = False,
    event_keys: bool = False,
) -> None:
    """Aggregate the topic's new events by hour and append them to the fact table."""
    messages = at.messages(topic)
    job_table = at.table(jobs, "jobs")
    loading.load(
        messages, at.facts(facts), job_table, jobs_optional, once_per_key=event_keys
    )


def publish_and_load(
    at: Locations,
    tracking: str,
    topic: str,
    facts: str,
    jobs: str,
    state: str | None = None,
    normalize_times: bool = False,
    event_keys: bool = False,
    jobs_optional: bool = False,
) -> None:
    """Publish and then load in a single command, for scheduled runs."""
    loading.publish_and_load(
        at.table(tracking, "tracking").read(),
        at.topic(topic),
        at.facts(facts),
        at.table(jobs, "jobs"),
        state,
        _build_message_format(normalize_times, event_keys),
        jobs_optional,
    )


def _run_stream(writer: DataStreamWriter, checkpoint: str, every: float | None) -> None:
    if every is None:
        drain(writer, checkpoint)
    else:
        await_query(start_periodic_query(writer, checkpoint, timedelta(seconds=every)))


def _open_tracking_table(at: Locations, tracking: str) -> ParquetTable:
    table = at.table(require_folder_path(tracking), "tracking")
    if not isinstance(table, ParquetTable):
        raise UsageError(
            f"{tracking} is not a plain folder of Parquet files, which a stream needs"
        )
    return table


def stream_publish(
    at: Locations,
    tracking: str,
    topic: str,
    checkpoint: str,
    every: float | None = None,
    normalize_times: bool = False,
) -> None:
    """Stream rows from tracking files to the topic as the files arrive, with event keys."""
    tracking_df = _open_tracking_table(at, tracking).read_stream()
    message_format = _build_message_format(normalize_times, event_keys=True)
    _run_stream(
        ingest.publish_stream(tracking_df, at.topic(topic), message_format),
        checkpoint,
        every,
    )


def stream_load(
    at: Locations,
    topic: str,
    facts: str,
    jobs: str,
    checkpoint: str,
    every: float | None = None,
    event_keys: bool = False,
) -> None:
    """Load the topic by offset instead of event time, so late events are not dropped."""
    messages = at.topic(topic).read_stream()
    job_table = at.table(jobs, "jobs")
    _run_stream(
        ingest.load_stream(messages, at.facts(facts), job_table, event_keys),
        checkpoint,
        every,
    )


def keep_live(
    at: Locations,
    table: str,
    into: str,
    checkpoint: str,
    every: float | None = None,
    topic: str | None = None,
    tracking: str | None = None,
    jobs: str | None = None,
    campaigns: str | None = None,
    lateness: timedelta | None = None,
    partitions: int | None = None,
) -> None:
    """Run the streaming job that updates a live table from the topic or tracking files."""
    job_class, source, *dimensions = LIVE_TABLES[table]
    locations = {
        "topic": topic,
        "tracking": tracking,
        "jobs": jobs,
        "campaigns": campaigns,
    }
    missing = [f"--{name}" for name in (source, *dimensions) if not locations[name]]
    if missing:
        raise UsageError(f"{table} needs {' and '.join(missing)}")
    options = {
        "lateness": lateness,
        "partitions": range(partitions) if partitions else None,
    }
    job_kwargs = {name: value for name, value in options.items() if value is not None}
    if unsupported := sorted(
        set(job_kwargs) - set(inspect.signature(job_class).parameters)
    ):
        raise UsageError(f"{table} takes no --{unsupported[0]}")
    stream_source = (
        at.topic(topic) if source == "topic" else _open_tracking_table(at, tracking)
    )
    lookup_tables = [at.table(locations[name], name) for name in dimensions]
    job = job_class(at.spark, require_folder_path(into), *lookup_tables, **job_kwargs)
    if isinstance(job, ClickConversionMatcher):
        job.plan_shares(stream_source.read())
    _run_stream(job.writer(stream_source.read_stream()), checkpoint, every)


def compact_live(at: Locations, table: str, folder: str) -> None:
    """Compact the changelog written by keep-live into one row per key."""
    job_class, _, *dimensions = LIVE_TABLES[table]
    if job_class in (HourlyWindowFinalizer, Deduplicator, ClickConversionMatcher):
        raise UsageError(f"{table} has no changes to fold")
    if not HadoopFileSystem(at.spark, require_folder_path(folder)).exists(folder):
        raise MissingTableError(folder)
    job_class(at.spark, folder, **dict.fromkeys(dimensions)).table.compact()


def copy_facts(at: Locations, facts: str, into: str) -> None:
    """Copy an existing fact table to a new folder table partitioned by day."""
    repair.copy_facts(at.table(facts, "hourly_facts").read(), require_folder_path(into))


def backfill(
    at: Locations, tracking: str, facts: str, jobs: str, first_day: date, last_day: date
) -> None:
    """Rebuild a date range of the fact table from raw events."""
    tracking_df = at.table(tracking, "tracking").read()
    jobs_df = at.table(jobs, "jobs").read()
    repair.backfill(tracking_df, at.fact_folder(facts), jobs_df, first_day, last_day)


def fold_days(at: Locations, facts: str, first_day: date, last_day: date) -> None:
    """Merge partial aggregates and compact small files for a date range, in place."""
    repair.fold_days(at.fact_folder(facts), first_day, last_day)


def restate_companies(at: Locations, facts: str, jobs: str) -> None:
    """Update every fact row with its job's current company."""
    repair.restate_companies(at.fact_folder(facts), at.table(jobs, "jobs").read())


def compact(at: Locations, facts: str, into: str, set_aside: str) -> None:
    """Write a compacted copy of the fact table with one row per grain key."""
    compacting.compact(
        at.table(facts, "hourly_facts").read(), require_folder_path(into), set_aside
    )


def merge(
    at: Locations, topic: str, into: str, jobs: str, facts: str | None = None
) -> None:
    """Merge the topic's new events into a table with one row per grain key, seeded from --facts."""
    target = compacting.open_merged_table(at.spark, require_folder_path(into))
    if facts and target.is_empty():
        compacting.seed_merged_table(target, at.table(facts, "hourly_facts").read())
    compacting.merge_new_events(
        at.messages(topic), target, at.table(jobs, "jobs").read()
    )


def quarantine(
    at: Locations, topic: str, facts: str, into: str, set_aside: str
) -> None:
    """Split the topic into events the next load will accept and messages it will skip."""
    watermark = get_watermark(at.table(facts, "hourly_facts").read())
    topic_care.quarantine(
        at.messages(topic), watermark, require_folder_path(into), set_aside
    )


def dedup_topic(at: Locations, topic: str, into: str) -> None:
    """Copy the topic to a new folder, deduplicating re-sent and redelivered messages."""
    topic_care.write_deduplicated_messages(
        at.messages(topic), require_folder_path(into)
    )


def set_up(
    at: Locations,
    into: str,
    data_dir: str | None = None,
    tables: Sequence[str] | None = None,
) -> None:
    """Create the warehouse tables in a folder or at a JDBC URL, and optionally load a dataset."""
    if into.startswith("jdbc:"):
        open_table = warehouse.database_warehouse(
            at.spark, into, at.connections.get("jdbc")
        )
    else:
        open_table = warehouse.folder_warehouse(at.spark, require_folder_path(into))
    for name in tables or (*warehouse.CORE_TABLES, *warehouse.ACCOUNT_TABLES):
        open_table(name).create()
    if data_dir:
        table_names = tables or warehouse.CORE_TABLES
        inputs = {name: read_table(at.spark, data_dir, name) for name in table_names}
        warehouse.populate_warehouse(at.spark, open_table, inputs)


def export(at: Locations, source: str, layout: str, into: str) -> None:
    """Export a table to a new folder as CSV files that the import commands can read."""
    write_extract(
        at.table(source, layout).read(), require_folder_path(into), mode="error"
    )


def import_dimensions(
    at: Locations, extracts: str, into: str, tables: Sequence[str]
) -> None:
    """Overwrite back-office tables from CSV files in EXTRACTS/TABLE and print control totals."""
    totals_df = imports.import_dimensions(
        at.spark, extracts, require_folder_path(into), tables
    )
    totals_df.orderBy("table_name", "column_name").show(1000, truncate=False)


def import_tracking(at: Locations, extracts: str, into: str, set_aside: str) -> None:
    """Append tracking CSV files to an archive partitioned by event date."""
    imports.import_tracking(at.spark, extracts, require_folder_path(into), set_aside)


def import_facts(at: Locations, extracts: str, into: str) -> None:
    """Load fact CSV files with the legacy or current schema into one table."""
    imports.import_facts(at.spark, extracts, require_folder_path(into))


def build_job_dimension(at: Locations, data_dir: str, into: str) -> None:
    """Rebuild the typed job dimension from a dataset, overwriting the existing table."""
    rebuild_job_dimension(at.spark, data_dir, require_folder_path(into))


def bill(at: Locations, data_dir: str, into: str) -> None:
    """Rebuild the click ledger and monthly invoices from a dataset, overwriting both."""
    invoices.bill_dataset(at.spark, data_dir, require_folder_path(into))


def expire(at: Locations, data_dir: str, cutoff: datetime) -> None:
    """Erase inactive users from tables created by set-up and print the folders left to delete."""
    tables = {
        name: _open_folder_table(at, f"{data_dir}/{name}")
        for name in retention.PERSONAL_COLUMNS
    }
    for erasure in retention.erase_expired(tables, cutoff).values():
        for path in erasure.folders_to_remove:
            print(path)


def pack(at: Locations, folder: str) -> None:
    """Compact a table's small files, left by frequent appends, into larger ones."""
    _open_folder_table(at, folder).pack()


def unused_folders(at: Locations, folder: str) -> None:
    """Print the subfolders a table no longer references; they are never deleted automatically."""
    for path in _open_folder_table(at, folder).unused_folders():
        print(path)


def _open_folder_table(at: Locations, folder: str) -> FolderTable:
    table = FolderTable.find(at.spark, require_folder_path(folder))
    if table is None:
        raise MissingTableError(folder)
    return table


def query(
    at: Locations,
    name: str,
    data_dir: str,
    into: str | None = None,
    output_format: str = "parquet",
) -> None:
    """Run a query on a dataset; write its result to a new folder, or print the first rows."""
    result_df = all_queries()[name](at.spark, data_dir)
    if into is None:
        result_df.show(truncate=40)
    elif output_format == "csv":
        write_extract(result_df, into, mode="error")
    else:
        result_df.write.save(into, output_format)


COMMANDS = (
    publish,
    load,
    publish_and_load,
    stream_publish,
    stream_load,
    keep_live,
    compact_live,
    copy_facts,
    backfill,
    fold_days,
    restate_companies,
    compact,
    merge,
    quarantine,
    dedup_topic,
    set_up,
    export,
    import_dimensions,
    import_tracking,
    import_facts,
    build_job_dimension,
    bill,
    expire,
    pack,
    unused_folders,
    query,
)
