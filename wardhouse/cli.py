"""Command-line interface with one subcommand per job, intended to be called by a scheduler.

Directory arguments accept paths or URIs on any file system Spark supports. A command exits with 0
only if all of its steps succeed, and every command is safe to rerun after a failure.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from wardhouse.catalog import QUERIES
from wardhouse.intake.store import OperationalStore
from wardhouse.monitoring.dashboard import Dashboard, count_quarantined_rows
from wardhouse.monitoring.load_log import FAILED, SUCCEEDED, LogEntry
from wardhouse.plans.extract import Systems, land_extracts, load_from_databases
from wardhouse.plans.intake import run_intake
from wardhouse.plans.load import (
    backfill_warehouse,
    catch_up,
    load_warehouse,
    rebuild_warehouse,
)
from wardhouse.plans.nightly import run_nightly_pipeline
from wardhouse.plans.publish import publish_reports, push_documents
from wardhouse.plans.upkeep import archive_history, compact_store, consolidate_patients
from wardhouse.session import build_session
from wardhouse.sources.database import SCHEDULING_PREFIX, Database
from wardhouse.sources.drops import read_drop_folder
from wardhouse.sources.extracts import SOURCE_SCHEMAS, Sources
from wardhouse.sources.tables import Table
from wardhouse.streaming.pickup import start_pickup_stream
from wardhouse.warehouse.store import Warehouse
from wardhouse.warehouse.views import VIEWS, register_views, save_views


def night(
    spark: SparkSession,
    drops: str,
    sources: str,
    operational: str,
    warehouse: str,
    destination: str,
    load_date: date,
    job_id: str | None = None,
    gzip: bool = False,
) -> None:
    """Run the nightly pipeline: intake, warehouse load, publishing and monitoring."""
    store = OperationalStore(spark, operational)
    dwh = Warehouse(spark, warehouse, job_id=job_id)
    run_nightly_pipeline(
        drops, Sources(spark, sources), store, dwh, destination, load_date, gzip
    )


def intake(
    spark: SparkSession,
    drops: str,
    sources: str,
    operational: str,
    job_id: str | None = None,
) -> None:
    """Merge all site files into the operational patients and visits tables."""
    run_intake(
        drops, Sources(spark, sources), OperationalStore(spark, operational, job_id)
    )


def pickup(
    spark: SparkSession, drops: str, sources: str, operational: str, checkpoint: str
) -> None:
    """Incrementally merge patients and visits from files that no earlier pickup has processed."""
    files_df = read_drop_folder(spark, drops, streaming=True)
    store = OperationalStore(spark, operational)
    start_pickup_stream(
        files_df, Sources(spark, sources), store, checkpoint
    ).awaitTermination()


def extract(
    spark: SparkSession, sources: str, load_date: date, warehouse: str | None = None
) -> list[LogEntry]:
    """Land daily extracts from both source systems, and load them if a warehouse is given."""
    scheduling_db = Database.from_settings(spark, SCHEDULING_PREFIX)
    systems = Systems(Database.from_settings(spark), scheduling_db)
    if warehouse:
        return load_from_databases(
            systems, sources, Warehouse(spark, warehouse), load_date
        )
    land_extracts(systems, sources, load_date)
    return []


def check(spark: SparkSession, sources: str) -> list[LogEntry]:
    """Run data quality checks on the source tables and fail if there are any findings."""
    check_names = [name for name in QUERIES if name.startswith("check_")]
    finding_counts = {
        name: QUERIES[name](spark, sources).count() for name in check_names
    }
    return [
        LogEntry(name, f"{count} findings", FAILED if count else SUCCEEDED)
        for name, count in finding_counts.items()
    ]


def load(
    spark: SparkSession,
    sources: str,
    warehouse: str,
    load_date: date | None = None,
    strict: bool = False,
    job_id: str | None = None,
) -> list[LogEntry]:
    """Load one day's extracts into the warehouse, or all pending extracts if no date is given."""
    source_tables = Sources(spark, sources)
    dwh = Warehouse(spark, warehouse, job_id=job_id)
    if load_date:
        return load_warehouse(source_tables, dwh, load_date, strict)
    return catch_up(source_tables, dwh, strict)


def backfill(spark: SparkSession, sources: str, warehouse: str) -> list[LogEntry]:
    """Backfill a new warehouse from all extracts in a single pass."""
    return backfill_warehouse(Sources(spark, sources), Warehouse(spark, warehouse))


def rebuild(
    spark: SparkSession, sources: str, warehouse: str, reset: bool = False
) -> list[LogEntry]:
    """Rebuild the warehouse using only the latest extract of each source."""
    return rebuild_warehouse(
        Sources(spark, sources), Warehouse(spark, warehouse), reset
    )


def publish(
    spark: SparkSession,
    warehouse: str,
    destination: str,
    connector: str | None = None,
    gzip: bool = False,
) -> None:
    """Export the shift and visit reports as CSV and as documents, and print the output paths."""
    publications = publish_reports(Warehouse(spark, warehouse), destination, gzip)
    if connector:
        push_documents(publications, connector)
    for publication in publications.values():
        print(*(export.path for export in publication), sep="\n")


def monitor(spark: SparkSession, sources: str, warehouse: str) -> None:
    """Save the warehouse views, then show the dashboard panels and quarantined row counts."""
    dwh = Warehouse(spark, warehouse)
    save_views(dwh, Sources(spark, sources))
    views = register_views(
        spark, warehouse, ["job_history_top", "log_view", "row_counts"]
    )
    dashboard = Dashboard(*views.values())
    for panel in (
        dashboard.run_times_panel,
        dashboard.log_times_panel,
        dashboard.row_counts_panel,
    ):
        panel().show(truncate=False)
    count_quarantined_rows(dwh.tables).sort("table_name", "reject_reason").show(
        100, truncate=False
    )


def sql(spark: SparkSession, warehouse: str, statement: str) -> None:
    """Run a SQL statement against the saved warehouse views and show the first rows."""
    register_views(
        spark, warehouse, [name for name in VIEWS if name in statement.lower()]
    )
    spark.sql(statement).show(100, truncate=False)


def consolidate(spark: SparkSession, operational: str) -> None:
    """Merge duplicate patient records into one per person and deduplicate visits."""
    consolidate_patients(OperationalStore(spark, operational))


def compact(spark: SparkSession, operational: str) -> None:
    """Compact the small directories that intake and pickup appended to the operational tables."""
    compact_store(OperationalStore(spark, operational))


def archive(
    spark: SparkSession,
    warehouse: str,
    destination: str,
    cutoff: date,
    steps: str | None = None,
) -> None:
    """Move old rows from the warehouse's ETL log, and optionally job history, to an archive."""
    tables = {"etl_log": Warehouse(spark, warehouse).log.table}
    if steps:
        tables["job_steps"] = Table(spark, steps, SOURCE_SCHEMAS["job_steps"])
    for name, table in tables.items():
        archive_history(
            table, Table(spark, f"{destination}/{name}", table.schema), cutoff
        )


def query(
    spark: SparkSession, name: str, sources: str, destination: str | None = None
) -> None:
    """Run a named query and write the result to a new Parquet directory or show the first rows."""
    result_df = QUERIES[name](spark, sources)
    if destination:
        result_df.write.parquet(destination)
    else:
        result_df.show()


_COMMANDS = (
    night,
    intake,
    pickup,
    extract,
    check,
    load,
    backfill,
    rebuild,
    publish,
    monitor,
    sql,
    consolidate,
    compact,
    archive,
    query,
)

# A command's options are derived from its parameter names; those without a default are required.
_OPTIONS = {
    "drops": {"help": "folder tree of the sites' CSV files"},
    "sources": {"help": "folder with one <name>.parquet per source table"},
    "operational": {"help": "folder of the operational and staging tables"},
    "warehouse": {"help": "folder of the warehouse"},
    "destination": {"help": "folder to write to"},
    "checkpoint": {"help": "folder that remembers which files have been read"},
    "load_date": {
        "help": "day of the load, as in 2024-07-02",
        "type": date.fromisoformat,
    },
    "cutoff": {
        "help": "first day whose rows stay, as in 2024-06-10",
        "type": date.fromisoformat,
    },
    "steps": {"help": "folder of a stored table of the scheduler's step runs"},
    "statement": {"help": "a query in Spark SQL"},
    "job_id": {"help": "the scheduler's id for this job, to record in the log"},
    "strict": {
        "help": "fail a step instead of quarantining its bad rows",
        "action": "store_true",
    },
    "reset": {"help": "empty all stored tables first", "action": "store_true"},
    "gzip": {"help": "compress the published files", "action": "store_true"},
    "connector": {
        "help": "Spark data source of a document store that also gets the documents"
    },
    "name": {
        "help": "one of: %(choices)s",
        "choices": list(QUERIES),
        "metavar": "NAME",
    },
}


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected command and return its exit code."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    spark = build_session(options.pop("master"), dict(options.pop("conf")))
    log_entries = command(spark, **options) or []
    for entry in log_entries:
        suffix = (
            f" ({entry.row_count} rows after {entry.load_date})"
            if entry.load_date
            else ""
        )
        print(f"{entry.etl_action}: {entry.message}{suffix}")
    return int(any(entry.status == FAILED for entry in log_entries))


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of the Spark configuration"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting, as NAME=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        subparser = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            flag = f"--{parameter.name.replace('_', '-')}"
            required = parameter.default is parameter.empty
            subparser.add_argument(flag, required=required, **_OPTIONS[parameter.name])
    return parser
