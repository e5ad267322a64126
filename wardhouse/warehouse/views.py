"""Report and monitoring views saved with a warehouse for later sessions to register.

Only view definitions are saved, including the location of the log and run history. The views are
not materialised, so a session that registers them sees the latest load without needing a metastore.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from wardhouse.monitoring.dashboard import count_table_rows
from wardhouse.monitoring.log_reports import format_log
from wardhouse.monitoring.run_history import get_top_steps, get_step_history
from wardhouse.operators.frames import create_literal_df
from wardhouse.sources.extracts import Sources
from wardhouse.sources.folders import Folder
from wardhouse.sources.tables import Table
from wardhouse.warehouse.calendar import Calendar
from wardhouse.warehouse.reports import DOCTOR_SHIFTS, PATIENT_VISITS, VISIT_PROCEDURES
from wardhouse.warehouse.store import Warehouse

# ``log_view`` and the ``etl_log`` row count use the source log; ``run_log`` uses the warehouse log.
VIEWS: dict[str, Callable[[Warehouse, Sources], DataFrame]] = {
    DOCTOR_SHIFTS.view: lambda warehouse, _: DOCTOR_SHIFTS.rows(warehouse),
    PATIENT_VISITS.view: lambda warehouse, _: PATIENT_VISITS.rows(warehouse),
    VISIT_PROCEDURES.view: lambda warehouse, _: VISIT_PROCEDURES.rows(warehouse),
    "job_history_top": lambda _, sources: get_top_steps(
        get_step_history(sources["etl_jobs"], sources["job_steps"])
    ),
    "log_view": lambda _, sources: format_log(sources["etl_log"]),
    "row_counts": lambda tables, sources: count_table_rows(
        {**tables, "etl_log": sources["etl_log"]}
    ),
    "run_log": lambda warehouse, _: format_log(warehouse.log.read()),
}

_VIEW_DEFINITIONS_SCHEMA = (
    "view_name string, sources string, first_day date, last_day date"
)


def save_views(warehouse: Warehouse, sources: Sources) -> None:
    """Save all view definitions to the warehouse, overwriting any existing ones."""
    spark = warehouse.spark
    calendar = warehouse.calendar
    table = _get_definitions_table(spark, warehouse.folder)
    common_fields = {
        "sources": Folder(spark, sources.folder).uri,
        "first_day": calendar.first,
        "last_day": calendar.last,
    }
    definitions_df = create_literal_df(
        spark, [{"view_name": name, **common_fields} for name in VIEWS], table.schema
    )
    table.replace(definitions_df).tidy()


def register_views(
    spark: SparkSession, folder: str, names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Register a warehouse's saved views, or only those in ``names``, as temporary views.

    The views reflect the warehouse at registration time. Re-register them to pick up a later load.
    """
    definitions = {
        row.view_name: row
        for row in _get_definitions_table(spark, folder).read().collect()
    }
    if not definitions:
        raise LookupError(f"No views are stored with {folder}.")
    warehouses: dict[Calendar, Warehouse] = {}
    views = {}
    for name in names or definitions:
        calendar = Calendar(definitions[name].first_day, definitions[name].last_day)
        if calendar not in warehouses:
            warehouses[calendar] = Warehouse(spark, folder, calendar)
        views[name] = VIEWS[name](
            warehouses[calendar], Sources(spark, definitions[name].sources)
        )
        views[name].createOrReplaceTempView(name)
    return views


def _get_definitions_table(spark: SparkSession, folder: str) -> Table:
    return Table(spark, f"{folder}/views", _VIEW_DEFINITIONS_SCHEMA)
