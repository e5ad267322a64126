"""The nightly pipeline: intake, warehouse load, publishing and monitoring."""

from __future__ import annotations

from datetime import date

from wardhouse.intake.store import OperationalStore
from wardhouse.plans.intake import run_intake
from wardhouse.plans.load import Extract, ExtractHistory, load_newest
from wardhouse.plans.publish import Publication, publish_reports
from wardhouse.sources.extracts import Sources
from wardhouse.warehouse.model import TABLES
from wardhouse.warehouse.store import Warehouse
from wardhouse.warehouse.views import register_views, save_views


def run_nightly_pipeline(
    drop_folder: str,
    sources: Sources,
    store: OperationalStore,
    warehouse: Warehouse,
    destination: str,
    load_date: date,
    gzip: bool = False,
) -> dict[str, Publication]:
    """Ingest the site files, load the warehouse and publish the reports.

    Patients and visits are loaded from the tables that intake has just written, and all other
    tables from the latest source extracts. Every stage is idempotent, so the pipeline can be rerun
    after a failure at any point. All stages write to the warehouse log, exposed by the ``run_log``
    view. Views are saved with the warehouse, and those that are cheap to register are also
    registered in this session. If ``gzip`` is true, the published files are compressed.
    """
    run_intake(drop_folder, sources, store, warehouse.log)
    extract_date_expr = f"DATE '{load_date}' AS extract_date"
    intake_extracts = {
        name: Extract(load_date, table.read().selectExpr("*", extract_date_expr))
        for name, table in (("patients", store.patients), ("visits", store.visits))
    }
    source_history = ExtractHistory.of(
        sources, [model for model in TABLES if model.source not in intake_extracts]
    )
    load_newest(
        source_history.newest(load_date) | intake_extracts, warehouse, load_date
    )
    with warehouse.log.step("documents"):
        publications = publish_reports(warehouse, destination, gzip)
    save_views(warehouse, sources)
    register_views(
        warehouse.spark, warehouse.folder, ["log_view", "row_counts", "run_log"]
    )
    return publications
