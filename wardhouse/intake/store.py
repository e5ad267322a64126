"""Operational and staging tables written by intake."""

from __future__ import annotations

from pyspark.sql import SparkSession

from wardhouse.intake.staging import STAGED_PATIENTS_SCHEMA, STAGED_VISITS_SCHEMA
from wardhouse.monitoring.load_log import LoadLog
from wardhouse.operators.snapshots import get_latest_extract
from wardhouse.session import run_concurrently
from wardhouse.sources.extracts import OPERATIONAL_SCHEMAS, Tables
from wardhouse.sources.tables import Table

RECEIVED_LINES_SCHEMA = (
    f"{STAGED_VISITS_SCHEMA}, site_id bigint, visit_ts timestamp_ntz, resolved_on date, "
    "outcome string"
)
# The partition of ``sent_lines`` that holds lines that are still unresolved.
WAITING = "waiting"


class OperationalStore:
    """Operational patients and visits tables, staging tables and an ETL log in one directory.

    ``sent_lines`` records the pickup outcome of each visit line. ``patient_map``,
    ``removed_patients`` and ``removed_visits`` are the audit trail for patient consolidation.
    """

    def __init__(self, spark: SparkSession, base_path: str, job_id: str | None = None):
        self.spark = spark
        self.patients = Table(
            spark, f"{base_path}/patients", OPERATIONAL_SCHEMAS["patients"]
        )
        self.visits = Table(spark, f"{base_path}/visits", OPERATIONAL_SCHEMAS["visits"])
        self.staged_patients = Table(
            spark, f"{base_path}/staged_patients", STAGED_PATIENTS_SCHEMA
        )
        self.staged_visits = Table(
            spark, f"{base_path}/staged_visits", STAGED_VISITS_SCHEMA
        )
        self.sent_lines = Table(spark, f"{base_path}/sent_lines", RECEIVED_LINES_SCHEMA)
        self.patient_map = Table(
            spark,
            f"{base_path}/patient_map",
            "patient_id bigint, kept_patient_id bigint",
        )
        self.removed_patients, self.removed_visits = (
            Table(
                spark,
                f"{base_path}/removed_{name}",
                f"{OPERATIONAL_SCHEMAS[name]}, {id_col} bigint",
            )
            for name, id_col in (
                ("patients", "kept_patient_id"),
                ("visits", "kept_visit_id"),
            )
        )
        self.log = LoadLog(spark, f"{base_path}/etl_log", job_id)

    def start_from(self, sources: Tables) -> None:
        """Seed any operational tables that don't exist yet from the latest source extracts."""
        seed_tasks = [
            lambda name=name, table=table: table.replace(
                get_latest_extract(sources[name])
            )
            for name, table in (("patients", self.patients), ("visits", self.visits))
            if table.commit_count == 0
        ]
        run_concurrently(self.spark, seed_tasks)
