"""Build dimensions, facts and reports from a folder of source tables.

Each function takes a Spark session and the source folder. Those that write a table use a new
scratch folder; the jobs in :mod:`wardhouse.plans` take a persistent location instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardhouse.operators.constraints import REJECT_REASON, SOURCE_ROW, is_rejected
from wardhouse.operators.snapshots import (
    build_change_feed,
    split_extracts_by_date,
    get_latest_extract,
)
from wardhouse.plans.change_capture import capture_changes
from wardhouse.session import run_concurrently, create_scratch_folder
from wardhouse.sources.extracts import Sources
from wardhouse.sources.tables import Table
from wardhouse.warehouse import facts, history, legacy, model
from wardhouse.warehouse.month_mirror import MonthMirror
from wardhouse.warehouse.store import ReplayedWarehouse, Warehouse

_VISIT_DIMENSION_KEYS = (
    "date_key",
    "clinic_id",
    "patient_id",
    "patient_start_date",
    "doctor_id",
    "procedure_id",
)
_SHIFT_DIMENSION_KEYS = ("date_key", "clinic_id", "shift_id", "doctor_id")


def conform_doctors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conformed doctors from every extract, with a ``rejected`` flag."""
    return _conform_dimension(spark, folder, model.DIM_DOCTORS)


def conform_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the conformed patients from every extract, with a ``rejected`` flag."""
    columns = (
        "patient_id",
        "extract_date",
        *model.DIM_PATIENTS.policy.tracked,
        "rejected",
    )
    return _conform_dimension(spark, folder, model.DIM_PATIENTS).select(*columns)


def dim_clinics(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 1 clinic dimension, soft-deleting clinics missing from the source."""
    return _merge_dimension(spark, folder, model.DIM_CLINICS)


def dim_doctors(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 1 doctor dimension, soft-deleting doctors missing from the source.

    Contact details are overwritten; name changes are ignored.
    """
    return _merge_dimension(spark, folder, model.DIM_DOCTORS)


def dim_procedures(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 1 procedure dimension, soft-deleting withdrawn procedures."""
    return _merge_dimension(spark, folder, model.DIM_PROCEDURES)


def dim_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 1 shift dimension, retaining shift patterns missing from the source."""
    return _merge_dimension(spark, folder, model.DIM_SHIFTS)


def dim_patients(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 patient dimension, adding a version on each name or location change."""
    return _merge_dimension(spark, folder, model.DIM_PATIENTS)


def dim_patients_legacy(spark: SparkSession, folder: str) -> DataFrame:
    """Build patient versions with the legacy SCD logic, which also matches closed versions."""
    return legacy.LEGACY_PATIENTS.replay(Sources(spark, folder)["patients"])


def patient_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, updates and deletes between consecutive patient extracts."""
    patients = Sources(spark, folder)["patients"]
    return build_change_feed(
        patients, "patient_id", patients.drop("patient_id", "extract_date").columns
    )


def surrogate_key_map(spark: SparkSession, folder: str) -> DataFrame:
    """Assign gap-free durable keys to the patients in all extracts. Assigned keys never change."""
    key_map = Table(
        spark, create_scratch_folder(spark, "key-map"), history.KEY_MAP_SCHEMA
    )
    for _, extract in split_extracts_by_date(Sources(spark, folder)["patients"]):
        history.extend_key_map(key_map, extract)
    return key_map.read()


def visits_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visit with the patient's name and location as of the visit date."""
    sources = Sources(spark, folder)
    versions = model.DIM_PATIENTS.replay(sources["patients"])
    return history.join_patient_versions_as_of(
        get_latest_extract(sources["visits"]), versions
    )


def fact_visit_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, updates and deletes that each load applies to the visit fact table."""
    return _capture_fact_changes(spark, folder, model.FACT_VISITS).select(
        "load_date",
        "visit_id",
        "action",
        *_VISIT_DIMENSION_KEYS,
        "old_charge",
        "new_charge",
    )


def fact_shift_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inserts, updates and deletes that each load applies to the shift fact table."""
    hours_exprs = ("old_hours_worked AS old_hours", "new_hours_worked AS new_hours")
    return _capture_fact_changes(spark, folder, model.FACT_DOCTOR_SHIFTS).selectExpr(
        "load_date", "doctor_shift_id", "action", *_SHIFT_DIMENSION_KEYS, *hours_exprs
    )


def visit_month_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load each extract into a month-partitioned visits table and return monthly change counts."""
    mirror = MonthMirror(spark, create_scratch_folder(spark, "month-mirror"))
    for extract_date, extract in split_extracts_by_date(
        Sources(spark, folder)["visits"]
    ):
        mirror.refresh(extract, extract_date)
    return mirror.journal.read()


def report_version_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much the legacy visit report inflates visits and charges per clinic and month."""
    return legacy.measure_version_fanout(
        ReplayedWarehouse(spark, Sources(spark, folder))
    )


def legacy_key_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Build both reports with the legacy joins, which credit rows to the wrong doctor or shift."""
    star = ReplayedWarehouse(spark, Sources(spark, folder))
    doctors, shifts = run_concurrently(
        spark,
        [
            lambda: model.DIM_DOCTORS.policy.with_keys(star["dim_doctors"]),
            lambda: model.DIM_SHIFTS.policy.with_keys(star["dim_shifts"]),
        ],
    )
    return legacy.build_legacy_reports(star, doctors, shifts)


def _conform_dimension(
    spark: SparkSession, folder: str, dimension: model.Dimension
) -> DataFrame:
    conformed = dimension.conform(Sources(spark, folder)[dimension.source])
    return conformed.withColumn("rejected", is_rejected()).drop(
        REJECT_REASON, SOURCE_ROW
    )


def _merge_dimension(
    spark: SparkSession, folder: str, dimension: model.Dimension
) -> DataFrame:
    table = Table(spark, create_scratch_folder(spark, dimension.name), dimension.schema)
    for extract_date, extract in split_extracts_by_date(
        Sources(spark, folder)[dimension.source]
    ):
        table.replace(
            dimension.merge(table.read(), extract, extract_date),
            label=str(extract_date),
        )
    return table.read()


def _capture_fact_changes(
    spark: SparkSession, folder: str, fact: model.Fact
) -> DataFrame:
    warehouse = Warehouse(spark, create_scratch_folder(spark, "warehouse"))
    change_log = capture_changes(Sources(spark, folder), warehouse, fact)
    return facts.denormalise_fact(
        facts.profile_surrogate_keys(fact, change_log.read()),
        fact,
        warehouse,
        warehouse.calendar,
    )
