"""Reproduce the legacy system's logic so that a migration can be reconciled against its figures.

Legacy fact tables stored business ids in most key columns, and the reports joined some of those to
surrogate keys. The bug is hidden only while every member's surrogate key equals its business id.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, expr

from wardhouse.functions.conditions import first_matching_label
from wardhouse.functions.numeric import sum_money
from wardhouse.functions.temporal import iso_date_text, month_id
from wardhouse.operators.frames import union_labelled
from wardhouse.warehouse.conform import UNKNOWN_DOCTOR_ID
from wardhouse.warehouse.model import DIM_PATIENTS, FACT_DOCTOR_SHIFTS, FACT_VISITS
from wardhouse.warehouse.store import StarSchema

LEGACY_PATIENTS = replace(
    DIM_PATIENTS, policy=replace(DIM_PATIENTS.policy, match_closed=True)
)


def measure_version_fanout(star: StarSchema) -> DataFrame:
    """Total visits and charges per clinic and month, with and without patient version fan-out."""
    version_count = count("*").over(Window.partitionBy("patient_id"))
    return (
        star.wide(
            FACT_VISITS,
            dim_patients=star[DIM_PATIENTS.name].withColumn("copies", version_count),
        )
        .withColumnRenamed("patient_copies", "copies")
        .groupBy("clinic_id", month_id("full_date").alias("month_id"))
        .agg(
            count("*").alias("visit_count"),
            sum_money("charge", 4).alias("charge_total"),
            F.sum("copies").alias("legacy_row_count"),
            sum_money(expr("charge * int(copies)"), 4).alias("legacy_charge_total"),
            expr("count_if(copies > 1)").alias("repeated_visits"),
        )
    )


def build_legacy_reports(
    star: StarSchema, doctors: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Build the shift and visit reports with the legacy joins, alongside the correct values.

    ``doctors`` and ``shifts`` are those dimensions with their surrogate keys. ``verdict`` is
    ``right``, ``wrong_doctor``, ``wrong_shift`` or ``wrong_doctor_and_shift``, or ``dropped`` for a
    row that the legacy report omits because a join has no match.
    """
    reports = union_labelled(
        {
            "doctor_shifts": _build_legacy_shift_report(star, doctors, shifts),
            "patient_visits": _build_legacy_visit_report(star, doctors),
        },
        "report",
    )
    is_wrong_doctor = expr("credited_doctor_id != doctor_id")
    is_wrong_shift = expr("credited_shift_id != shift_id")
    unmatched_predicate = "credited_doctor_id IS NULL OR (shift_id IS NOT NULL AND credited_shift_id IS NULL)"
    verdict_conditions = {
        "dropped": expr(unmatched_predicate),
        "wrong_doctor_and_shift": is_wrong_doctor & is_wrong_shift,
        "wrong_doctor": is_wrong_doctor,
        "wrong_shift": is_wrong_shift,
    }
    return reports.select(
        "report",
        "row_id",
        iso_date_text("full_date").alias("report_date"),
        "clinic_name",
        "doctor_id",
        "doctor_full_name",
        "credited_doctor_id",
        "credited_doctor_name",
        "shift_id",
        "credited_shift_id",
        "procedure_name",
        "patient_full_name",
        "patient_start_date",
        col("measure").cast("decimal(19,4)"),
        first_matching_label(verdict_conditions, "right").alias("verdict"),
    )


_COMMON_COLUMNS = (
    "full_date",
    "clinic_name",
    "doctor_id",
    "doctor_full_name",
    "doctor_credited.*",
)
_CREDITED_DOCTOR_EXPR = (
    "(doctor_id AS credited_doctor_id, full_name AS credited_doctor_name) AS credited"
)


def _build_legacy_shift_report(
    star: StarSchema, doctors: DataFrame, shifts: DataFrame
) -> DataFrame:
    """Reproduce the joins of ``shift_key`` to ``shift_id`` and ``doctor_id`` to ``doctor_key``."""
    shift_lookup = shifts.selectExpr("shift_id AS shift_key", "shift_id AS credited_id")
    doctor_lookup = doctors.selectExpr("doctor_key AS doctor_id", _CREDITED_DOCTOR_EXPR)
    doctor_shifts = star.wide(
        FACT_DOCTOR_SHIFTS,
        dim_shifts=shifts.join(shift_lookup, "shift_key", "left"),
        dim_doctors=doctors.join(doctor_lookup, "doctor_id", "left"),
    )
    return doctor_shifts.selectExpr(
        "doctor_shift_id AS row_id",
        *_COMMON_COLUMNS,
        "shift_id",
        "shift_credited_id AS credited_shift_id",
        "hours_worked AS measure",
    )


def _build_legacy_visit_report(star: StarSchema, doctors: DataFrame) -> DataFrame:
    """Reproduce the legacy visit report.

    It used the unknown doctor's surrogate key as a business id and joined every patient version.
    """
    stored_id_expr = (
        f"if(doctor_id = {UNKNOWN_DOCTOR_ID}, doctor_key, doctor_id) AS stored_id"
    )
    doctor_lookup = doctors.selectExpr("doctor_id AS stored_id", _CREDITED_DOCTOR_EXPR)
    # A patient has at most one version per load, so the collected list stays small.
    version = expr("(full_name AS patient_full_name, start_date AS patient_start_date)")
    versions = collect_list(version).over(Window.partitionBy("patient_id"))
    visits = star.wide(
        FACT_VISITS,
        dim_doctors=doctors.selectExpr("*", stored_id_expr).join(
            doctor_lookup, "stored_id", "left"
        ),
        dim_patients=star[DIM_PATIENTS.name].withColumn("versions", versions),
    )
    return visits.selectExpr(
        "visit_id AS row_id",
        *_COMMON_COLUMNS,
        "procedure_name",
        "inline(patient_versions)",
        "charge AS measure",
    )
