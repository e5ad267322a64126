"""Conform source rows to the dimension schemas and flag constraint violations as rejects.

Each function takes any number of extracts and returns one row per id and extract date, with
invalid rows flagged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim, when

from wardhouse.functions.temporal import TIME_PATTERN
from wardhouse.functions.text import full_name, cast_if_matches, tag_overlong, truncate
from wardhouse.operators.constraints import (
    first_violation,
    matches_pattern,
    max_lengths,
    required,
    flag_rejects,
)

# Maximum source value length, in characters, for each warehouse column.
CLINIC_LIMITS = {"clinic_name": 100, "city": 100, "state": 100, "zip_code": 5}
DOCTOR_LIMITS = {
    "full_name": 200,
    "email": 100,
    "city": 100,
    "state": 100,
    "zip_code": 5,
}
PATIENT_LIMITS = {"full_name": 100, "city": 100, "state": 100}
PROCEDURE_LIMITS = {"procedure_name": 100, "procedure_desc": 1000}
STATE_CODE_LENGTH = 2

# Default dimension member for visits that have no doctor.
UNKNOWN_DOCTOR = {
    "doctor_id": -1,
    "full_name": "No Doctor",
    "email": "N/A",
    "city": "N/A",
    "state": "N/A",
    "zip_code": "0",
}
UNKNOWN_DOCTOR_ID = UNKNOWN_DOCTOR["doctor_id"]

_INTEGER_ZIP_PATTERN = " *[0-9]{1,9} *"
ZIP_RULE = matches_pattern("zip_code", _INTEGER_ZIP_PATTERN, "not_integer")
SHIFT_TIME_RULES = (
    matches_pattern("shift_start", TIME_PATTERN, "not_time"),
    matches_pattern("shift_end", TIME_PATTERN, "not_time"),
)


def conform_clinics(clinics: DataFrame) -> DataFrame:
    """Deduplicate and validate clinics without changing their values."""
    rules = required(*CLINIC_LIMITS) + max_lengths(**CLINIC_LIMITS)
    return flag_rejects(clinics.distinct(), first_violation(rules))


def conform_procedures(procedures: DataFrame) -> DataFrame:
    """Validate procedures without changing their values."""
    rules = required(*PROCEDURE_LIMITS, "charge") + max_lengths(**PROCEDURE_LIMITS)
    return flag_rejects(procedures, first_violation(rules))


def conform_shifts(shifts: DataFrame) -> DataFrame:
    """Deduplicate and validate shift patterns without changing their values."""
    rules = required("shift_start", "shift_end") + SHIFT_TIME_RULES
    return flag_rejects(shifts.distinct(), first_violation(rules))


def conform_doctors(doctors: DataFrame) -> DataFrame:
    """Build doctors' full names, trim locations, tag states too long to be codes, and validate.

    The unknown doctor member is added to every extract and replaces any source row with its id.
    """
    is_unknown = col("doctor_id") == UNKNOWN_DOCTOR_ID
    # Emit an unknown doctor row per source row; distinct() removes these and source duplicates.
    doctors_with_unknown = (
        doctors.selectExpr(
            f"explode(array(doctor_id, {UNKNOWN_DOCTOR_ID})) AS doctor_id",
            "struct(*) AS sent",
        )
        .select(
            "doctor_id",
            "sent.extract_date",
            when(~is_unknown, col("sent")).alias("sent"),
        )
        .distinct()
    )
    cleaned_columns = {
        "full_name": full_name("sent.first_name", "sent.last_name"),
        "email": col("sent.email"),
        "city": trim("sent.city"),
        "state": tag_overlong("sent.state", STATE_CODE_LENGTH),
        "zip_code": col("sent.zip_code"),
    }
    conformed = doctors_with_unknown.withColumns(
        {
            name: when(is_unknown, UNKNOWN_DOCTOR[name]).otherwise(value)
            for name, value in cleaned_columns.items()
        }
    )
    rules = required(*DOCTOR_LIMITS) + max_lengths(**DOCTOR_LIMITS)
    return flag_rejects(conformed, first_violation(rules), col("sent")).drop("sent")


def conform_patients(patients: DataFrame) -> DataFrame:
    """Validate patients, derive a truncated full name and integer zip, drop email and address."""
    rules = (
        *required("first_name", "last_name", "city", "state", "zip_code"),
        *max_lengths(city=PATIENT_LIMITS["city"], state=PATIENT_LIMITS["state"]),
        ZIP_RULE,
    )
    name = truncate(full_name("first_name", "last_name"), PATIENT_LIMITS["full_name"])
    return (
        flag_rejects(patients.drop("email", "address"), first_violation(rules))
        .withColumns(
            {
                "full_name": name,
                "zip_code": cast_if_matches("zip_code", _INTEGER_ZIP_PATTERN, "int"),
            }
        )
        .drop("first_name", "last_name")
    )
