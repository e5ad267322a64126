"""Pre-load validation of the source tables. Each check returns no rows for valid input."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length, when

from wardhouse.functions.temporal import (
    day_id,
    is_midnight,
    parse_packed_date,
    packed_seconds,
    packed_time_to_seconds,
)
from wardhouse.intake.patients import IDENTITY
from wardhouse.intake.visits import VISIT_KEY
from wardhouse.monitoring.run_history import STATUS_CODES
from wardhouse.operators.constraints import (
    Rule,
    max_lengths,
    find_orphans,
    find_duplicate_keys,
    required,
    find_violations,
)
from wardhouse.operators.frames import union_labelled
from wardhouse.operators.snapshots import get_latest_extract
from wardhouse.sources.extracts import Tables
from wardhouse.warehouse import conform
from wardhouse.warehouse.calendar import CALENDAR
from wardhouse.warehouse.facts import site_to_clinic_id

NOT_NULL_RULES = {
    "clinics": required("clinic_name", "city", "state", "zip_code"),
    "doctors": required(
        "first_name", "last_name", "email", "city", "state", "zip_code"
    ),
    "patients": required("first_name", "last_name", "city", "state", "zip_code"),
    "procedure_list": required("procedure_name", "procedure_desc", "charge"),
    "shifts": required("shift_start", "shift_end"),
    "doctor_shifts": required("shift_date", "clinic_id", "shift_id", "doctor_id"),
    "visits": required("visit_ts", "site_id", "patient_id", "procedure_id", "charge"),
}


def _source_length_rules(limits: Mapping[str, int]) -> tuple[Rule, ...]:
    """Return max-length rules for the columns that come directly from the source."""
    return tuple(rule for rule in max_lengths(**limits) if rule.column != "full_name")


LENGTH_AND_TYPE_RULES = {
    "clinics": _source_length_rules(conform.CLINIC_LIMITS),
    "doctors": _source_length_rules(conform.DOCTOR_LIMITS),
    "patients": (*_source_length_rules(conform.PATIENT_LIMITS), conform.ZIP_RULE),
    "procedure_list": _source_length_rules(conform.PROCEDURE_LIMITS),
    "shifts": conform.SHIFT_TIME_RULES,
}

UNIQUE_KEYS = {
    "doctors": ("doctor_id",),
    "doctor_shifts": ("doctor_shift_id",),
    "patients": IDENTITY,
    "visits": VISIT_KEY,
    "sites": ("city",),
}

# Maps each foreign key of the two fact sources to the table whose first column it references.
PARENT_TABLES = {
    "site_id": "clinics",
    "clinic_id": "clinics",
    "patient_id": "patients",
    "doctor_id": "doctors",
    "procedure_id": "procedure_list",
    "shift_id": "shifts",
}


def find_missing_values(sources: Tables) -> DataFrame:
    """Find nulls in columns that the warehouse requires, across all extracts."""
    return (
        _find_rule_violations(sources, NOT_NULL_RULES)
        .drop("problem", "value")
        .distinct()
    )


def find_length_and_type_violations(sources: Tables) -> DataFrame:
    """Find strings in any extract that violate their warehouse column's length limit or type."""
    violations = _find_rule_violations(sources, LENGTH_AND_TYPE_RULES)
    return (
        violations.withColumn("value_length", length("value")).drop("value").distinct()
    )


def find_unique_key_violations(sources: Tables) -> DataFrame:
    """Find duplicate primary or merge keys among current rows, with their min and max row ids."""
    duplicates = {}
    for name, key in UNIQUE_KEYS.items():
        df = sources[name] if name == "sites" else get_latest_extract(sources[name])
        id_column = df.columns[0]
        id_bounds = F.min(id_column).alias("first_id"), F.max(id_column).alias(
            "last_id"
        )
        duplicates[name] = find_duplicate_keys(df, key, *id_bounds).drop(*key)
    return union_labelled(duplicates, "table_name")


def find_foreign_key_violations(sources: Tables) -> DataFrame:
    """Find ids and dates in the latest visits and doctor shifts that have no parent row.

    Each fact source is scanned once, and its values are aggregated before the lookup.
    """
    visits = get_latest_extract(sources["visits"]).drop("extract_date", "charge")
    doctor_shifts = (
        get_latest_extract(sources["doctor_shifts"]).drop("extract_date").distinct()
    )
    is_valid_shift_date = CALENDAR.contains("shift_date") & is_midnight("shift_date")
    counts_by_table = {
        "visits": _count_foreign_key_values(
            visits, "visit_ts", CALENDAR.contains("visit_ts")
        ),
        "doctor_shifts": _count_foreign_key_values(
            doctor_shifts, "shift_date", is_valid_shift_date
        ),
    }
    value = col("missing_value")
    parent_key = when(
        col("column_name") == "site_id", site_to_clinic_id(value)
    ).otherwise(value)
    parents = {
        column: get_latest_extract(sources[name]).select(sources[name].columns[0])
        for column, name in PARENT_TABLES.items()
    }
    key_counts = union_labelled(counts_by_table, "table_name")
    return find_orphans(
        key_counts.withColumn("parent_key", parent_key), parents
    ).select(key_counts.columns)


def find_domain_violations(steps: DataFrame) -> DataFrame:
    """Find invalid status codes and packed dates, times and durations in the run history."""
    validity_checks = {
        "run_status": col("run_status").isin(*STATUS_CODES.values()),
        "run_date": parse_packed_date("run_date").isNotNull(),
        "run_time": packed_time_to_seconds("run_time").isNotNull(),
        "run_duration": packed_seconds("run_duration").isNotNull(),
    }
    return (
        steps.withColumns(
            {
                name: when(~is_valid, col(name))
                for name, is_valid in validity_checks.items()
            }
        )
        .unpivot("job_id", list(validity_checks), "column_name", "bad_value")
        .filter("bad_value IS NOT NULL")
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("row_count"), count_distinct("job_id").alias("job_count"))
    )


def _find_rule_violations(
    sources: Tables, rules: Mapping[str, Sequence[Rule]]
) -> DataFrame:
    violations = {}
    for name, table_rules in rules.items():
        df = sources[name].withColumnRenamed(sources[name].columns[0], "row_id")
        violations[name] = find_violations(
            df, table_rules, keep=["extract_date", "row_id"]
        )
    return union_labelled(violations, "table_name")


def _count_foreign_key_values(
    df: DataFrame, timestamp_column: str, in_calendar: Column
) -> DataFrame:
    """Count rows per foreign key column and value, omitting dates that are in the calendar."""
    id_column, *columns = df.columns
    return (
        df.withColumn(timestamp_column, when(~in_calendar, day_id(timestamp_column)))
        .unpivot(id_column, columns, "column_name", "missing_value")
        .filter("missing_value IS NOT NULL")
        .groupBy("column_name", "missing_value")
        .agg(count("*").alias("row_count"), F.min(id_column).alias("first_id"))
    )
