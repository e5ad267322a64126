"""Synthetic source data for a single clinic, small enough to trace through the jobs by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df
from wardhouse.sources.extracts import SOURCE_SCHEMAS

JANUARY = date(2024, 1, 1)
APRIL = date(2024, 4, 1)
NINE_AM = datetime(2023, 12, 4, 9)
LOCATION = ("Oak", "WA", "98001")

VISIT_HEADER = "Time,Patient,Doctor,Procedure,Charge"
PATIENT_HEADER = "FName,LName,Email,Address,City,State,ZipCode"


def _rows_for_both_extracts(row_id: int, *values) -> list[tuple]:
    return [(row_id, extract_date, *values) for extract_date in (JANUARY, APRIL)]


# The April extract updates Ann's address, deletes Bo, corrects one charge and adds one visit.
TABLES = {
    "sites": [(100, "Oak")],
    "clinics": _rows_for_both_extracts(1, "Oak Clinic", *LOCATION),
    "doctors": _rows_for_both_extracts(1, "Dee", "Fox", "dee@example.com", *LOCATION),
    "procedure_list": _rows_for_both_extracts(1, "Check", "A check-up", Decimal(100)),
    "shifts": _rows_for_both_extracts(1, "21:00:00", "05:00:00"),
    "doctor_shifts": _rows_for_both_extracts(1, datetime(2023, 12, 4), 1, 1, 1),
    "patients": [
        (1, JANUARY, "Ann", "Lee", "ann@example.com", "1 Main St", *LOCATION),
        (2, JANUARY, "Bo", "Ray", "bo@example.com", "2 Main St", *LOCATION),
        (1, APRIL, "Ann", "Lee", "ann@example.com", "3 Hill Rd", "Elm", "WA", "98002"),
    ],
    "visits": [
        (10, JANUARY, NINE_AM, 100, 1, 1, 1, Decimal(100)),
        (10, APRIL, NINE_AM, 100, 1, 1, 1, Decimal(110)),
        *_rows_for_both_extracts(11, NINE_AM, 100, 2, 1, 1, Decimal(20)),
        (12, APRIL, NINE_AM, 100, 1, None, 1, Decimal(3)),
    ],
}


def create_sample_sources(
    spark: SparkSession, **extra_rows: list[tuple]
) -> dict[str, DataFrame]:
    """Create the sample source DataFrames, appending ``extra_rows`` by table name."""
    return {
        name: create_df(spark, name, TABLES.get(name, []) + extra_rows.get(name, []))
        for name in SOURCE_SCHEMAS
    }


def write_drop_file(folder: Path, filename: str, *lines: str) -> str:
    """Write a file for the Oak site to a drop folder and return the drop folder's path."""
    (folder / "Oak").mkdir(parents=True, exist_ok=True)
    (folder / "Oak" / filename).write_text("\n".join(lines), encoding="utf-8")
    return str(folder)
