"""Query tests on a small synthetic clinic dataset with hand-calculated expected results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.small_chain import APRIL, JANUARY, NINE_AM, LOCATION, TABLES
from tests.support import collect_sorted_rows, write_sources
from wardhouse.catalog import QUERIES

NEXT_DAY = datetime(2023, 12, 5)
FEBRUARY = datetime(2024, 2, 5, 10)

# The April extract adds a second doctor with a day shift, two visits by Ann, and some invalid rows.
EXTRA_ROWS = {
    "doctors": [
        (2, APRIL, "Eve", "Gray", "eve@example.com", *LOCATION),
        (4, APRIL, "Flo", None, "flo@example.com", *LOCATION),
    ],
    "shifts": [(5, APRIL, "09:00:00", "17:00:00")],
    "doctor_shifts": [
        (2, APRIL, NEXT_DAY, 1, 5, 2),
        (3, APRIL, NEXT_DAY.replace(hour=9), 1, 1, 9),
    ],
    "patients": [
        (3, APRIL, "Cy", "Poe", "cy@example.com", "4 Low Rd", "Oak", "WA", " 00501"),
        (4, APRIL, "Di", None, "di@example.com", "5 Low Rd", *LOCATION),
        (5, APRIL, "cy", "poe ", "CY@example.com", "6 Low Rd", "Oak", "WA", "00501-1"),
    ],
    "visits": [
        (13, APRIL, FEBRUARY, 100, 1, 2, 1, Decimal(90)),
        (14, APRIL, NEXT_DAY.replace(hour=4), 100, 1, 1, 1, Decimal(100)),
    ],
}

EXPECTED = {
    "revenue_rollup": [
        ("all", None, None, None, 5, 2, 323),
        ("clinic", 1, None, None, 5, 2, 323),
        ("month", 1, 2023, 202312, 4, 2, 233),
        ("month", 1, 2024, 202402, 1, 1, 90),
        ("year", 1, 2023, None, 4, 2, 233),
        ("year", 1, 2024, None, 1, 1, 90),
    ],
    "doctor_productivity": [
        (-1, 202312, "No Doctor", 1, 3, 0, 0, None),
        (1, 202312, "Dee Fox", 2, 210, 1, 8, 26.25),
        (2, 202312, "Eve Gray", 0, 0, 1, 8, 0),
        (2, 202402, "Eve Gray", 1, 90, 0, 0, None),
    ],
    "charge_vs_list_price": [
        (1, 202312, 4, 233, 400, 1, 2),
        (1, 202402, 1, 90, 100, 0, 1),
    ],
    "visits_outside_shifts": [
        (10, 1, 1, NINE_AM, "off_duty"),
        (11, 1, 1, NINE_AM, "off_duty"),
        (13, 2, 1, FEBRUARY, "off_duty"),
    ],
    "patient_cohort_retention": [(202312, 0, 2, 2, 1), (202312, 2, 1, 2, 0.5)],
    "check_references": [
        ("doctor_shifts", "doctor_id", 9, 1, 3),
        ("doctor_shifts", "shift_date", 20231205, 1, 3),
        ("visits", "patient_id", 2, 1, 11),
    ],
    "check_unique_keys": [("patients", 3, 5, 2)],
    "check_required_values": [
        ("doctors", APRIL, 4, "last_name"),
        ("patients", APRIL, 4, "last_name"),
    ],
    "conform_patients": [
        (1, JANUARY, "Ann Lee", "Oak", "WA", 98001, False),
        (1, APRIL, "Ann Lee", "Elm", "WA", 98002, False),
        (2, JANUARY, "Bo Ray", "Oak", "WA", 98001, False),
        (3, APRIL, "Cy Poe", "Oak", "WA", 501, False),
        (4, APRIL, None, "Oak", "WA", 98001, True),
        (5, APRIL, "cy poe ", "Oak", "WA", None, True),
    ],
    "dimension_rejects": [
        ("dim_doctors", APRIL, "full_name: missing", 1, 4),
        ("dim_patients", APRIL, "last_name: missing", 1, 4),
        ("dim_patients", APRIL, "zip_code: not_integer", 1, 5),
    ],
}


@pytest.fixture(scope="module")
def query(spark, tmp_path_factory):
    tables = {name: rows + EXTRA_ROWS.get(name, []) for name, rows in TABLES.items()}
    folder = write_sources(tmp_path_factory.mktemp("sources"), tables)
    return lambda name: QUERIES[name](spark, folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(query, name):
    assert collect_sorted_rows(query(name)) == EXPECTED[name]


def test_calendar_activity_covers_all_dates_with_three_active_days(query):
    days = query("calendar_activity")
    active_days = days.filter("visit_count + shift_count > 0")
    assert days.count() == 11_323
    assert collect_sorted_rows(
        active_days, "full_date", "visit_count", "charge_total", "hours_worked"
    ) == [
        (date(2023, 12, 4), 2, 113, 8),
        (date(2023, 12, 5), 1, 100, 8),
        (date(2024, 2, 5), 1, 90, 0),
    ]


def test_legacy_joins_confuse_surrogate_keys_with_ids_and_duplicate_visits(query):
    # Doctors -1, 1 and 2 have surrogate keys 1, 2 and 3; shifts 1 and 5 have keys 1 and 2.
    columns = ("row_id", "doctor_id", "credited_doctor_id", "verdict")
    shifts = [(1, 1, -1, "wrong_doctor"), (2, 2, 1, "dropped")]
    visits = [(10, 1, 1, "right"), (12, -1, 1, "wrong_doctor"), (13, 2, 2, "right")]
    visits_repeated_per_version = [*visits, (14, 1, 1, "right")] * 2
    assert collect_sorted_rows(query("legacy_key_reports"), *columns) == sorted(
        shifts + visits_repeated_per_version
    )


def test_step_numbering_distributes_skewed_start_time_across_partitions(
    spark, tmp_path, as_if_large
):
    steps = [
        ("j", f"step {n:04d}", 20240601, 10000 + (n < 5), 5, 0) for n in range(3000)
    ]
    folder = write_sources(
        tmp_path, {"etl_jobs": [("j", "Nightly")], "job_steps": steps}
    )
    result = QUERIES["failed_step_positions"](spark, folder)
    expected = [
        (f"step {n:04d}", *((n + 1, 5) if n < 5 else (n - 4, 2995)))
        for n in range(3000)
    ]
    assert (
        collect_sorted_rows(result, "step_name", "position", "step_count") == expected
    )
    assert (
        len(
            set(
                collect_sorted_rows(
                    result.filter("step_count > 5"), "spark_partition_id()"
                )
            )
        )
        > 4
    )


def test_heavily_duplicated_names_produce_one_row_per_name_pair(spark, tmp_path):
    names = ["Lee"] * 5000 + ["Lea", "LEA ", "Ray"]
    patients = [
        (n, APRIL, "Ann", name, None, None, *LOCATION) for n, name in enumerate(names)
    ]
    result = QUERIES["patient_similar_names"](
        spark, write_sources(tmp_path, {"patients": patients})
    )
    assert collect_sorted_rows(result) == [
        ("98001", "ann lea", "ann lea", 2, 2, 1),
        ("98001", "ann lea", "ann lee", 2, 5000, 10_000),
        ("98001", "ann lee", "ann lee", 5000, 5000, 12_497_500),
    ]
